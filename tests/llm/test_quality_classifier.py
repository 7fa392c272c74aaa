"""Tests for positive-unlabeled learning, using held-out accuracy and a known class prior."""

import pytest

from kitchenscope.llm.quality_classifier import train_quality_model
from kitchenscope.llm.queries import quality_scores
from kitchenscope.llm.text_features import FEATURES, text_features
from tests.helpers import load_table, collect_dicts, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
    generate_prose,
)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    texts = [generate_prose(seed) for seed in range(600)]
    texts[360:] = [
        (text.upper(), text.replace(" ", " | "), text[:40] * 12)[i % 3]
        for i, text in enumerate(texts[360:])
    ]
    docs_df = documents(spark, texts)
    model, scores = train_quality_model(
        docs_df, docs_df.filter("doc_id < 200"), max_trusted=150
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    is_correct = [
        (score >= 0.7) == (doc_id < 360)
        for doc_id, score in collect_sorted_tuples(scores)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    unseen_scores = model.score(
        documents(spark, [generate_prose(999), generate_prose(999).upper()])
    )
    assert [score >= 0.7 for _, score in collect_sorted_tuples(unseen_scores)] == [
        True,
        False,
    ]


def test_held_out_accuracy_per_class_on_medium_dataset(spark, medium_data):
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(quality_scores(spark, medium_data))
    }
    labels = [
        row
        for row in load_table(medium_data, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_handles_edge_case_rows(spark, as_if_huge):
    docs_df = create_edge_case_documents(spark)
    assert all(
        len(text_features(text or "")) == len(FEATURES) for _, text, _ in EDGE_CASE_ROWS
    )
    scores = train_quality_model(
        docs_df, docs_df.filter("doc_id IS NULL OR doc_id = 1")
    )[1].collect()
    assert get_sorted_ids(scores) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    scores = train_quality_model(documents(spark, ["a", None]), empty_df)[1]
    assert collect_sorted_tuples(scores) == [(0, 0.5), (1, 0.5)]
    assert train_quality_model(empty_df, empty_df)[1].isEmpty()
