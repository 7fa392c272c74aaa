"""Test quality counts against plain Python, and the label model on known accuracies and labels."""

import random
import re
from collections import Counter

import pytest

from kitchenscope.llm.quality_rules import LabelModel, assess_quality, filter_quality
from kitchenscope.llm.queries import quality_verdicts
from tests.helpers import load_table, collect_dicts, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
    generate_prose,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_counts_match_reference_on_random_text(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "<é>\t",
        "\U0001f35c ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    texts += ["a " * n for n in range(8)] + [
        "a b c d e " * 2 + generate_prose(n, n) for n in (39, 40)
    ]
    actual = collect_sorted_tuples(
        assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng, pattern_counts = random.Random(5), Counter()
    accuracies = {
        1: [0.98, 0.95, 0.9, 0.8, 0.7, 0.99],
        -1: [0.7, 0.6, 0.72, 0.55, 0.4, 0.3],
    }
    for _ in range(60_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies[true_label]
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = LabelModel.fit(pattern_counts, 6)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    actual = [*model.on_good, *model.on_bad]
    assert actual == pytest.approx(accuracies[1] + accuracies[-1], abs=0.03)


def test_rejects_junk_but_tolerates_single_negative_vote(spark):
    clean_texts = [generate_prose(seed, 200) for seed in range(60)]
    clean_texts += [
        generate_prose(seed, 200).replace(".\n", "\n") for seed in range(60, 66)
    ]
    junk_texts = [
        generate_prose(seed, 200).replace(" ", sep)
        for seed in range(4)
        for sep in ("### ", " | ")
    ]
    actual = collect_dicts(
        assess_quality(documents(spark, clean_texts + junk_texts)).orderBy("doc_id")
    )
    assert [row["kept"] for row in actual] == [True] * len(clean_texts) + [False] * len(
        junk_texts
    )
    assert actual[60]["votes"]["lines_are_finished"] == -1
    assert not any(row["base_failed"] for row in actual)
    assert filter_quality(documents(spark, clean_texts)).count() == len(clean_texts)


def test_sample_documents_match_reference_counts_and_labels(spark, medium_data):
    verdicts_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(quality_verdicts(spark, medium_data))
    }
    for row in load_table(medium_data, "documents"):
        assert tuple(
            verdicts_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(row["text"])
    labelled = [
        (verdicts_by_id[row["doc_id"]], row["quality"])
        for row in load_table(medium_data, "labels")
    ]
    label_matches = [
        row["kept"] == bool(quality)
        for row, quality in labelled
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert not any(
        row["kept"] and row["base_failed"] for row in verdicts_by_id.values()
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    df = create_edge_case_documents(spark)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    actual = collect_sorted_tuples(assess_quality(df), "doc_id", *COUNT_COLUMNS)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    filtered_df = filter_quality(df)
    assert filtered_df.columns == df.columns
    assert get_sorted_ids(filtered_df.collect()) == [1, 1, 1, 2, 7, None]


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
