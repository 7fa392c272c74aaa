"""Tests for water-filling target allocation and sampling to those targets."""

import random
from collections import Counter, defaultdict

import pytest

from kitchenscope.errors import InputError
from kitchenscope.llm.mixing import MixConfig
from kitchenscope.llm.queries import source_mix
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
)


def create_corpus(spark, source_size_pairs):
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def compute_targets_by_bisection(sizes, weights, budget, max_epochs):
    low, high = 0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = [
            min(level * weight, max_epochs * size)
            for size, weight in zip(sizes, weights)
        ]
        low, high = (
            (level, high) if sum(targets) < budget * sum(sizes) else (low, level)
        )
    return targets


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    """With a 360-word budget, B is capped first, and the null source only after redistribution."""
    sizes = {"B": 10, "a": 100, "é": 80, "\U0001f35c": 0, None: 50}
    docs_df = create_corpus(
        spark, [(source, size // 10) for source, size in sizes.items()] * 10
    )
    allocation_df = MixConfig([3, 1, 1, 5, 1.2], budget=1.5, max_epochs=2).account(
        docs_df
    )
    totals = allocation_df.groupBy("source", "target").sum("taken").collect()
    assert {
        source: (round(target, 9), sampled_words)
        for source, target, sampled_words in totals
    } == {
        "B": (20, 20),
        "a": (120, 120),
        "é": (120, 120),
        "\U0001f35c": (0, 0),
        None: (100, 100),
    }


def test_budget_above_caps_samples_only_weighted_sources(spark):
    docs_df = create_corpus(spark, [("a", 4), ("b", 6), (None, 1)])
    sample_df = MixConfig({"a": 1, None: 9}, budget=50, max_epochs=3).sample(docs_df)
    assert collect_sorted_tuples(sample_df, "doc_id", "repetition") == [
        (doc_id, n) for doc_id in (0, 2) for n in range(3)
    ]


def test_skewed_source_meets_target_regardless_of_partitioning(spark, as_if_huge):
    rng = random.Random(0)
    docs_df = create_corpus(
        spark, [(rng.choice("aaabcd"), rng.randint(0, 9)) for _ in range(3000)]
    )
    allocations = collect_sorted_tuples(
        MixConfig([2, 1]).account(docs_df), "doc_id", "source", "target", "taken"
    )
    sampled_words = Counter()
    for _, source, target, word_count in allocations:
        sampled_words[source, target] += word_count
    assert all(
        abs(word_count - target) <= 4.5
        for (_, target), word_count in sampled_words.items()
    )
    repartitioned_df = MixConfig([2, 1]).account(docs_df.repartition(5))
    assert (
        collect_sorted_tuples(repartitioned_df, "doc_id", "source", "target", "taken")
        == allocations
    )
    reseeded_df = MixConfig([2, 1], seed=1).account(docs_df)
    assert (
        collect_sorted_tuples(reseeded_df, "doc_id", "source", "target", "taken")
        != allocations
    )


def test_source_mix_meets_reference_targets_on_medium_dataset(spark, medium_data):
    rows_by_source = defaultdict(list)
    for row in sorted(
        collect_dicts(source_mix(spark, medium_data)), key=lambda row: row["source"]
    ):
        rows_by_source[row["source"]].append(row)
    sizes = [sum(row["size"] for row in rows) for rows in rows_by_source.values()]
    targets = compute_targets_by_bisection(sizes, [3, 1, 2] * len(sizes), 1.5, 2)
    for rows, size, target in zip(rows_by_source.values(), sizes, targets):
        assert all(
            row["source_size"] == size and row["taken"] <= 2 * row["size"]
            for row in rows
        )
        assert rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    config = MixConfig([1], budget=9, max_epochs=2)
    assert get_sorted_ids(config.account(docs_df).collect()) == get_sorted_ids(
        EDGE_CASE_ROWS
    )
    sample_df = config.sample(docs_df)
    assert sample_df.columns == [*docs_df.columns, "repetition"]
    assert get_sorted_ids(
        sample_df.filter("ticket = 'kept'").collect()
    ) == get_sorted_ids(EDGE_CASE_ROWS * 2)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert MixConfig([1]).account(documents(spark, [])).isEmpty()
    for weights in ([], [-1], {"a": float("nan")}):
        with pytest.raises(InputError):
            MixConfig(weights)
