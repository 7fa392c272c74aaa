"""Tests that hot-key splitting matches plain windows and joins and reduces partition skew."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchenscope.operators import skew
from kitchenscope.operators.linking import connected_components, link_ids
from kitchenscope.operators.ordered import (
    first_following,
    last_preceding,
    add_window_measures,
    sum_preceding,
    sum_over_key,
)
from kitchenscope.operators.quantiles import exact_quantiles
from kitchenscope.operators.skew import salt_buckets_per_key, salted_join
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import assert_same_rows, create_raw_df, collect_sorted_tuples

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(11)
    keys = [
        "hot" if rng.random() < 0.6 else str(rng.randrange(400)) for _ in range(2000)
    ]
    return [
        (key, position, rng.randint(-5, 9) if rng.random() < 0.1 else None)
        for position, key in enumerate(keys)
    ]


def get_max_partition_fraction(df):
    partition_sizes = np.bincount(
        [row.task for row in df.withColumn("task", F.spark_partition_id()).collect()]
    )
    return partition_sizes.max() / partition_sizes.sum()


def run_ordered_scan(df, block_sizes):
    value_col = F.col("value")
    return add_window_measures(
        df,
        ["key"],
        ["place"],
        [F.floor(F.col("place") / size) for size in block_sizes],
        before=sum_preceding(value_col),
        whole=sum_over_key(value_col),
        last=last_preceding(value_col),
        next=first_following(value_col),
    )


def reference_ordered_scan(rows):
    for key, position, value in rows:
        non_null = [(pos, v) for k, pos, v in rows if k == key and v is not None]
        preceding = [v for pos, v in non_null if pos < position]
        following = [v for pos, v in non_null if pos > position]
        neighbors = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        yield key, position, value, sum(preceding), sum(
            v for _, v in non_null
        ), *neighbors


@pytest.mark.parametrize("block_sizes", [[], [7], [3, 50]])
def test_blockwise_scan_matches_reference(spark, skewed_rows, as_if_huge, block_sizes):
    result_df = run_ordered_scan(
        create_small_dataframe(spark, skewed_rows, SCHEMA), block_sizes
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_ordered_scan(skewed_rows)
    )
    assert (get_max_partition_fraction(result_df) < 0.25) == bool(block_sizes)


def test_scan_is_exact_when_hot_keys_exceed_limit(
    spark, skewed_rows, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    result_df = run_ordered_scan(
        create_small_dataframe(spark, skewed_rows, SCHEMA), [7]
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_ordered_scan(skewed_rows)
    )


def test_small_input_is_not_salted(spark, skewed_rows):
    assert (
        salt_buckets_per_key(
            create_small_dataframe(spark, skewed_rows, SCHEMA), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, skewed_rows, as_if_huge, how):
    df = create_small_dataframe(
        spark, [*skewed_rows, *[(None, n, 0) for n in range(900)]], SCHEMA
    )
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        *[(str(n), "d") for n in range(200)],
    ]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key string, name string")
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.25


def test_exact_quantiles(spark, either_size):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=1001) * 10.0 ** rng.integers(-9, 9, 1001),
        "crowded": 1 + rng.random(500) * 1e-9,
        "tied": rng.integers(0, 3, 400),
        "extreme": [-1e300, -0.0, 0.0, 1e300],
        "single": [4],
        "pair": [4, 7],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_small_dataframe(
        spark, [*rows, ("pair", None), ("void", None)], "name string, x double"
    )
    quantiles = {"low": 0.0, "median": 0.5, "high": 0.9, "top": 1.0}
    expected = [
        {
            "name": name,
            **{label: float(np.quantile(values, q)) for label, q in quantiles.items()},
        }
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "name", "x", quantiles), expected, 1e-13)


def test_connected_components_of_long_chain_and_large_star(spark, either_size):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(500, n) for n in range(200, 400)],
        (7, 7),
    ]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 500]
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


def test_links_ids_only_on_valid_contact_details(spark):
    # The phone numbers are made up for this test.
    contacts = [
        ("30", "1", "(555) 010-0001"),
        ("4", "1", "5550100001"),
        ("4", "2", "5550100002"),
        ("5", "2", "555.010.0002"),
        ("6", "3", "5550100001"),
        *[
            (camis, "9", phone)
            for camis in "78"
            for phone in ("0000000000", "555010", None)
        ],
        *[(camis, None, "5550100003") for camis in "78"],
        (None, "3", "5550100001"),
    ]
    rows = [
        dict(zip(("camis", "building", "phone"), row, strict=True)) for row in contacts
    ]
    linked = [(camis, "30", 3) for camis in ("30", "4", "5")]
    assert collect_sorted_tuples(link_ids(create_raw_df(spark, rows))) == linked + [
        (c, c, 1) for c in "678"
    ]
