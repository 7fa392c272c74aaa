"""Test SimHash grouping, bit-sliced search and connected components against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kitchenscope.llm.bit_slices import find_pairs_within_radius
from kitchenscope.llm.components import connected_components
from kitchenscope.llm.pigeonhole import bucket_key, assign_masks
from kitchenscope.llm.queries import simhash_groups
from kitchenscope.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from kitchenscope.llm.tables import write_checkpoint
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import load_table, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
    reference_connected_components,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def generate_clustered_fingerprints(count, seed=0):
    """Return distinct fingerprints, about a third in one dense cluster and the rest in small ones."""
    rng, fingerprints = random.Random(seed), set()
    dense_centre = rng.getrandbits(64)
    while len(fingerprints) < count:
        centre = dense_centre if rng.random() < 0.33 else rng.getrandbits(64)
        flippable_bits = range(0, 64, 4) if centre == dense_centre else range(64)
        for _ in range(3):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
            )
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 15])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = random.Random(1).sample(generate_clustered_fingerprints(400), 400)
    fingerprints[9] = fingerprints[5]
    buckets = np.repeat(np.arange(6), [1, 63, 64, 2, 200, 70])
    bucket_starts = np.searchsorted(buckets, buckets)
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), bucket_starts, radius
    )
    actual = sorted(pair for left, right in batches for pair in zip(left, right))
    assert actual == [
        (i, j)
        for i in range(400)
        for j in range(bucket_starts[i], i)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_skewed_buckets_limits_size_and_preserves_components(
    spark, as_if_huge
):
    fingerprints = (
        np.array(generate_clustered_fingerprints(300), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    expected = reference_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    )
    roots = dict(
        collect_sorted_tuples(
            cluster_fingerprints(df, 3, bucket_rows=32).rows, "node", "root"
        )
    )
    assert {value: roots.get(value, value) for value in fingerprints} == expected
    bucket = bucket_key(F.col("mask"), F.col("fingerprint"))
    assert (
        assign_masks(write_checkpoint(df), 3, 32)
        .groupBy(bucket)
        .count()
        .filter("count > 32")
        .isEmpty()
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(600, 900)), (7, 7)]
    roots = connected_components(create_small_dataframe(spark, edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 600) for node in range(601, 901)
    ]
    assert collect_sorted_tuples(roots.rows, "node", "root") == expected


def test_sample_documents_match_reference_groups(spark, medium_data):
    docs = load_table(medium_data, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    groups = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    actual = collect_sorted_tuples(
        simhash_groups(spark, medium_data), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert len(set(groups.values())) < len(groups)


def test_handles_edge_case_rows(spark):
    df = create_edge_case_documents(spark)
    actual = find_near_duplicate_groups(df).collect()
    component_by_id = {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7}
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            component_by_id.get(doc_id, None if text else 3),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group, _ in actual
    ]
    assert sorted(actual_unsigned, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert get_sorted_ids(deduplicated_df.filter("row = 'kept'").collect()) == [
        1,
        1,
        3,
        6,
        7,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
