"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced comparison.

Texts are read once and only their fingerprints are shuffled. Fingerprints are deduplicated before
the search, so a group of exact duplicates costs one row. They are then assigned to pigeonhole
buckets of bounded size. Each task compares fingerprints within its buckets and emits a spanning
forest of the matches rather than every pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kitchenscope.errors import InputError
from kitchenscope.llm.batches import make_batched_udf
from kitchenscope.llm.bit_slices import unpack_bits, find_pairs_within_radius
from kitchenscope.llm.components import connected_components, map_to_roots
from kitchenscope.llm.pigeonhole import bucket_key, assign_masks
from kitchenscope.llm.tables import (
    Checkpoint,
    pack_rows,
    row_key,
    write_checkpoint,
    unpack_rows,
)
from kitchenscope.llm.text import text_or_empty
from kitchenscope.sources.shipping import ship_package

HASH_SEED = 42
BUCKET_ROWS = 16_384

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in over half of the shingle hashes.

    Only A-Z are lowercased, and every occurrence of a shingle is counted. A text with fewer than
    `shingle_words` words forms a single shingle; a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[i : i + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint`, `component_id` and `component_size`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null and empty texts have a fingerprint of zero and are
    matched normally. Duplicate rows are each returned and counted. `component_id` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return members.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by text hash, then by full-row hash.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_canonical = (F.col("key") == F.col("leader")).alias("leads")
    key_counts = (
        members.filter(F.col("component_size") > 1).groupBy("key", is_canonical).count()
    )
    duplicate_keys = write_checkpoint(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)),
        repeated=F.count_if("leads"),
    )
    rows = pack_rows(docs, key=row_key(id_column, text_column))
    deduplicated = rows.join(duplicate_keys.lookup, "key", "left_anti")
    if duplicate_keys.measures["repeated"]:
        tied_rows = rows.join(duplicate_keys.lookup.filter("leads"), "key", "left_semi")
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("key").agg(canonical_row)
        )
    return unpack_rows(deduplicated)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> Checkpoint:
    """Cluster `fingerprint` values by Hamming distance and return their `connected_components`."""
    distinct = write_checkpoint(fingerprints.select("fingerprint").distinct())
    bucket = bucket_key(F.col("mask"), F.col("fingerprint")).alias("bucket")
    entries = assign_masks(distinct, max_distance, bucket_rows).select(
        bucket, "fingerprint"
    )
    sorted_entries = entries.repartition("bucket").sortWithinPartitions("bucket")
    ship_package(fingerprints.sparkSession)
    find_edges = partial(_find_spanning_edges, radius=max_distance)
    return connected_components(sorted_entries.mapInArrow(find_edges, "a long, b long"))


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, and its component's size and min key (`leader`)."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")
    simhash_udf = make_batched_udf(
        lambda: partial(simhash, shingle_words=shingle_words), "long"
    )
    fingerprint = simhash_udf(text_or_empty(text_column).cast("binary")).alias(
        "fingerprint"
    )
    hashed = write_checkpoint(
        docs.select(row_key(id_column, text_column).alias("key"), fingerprint)
    ).rows
    roots = cluster_fingerprints(hashed, max_distance)
    members = map_to_roots(
        hashed.withColumn("component", F.col("fingerprint")), "component", roots
    )
    components = members.groupBy("component").agg(
        F.min("key").alias("leader"), F.count("*").alias("component_size")
    )
    duplicate_groups = write_checkpoint(components.filter(F.col("component_size") > 1))
    return members.join(duplicate_groups.lookup, "component", "left").select(
        "key",
        "fingerprint",
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within `radius`, at most one edge per row."""
    for buckets, fingerprints in _align_batches_to_buckets(batches):
        indices = np.arange(len(buckets))
        root = indices.copy()
        starts = np.searchsorted(buckets, buckets)
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), starts, radius
        ):
            while (root[left] != root[right]).any():
                low, high = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
        non_roots = np.flatnonzero(root != indices)
        yield pa.record_batch(
            [fingerprints[non_roots], fingerprints[root[non_roots]]], ["a", "b"]
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted (bucket, fingerprint) rows so that no bucket is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_bucket_start:
            yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer
