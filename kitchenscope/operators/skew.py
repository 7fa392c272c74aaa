"""Hot key detection and skew-resistant joins."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from kitchenscope.functions.columns import named

HOT_KEY_SETTING = "spark.kitchenscope.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

BROADCAST_SETTING = "spark.kitchenscope.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Per-row overhead in a broadcast table.
_ROW_BYTES = 64

# Only the largest keys are salted. Any other key holds under 1/10,000 of the rows, about one
# shuffle partition, and produces the same result without salting.
MAX_HOT_KEYS = 10_000

# A hot key is split into 8, 64, 512 or 4096 salt buckets.
_SALT_COUNT_BASE = 8
_MAX_SALT_EXPONENT = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its uncompressed size is within the broadcast threshold."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], times: str | None = None
) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if there are no hot keys.

    Costs one pre-aggregated pass over the key columns. Keys are identified by hash, so at worst a
    collision salts a key unnecessarily. For pre-aggregated input, `times` names the column holding
    the number of source rows that each row represents.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    key_hash = F.xxhash64(*map(named, keys))
    key_counts = df.groupBy(key_hash).agg(
        (F.sum(times) if times else F.count("*")).alias("count")
    )
    hot_keys = (
        key_counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    salt_tiers = defaultdict(list)
    for hash_value, row_count in hot_keys.collect():
        exponent = min(
            math.ceil(math.log(row_count / threshold, _SALT_COUNT_BASE)),
            _MAX_SALT_EXPONENT,
        )
        salt_tiers[_SALT_COUNT_BASE**exponent].append(hash_value)
    if not salt_tiers:
        return None
    cases = [
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in salt_tiers.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def add_salt(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, with `_salt` added if any key is hot.

    A hot key's rows in `df` are bucketed by partition ID and the first atomic non-key column.
    This distributes even identical rows, preserves column pruning, and is deterministic across
    task retries. The key's few rows in `lookup` are replicated to every bucket.
    """
    num_buckets = salt_buckets_per_key(df, keys)
    if num_buckets is None:
        return df, lookup, list(keys)
    salt_cols = [f.name for f in df.schema if isinstance(f.dataType, AtomicType)]
    salt_cols = [named(name) for name in salt_cols if name not in keys]
    salt = F.pmod(F.hash(F.spark_partition_id(), *salt_cols[:1]), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        df.withColumn("_salt", salt),
        lookup.withColumn("_salt", all_salts),
        [*keys, "_salt"],
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys in `df` to avoid skew.

    Adaptive query execution cannot split a skewed partition when the other side comes directly
    from an aggregation, as most lookups here do. It still broadcasts a lookup that turns out to
    be small. The join keys must have the same types on both sides.
    """
    df, lookup, salted_keys = add_salt(df, lookup, keys)
    return df.join(lookup, salted_keys, how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized, usually much smaller lookup, such as a change set.

    Broadcasts the lookup if it fits, to avoid shuffling `df`. Otherwise uses a salted join.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, without shuffling all of a key's rows to one task.

    Spark partially aggregates before the shuffle in batch queries but not in streaming queries,
    so streaming input is first deduplicated locally within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    keys = list(keys)
    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(keys)
