"""Checkpointing for corpus jobs, and helpers for passing whole rows through joins."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.llm.text import text_or_empty
from kitchenscope.operators.skew import BROADCAST_SETTING, get_broadcast_threshold
from kitchenscope.sources.scratch import (
    materialize_measuring,
    create_scratch_dir,
    scratch_scope,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

# Conservative size estimate for a row of a few numeric columns in a broadcast hash table.
_NARROW_ROW_BYTES = 512

# Approximate number of broadcasts a multi-step job holds in memory before the oldest are released.
_BROADCASTS_HELD = 16


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame in the shared checkpoint directory, with metrics collected during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]

    @property
    def lookup(self) -> DataFrame:
        """The rows for use in a join, with a broadcast hint if the row count is small enough.

        Assumes narrow rows. Larger tables get their own shuffle, which lets AQE split skewed keys.
        """
        can_broadcast = self.count * _NARROW_ROW_BYTES <= get_broadcast_threshold(
            self.rows.sparkSession
        )
        return F.broadcast(self.rows) if can_broadcast else self.rows


def write_checkpoint(
    df: DataFrame, folder: str | None = None, /, **metrics: Column
) -> Checkpoint:
    """Materialize a DataFrame so that it survives executor loss, and clean up its shuffle files."""
    with _override_conf(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows, observed = materialize_measuring(
            df, folder, count=F.count("*"), **metrics
        )
    return Checkpoint(rows, observed["count"], observed)


def checkpoint_final_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> Checkpoint:
    """Checkpoint the result of `steps` and delete its intermediate checkpoints."""
    folder = create_scratch_dir(spark)
    with scratch_scope(spark):
        return write_checkpoint(steps(), folder)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Share one broadcast budget across the enclosed steps, and broadcast only through `lookup`.

    Automatic broadcast joins are disabled because Spark decides by file size, not in-memory size.
    """
    threshold = str(get_broadcast_threshold(spark) // _BROADCASTS_HELD)
    with _override_conf(
        spark, {BROADCAST_SETTING: threshold, _BROADCAST_THRESHOLD_CONF: "-1"}
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        named(id_column).isNull().alias("anonymous"),
        named(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("digest"),
    )


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct and add `extra_cols`, avoiding name collisions."""
    columns = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(F.struct(*map(named, df.columns)).alias("row"), *columns)


def unpack_rows(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `pack_rows`, adding or replacing those named in `results`."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in (results or {}).items()
    }
    return df.select(*columns.values())
