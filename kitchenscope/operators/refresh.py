"""Reconcile the feed with later pulls, which replace whole inspections, and historical archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.dates import column_as_timestamp
from kitchenscope.operators.history import (
    INSPECTION_VALUE_COLUMNS,
    aggregate_inspections,
)
from kitchenscope.operators.ordered import top_n_per_group
from kitchenscope.operators.skew import deduplicate_by_key, fits_broadcast
from kitchenscope.schemas import INSPECTION_KEY, require_columns
from kitchenscope.sources.scratch import materialize

# An update counts as a correction if it changes any of these columns.
COMPARISON_COLUMNS = ("violation_count", "critical_violations", "score", "grade")


def deduplicate_pulls(pulls: DataFrame) -> DataFrame:
    """Deduplicate pulled rows by `row_seq` and convert `pulled_at` to a timestamp."""
    require_columns(pulls, ["row_seq", "pulled_at"], "a pull")
    typed = pulls.withColumn("pulled_at", column_as_timestamp(pulls, "pulled_at"))
    return deduplicate_by_key(typed, ["row_seq"])


def aggregate_pulls(
    cleaned: DataFrame, value_cols: Sequence[str] = INSPECTION_VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate and aggregate to one row per inspection and `pulled_at`. Supports streaming."""
    keys = [*INSPECTION_KEY, "pulled_at"]
    required_cols = [
        "row_seq",
        *keys,
        "violation_code",
        "is_critical_description",
        *value_cols,
    ]
    require_columns(cleaned, required_cols, "a pull")
    return aggregate_inspections(
        deduplicate_pulls(cleaned.select(*required_cols)), value_cols, keys
    )


def diff_inspections(cleaned: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return each pulled inspection's old and new values, labeled `new`, `changed` or `same`."""
    keys = list(INSPECTION_KEY)
    values = F.struct(*COMPARISON_COLUMNS)
    versions = aggregate_pulls(pulls, ["score", "grade"])
    updates = materialize(top_n_per_group(versions, keys, [F.desc("pulled_at")], 1))
    # Filtering to the updated inspections before aggregating only helps if it needs no shuffle.
    if fits_broadcast(updates.select(keys)):
        cleaned = cleaned.join(F.broadcast(updates.select(keys)), keys, "left_semi")
    original = aggregate_inspections(cleaned, ["score", "grade"]).select(
        *keys, values.alias("old")
    )
    joined = updates.select(*keys, values.alias("new")).join(original, keys, "left")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "new").when(old == new, "same").otherwise("changed")
    )
    diff_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in COMPARISON_COLUMNS
        for side in ("old", "new")
    ]
    return joined.select(*keys, change_type.alias("change"), *diff_cols)


def backfill(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge feed and archive inspections, tagged by `source`, keeping the feed row on conflict."""
    combined = feed.withColumn("source", F.lit("feed")).unionByName(
        archive.withColumn("source", F.lit("archive"))
    )
    return top_n_per_group(
        combined, INSPECTION_KEY, [F.col("source") != "feed"], 1
    ).drop("position")
