"""Incrementally update stored tables from new pulls, without a full rebuild.

A pull replaces entire inspections, and the latest `pulled_at` takes precedence. Stored rows retain
their `pulled_at`, so merges are idempotent and pulls can be applied in any order or batch size.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.columns import all_not_null
from kitchenscope.operators.history import build_inspections, compute_history_upserts
from kitchenscope.operators.refresh import deduplicate_pulls, aggregate_pulls
from kitchenscope.operators.scoring import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    INDEX_COLUMNS,
    Weights,
    fit_scale,
)
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.plans.history import score_history
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.keyed_table import KeyedTable
from kitchenscope.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def open_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the cleaned or history table at `path`, keyed by inspection."""
    return KeyedTable(spark, path, INSPECTION_KEY, version="pulled_at")


def _add_null_pulled_at(df: DataFrame) -> DataFrame:
    return df.withColumn("pulled_at", F.lit(None).cast("timestamp_ntz"))


def overwrite_rows(cleaned_df: DataFrame, table: KeyedTable) -> int:
    """Overwrite the table with cleaned rows; return the number dropped for a null ID or date."""
    table.replace(_prepare_keyed_rows(_add_null_pulled_at(cleaned_df), "base"))
    return _report_dropped(cleaned_df)


def merge_rows(pulls_df: DataFrame, table: KeyedTable) -> int:
    """Upsert cleaned pulls; return the number of rows dropped for a null ID or date."""
    with scratch_scope(table.spark):
        deduplicated_df = materialize(deduplicate_pulls(pulls_df))
        table.upsert(_prepare_keyed_rows(deduplicated_df, "refresh"))
        return _report_dropped(deduplicated_df)


def _prepare_keyed_rows(cleaned_df: DataFrame, source: str) -> DataFrame:
    return cleaned_df.filter(all_not_null(INSPECTION_KEY)).withColumn(
        "source", F.lit(source)
    )


def _report_dropped(cleaned_df: DataFrame) -> int:
    dropped_count = cleaned_df.filter(~all_not_null(INSPECTION_KEY)).count()
    log.info(
        "dropped %d rows for lack of an establishment id or a readable date",
        dropped_count,
    )
    return dropped_count


def overwrite_history(
    cleaned_df: DataFrame, table: KeyedTable, weights: Weights = DEFAULT_WEIGHTS
) -> None:
    """Overwrite the table with a scored history built from cleaned rows."""
    with scratch_scope(table.spark):
        table.replace(
            _add_null_pulled_at(score_history(build_inspections(cleaned_df), weights))
        )


def merge_history(
    pulls_df: DataFrame, table: KeyedTable, weights: Weights = DEFAULT_WEIGHTS
) -> None:
    """Merge cleaned pulls into a scored history, producing the same rows as a full rebuild.

    Sequence columns are recomputed only for establishments in the pulls. The whole table is
    rewritten only if the hygiene index of other rows changes, which requires a new minimum,
    maximum or median.
    """
    with scratch_scope(table.spark):
        existing_df = table.read()
        latest_df = materialize(table.newest(materialize(aggregate_pulls(pulls_df))))
        upserts_df = materialize(compute_history_upserts(existing_df, latest_df))
        upsert_keys_df = upserts_df.select(*INSPECTION_KEY)
        unchanged_df = broadcast_or_salted_join(
            existing_df, upsert_keys_df, INSPECTION_KEY, "left_anti"
        )
        merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
        scale = fit_scale(materialize(merged_df.select(*COMPONENTS)), weights)
        rescored_df = scale.apply(
            unchanged_df.withColumn("_old_index", F.struct(*INDEX_COLUMNS))
        )
        if rescored_df.filter(
            F.struct(*INDEX_COLUMNS) != F.col("_old_index")
        ).isEmpty():
            table.put(scale.apply(upserts_df).select(*existing_df.columns))
        else:
            table.replace(scale.apply(merged_df))


def audit_deliveries(
    base_df: DataFrame, pulls_df: DataFrame, table: KeyedTable
) -> DataFrame:
    """Reconcile each batch's delivered row count with the rows remaining in the table's files.

    All data files are read without version filtering, which exposes stale rows left by a purge.
    """
    batch_key = F.struct("source", "pulled_at").alias("delivery")
    delivered_df = _prepare_keyed_rows(_add_null_pulled_at(base_df), "base").select(
        batch_key
    )
    delivered_df = delivered_df.union(
        _prepare_keyed_rows(deduplicate_pulls(pulls_df), "refresh").select(batch_key)
    )
    stored_df = table.spark.read.parquet(table.path, recursiveFileLookup=True)
    retained_counts_df = stored_df.groupBy(batch_key).agg(
        F.count("*").alias("kept_rows"),
        F.count_distinct(*INSPECTION_KEY).alias("kept_inspections"),
    )
    audit_df = (
        delivered_df.groupBy("delivery")
        .count()
        .join(retained_counts_df, "delivery", "left")
        .fillna(0)
    )
    return audit_df.select(
        "delivery.*",
        F.col("count").alias("delivered_rows"),
        "kept_rows",
        "kept_inspections",
        (F.col("count") - F.col("kept_rows")).alias("replaced_rows"),
    )
