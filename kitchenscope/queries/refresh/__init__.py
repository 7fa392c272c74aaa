"""Incremental refresh queries that upsert the weekly pulls into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.refresh import diff_inspections
from kitchenscope.plans.analysis import analyze
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.plans.refresh import (
    audit_deliveries,
    merge_history,
    merge_rows,
    open_keyed_table,
    overwrite_history,
    overwrite_rows,
)
from kitchenscope.queries.inputs import load_cleaned_rows, table_path
from kitchenscope.schemas import FINDING_COLUMNS
from kitchenscope.sources.keyed_table import KeyedTable, read_current_rows
from kitchenscope.sources.scratch import create_scratch_dir


def _build_merged_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = open_keyed_table(spark, create_scratch_dir(spark))
    overwrite_rows(load_cleaned_rows(spark, data_dir), table)
    merge_rows(load_cleaned_rows(spark, data_dir, "refresh_rows"), table)
    return table


def upsert_refreshed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pulls into the stored cleaned rows and return the result."""
    merged_df = _build_merged_table(spark, data_dir).read()
    return merged_df.select("source", "row_seq", "pulled_at", *FINDING_COLUMNS)


def refreshed_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pulls, rebuild all outputs from the stored table, and report on each output."""
    cleaned_df = read_current_rows(spark, _build_merged_table(spark, data_dir).path)
    boundary_source = BoundarySource(table_path(data_dir, "zip_areas"))
    return analyze(cleaned_df, create_scratch_dir(spark), boundary_source)


def purge_replaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pulls, purge superseded rows, and report the rows remaining from each delivery."""
    table = _build_merged_table(spark, data_dir)
    table.purge()
    updates_df = load_cleaned_rows(spark, data_dir, "refresh_rows")
    return audit_deliveries(load_cleaned_rows(spark, data_dir), updates_df, table)


def refresh_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected inspections into the scored history and return it."""
    table = open_keyed_table(spark, create_scratch_dir(spark))
    overwrite_history(load_cleaned_rows(spark, data_dir), table)
    merge_history(load_cleaned_rows(spark, data_dir, "refresh_rows"), table)
    return table.read().drop("pulled_at")


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inspections added or corrected by the pulls."""
    updates_df = load_cleaned_rows(spark, data_dir, "refresh_rows")
    return diff_inspections(load_cleaned_rows(spark, data_dir), updates_df)
