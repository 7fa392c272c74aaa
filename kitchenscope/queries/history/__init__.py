"""Queries on establishment histories and the hygiene index."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.establishments import (
    find_closure_streaks,
    summarize_inspection_gaps,
)
from kitchenscope.operators.history import build_history, sequence_violations
from kitchenscope.operators.linking import link_ids, add_business_id
from kitchenscope.plans.history import (
    publish_scale,
    write_backfilled_history,
    write_history,
)
from kitchenscope.queries.inputs import (
    load_cleaned_rows,
    inspections,
    load_scored_inspections,
)
from kitchenscope.sources.scratch import create_scratch_dir


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inspection, sequenced within each establishment."""
    return build_history(load_cleaned_rows(spark, data_dir))


def rollup_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histories from the archive, whose schema has postal codes and no violation codes."""
    return build_history(load_cleaned_rows(spark, data_dir, "archive_rows"))


def scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with each inspection's hygiene index."""
    return write_history(
        load_cleaned_rows(spark, data_dir),
        f"{create_scratch_dir(spark)}/history.parquet",
    )


def combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scored history from the archive; the feed takes precedence where they overlap."""
    feed_df = load_cleaned_rows(spark, data_dir)
    archive_df = load_cleaned_rows(spark, data_dir, "archive_rows")
    return write_backfilled_history(
        feed_df, archive_df, f"{create_scratch_dir(spark)}/history.parquet"
    )


def index_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global scaling statistics used to compute the hygiene index."""
    return publish_scale(load_cleaned_rows(spark, data_dir), create_scratch_dir(spark))


def violation_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each establishment's violation rows chronologically, with the gap to the previous row."""
    return sequence_violations(load_cleaned_rows(spark, data_dir))


def reinspection_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive inspections by ZIP and previous grade."""
    return summarize_inspection_gaps(inspections(spark, data_dir, "grade", "zipcode"))


def closure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each closure to its reopening and report the duration and change in hygiene."""
    return find_closure_streaks(load_scored_inspections(spark, data_dir, "action"))


def link_establishment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group establishment IDs into businesses, linked transitively by shared buildings and phones."""
    return link_ids(load_cleaned_rows(spark, data_dir))


def linked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each business's history across its linked IDs; `camis` is the ID that was inspected."""
    linked_df = add_business_id(load_cleaned_rows(spark, data_dir))
    return build_history(linked_df, entity="group_camis", carry=["camis"])
