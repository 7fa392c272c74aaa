"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.cleaning import clean
from kitchenscope.queries.geography import SPATIAL_JOIN_COLUMNS
from kitchenscope.queries.inputs import read_table, table_path
from kitchenscope.schemas import (
    FEED_RESPONSES_SCHEMA,
    PULLED_ROWS_SCHEMA,
    RAW_ROWS_SCHEMA,
)
from kitchenscope.sources.files import repartition_small_scan, get_size_if_few_files
from kitchenscope.sources.scratch import create_scratch_dir
from kitchenscope.streaming.inspections import (
    history_table,
    keep_history,
    keep_status,
    keep_summary,
    status_table,
    summary_table,
)
from kitchenscope.streaming.landing import (
    clean_raw_stream,
    ingest_pages,
    read_ingested_records,
)
from kitchenscope.streaming.pulls import (
    emit_closure_alerts,
    score_pulls,
    get_scores_table,
)
from kitchenscope.streaming.runtime import StreamJob, read_file_stream


def _read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "inspection_rows",
    schema: str = RAW_ROWS_SCHEMA,
) -> DataFrame:
    # File streams require a directory or a glob; the braces form a glob that also matches one file.
    stream_df = read_file_stream(
        spark, table_path(data_dir, f"{{{table_name}}}"), schema
    )
    backlog_df = spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    return repartition_small_scan(stream_df, get_size_if_few_files(backlog_df))


def stream_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed pages and return the records from each page's latest successful response."""
    job = StreamJob(create_scratch_dir(spark))
    ingest_pages(
        _read_input_stream(spark, data_dir, "feed_pages", FEED_RESPONSES_SCHEMA), job
    ).awaitTermination()
    return read_ingested_records(spark, job)


def stream_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming rows and spatially join them to ZIP boundaries."""
    job = StreamJob(create_scratch_dir(spark))
    boundaries_df = read_table(spark, data_dir, "zip_areas")
    clean_raw_stream(
        _read_input_stream(spark, data_dir), job, boundaries_df
    ).awaitTermination()
    return spark.read.parquet(f"{job.folder}/cleaned").select(*SPATIAL_JOIN_COLUMNS)


def stream_establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update establishment histories incrementally, handling late and out-of-order rows."""
    job = StreamJob(create_scratch_dir(spark))
    keep_history(clean(_read_input_stream(spark, data_dir)), job).awaitTermination()
    return history_table(spark, job).read()


def stream_zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the monthly ZIP summary after each micro-batch and return the final version."""
    job = StreamJob(create_scratch_dir(spark))
    keep_summary(clean(_read_input_stream(spark, data_dir)), job).awaitTermination()
    return summary_table(spark, job).read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one record per establishment with its latest inspection and current letter grade."""
    job = StreamJob(create_scratch_dir(spark))
    keep_status(clean(_read_input_stream(spark, data_dir)), job).awaitTermination()
    return status_table(spark, job).read()


def stream_closure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each inspection in the weekly pulls that resulted in a closure."""
    job = StreamJob(create_scratch_dir(spark))
    updates_df = clean(
        _read_input_stream(spark, data_dir, "refresh_rows", PULLED_ROWS_SCHEMA)
    )
    emit_closure_alerts(updates_df, job).awaitTermination()
    return spark.read.parquet(f"{job.folder}/alerts")


def stream_score_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inspections in the weekly pulls using the feed's published scaling statistics."""
    job = StreamJob(create_scratch_dir(spark))
    updates_df = clean(
        _read_input_stream(spark, data_dir, "refresh_rows", PULLED_ROWS_SCHEMA)
    )
    score_pulls(updates_df, job, clean(read_table(spark, data_dir))).awaitTermination()
    return get_scores_table(spark, job).read()
