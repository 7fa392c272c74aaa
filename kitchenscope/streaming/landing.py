"""Streaming ingestion of feed pages and cleaning of raw rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kitchenscope.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from kitchenscope.operators.paging import (
    PAGE_KEY,
    is_successful_response,
    parse_page_records,
)
from kitchenscope.operators.spatial import assign_zips, index_boundaries
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.keyed_table import KeyedTable
from kitchenscope.sources.scratch import materialize
from kitchenscope.streaming.runtime import StreamJob

log = logging.getLogger(__name__)


def _get_pages_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    return KeyedTable(spark, f"{job.folder}/pages", PAGE_KEY, version="page_id")


def ingest_pages(responses: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert the records of each page's latest successful response into `pages`.

    Failed responses are written to `failures`.
    """
    pages_table = _get_pages_table(responses.sparkSession, job)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        failures_path = f"{job.folder}/failures/batch={batch_id}"
        if failure_count := write_parquet(
            batch_df.filter(~is_successful_response()), failures_path
        ).count():
            log.warning("batch %d has %d failed responses", batch_id, failure_count)
        latest_df = materialize(
            pages_table.newest(
                batch_df.filter(is_successful_response()).select(*PAGE_KEY, "page_id")
            )
        )
        records_df = parse_page_records(
            batch_df.join(latest_df, "page_id", "left_semi")
        )
        # Add a marker row per response so that an empty response still overwrites the old records.
        pages_table.put(records_df.unionByName(latest_df, allowMissingColumns=True))

    return job.for_each_batch(responses, ingest_batch)


def read_ingested_records(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the current records written by `ingest_pages`, excluding marker rows."""
    return _get_pages_table(spark, job).read().dropna(subset=["record_no"])


def clean_raw_stream(
    raw_df: DataFrame,
    job: StreamJob,
    boundaries: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append cleaned rows to `cleaned`, assigning ZIP codes if boundaries are given. Stateless."""
    cleaned_df = clean(raw_df, rules)
    if boundaries is not None:
        cleaned_df = assign_zips(cleaned_df, index_boundaries(boundaries))
    return job.append_to(cleaned_df, "cleaned")
