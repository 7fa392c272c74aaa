"""Download job: convert paginated feed responses into one CSV dataset per complete pull."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.operators.paging import (
    audit_pulls,
    extract_complete_pulls,
    resolve_pagination,
)
from kitchenscope.schemas import DOWNLOADED_ROWS_SCHEMA, FEED_COLUMNS
from kitchenscope.sources.csv_files import read_csv, write_csv
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Maximum number of failed pulls to log; the `pulls` table has the full list.
_PULLS_LOGGED = 20


@dataclass(frozen=True)
class DownloadReport:
    """Response, row and pull counts for a download."""

    responses: int
    rows_saved: int
    complete_pulls: int
    failed_pulls: int


def download(
    responses_df: DataFrame, output_dir: str, max_rows: int | None = None
) -> DownloadReport:
    """Write each complete pull to `records/pull_id=N`, and an audit of all pulls to `pulls`.

    `responses_df` comes from `Pull.responses` or from previously recorded responses. A pull with
    a missing page or no final page writes no records. `row_no` preserves feed order across files.
    """
    with scratch_scope(responses_df.sparkSession):
        pagination = resolve_pagination(responses_df, max_rows)
        write_csv(
            extract_complete_pulls(responses_df, pagination, max_rows),
            f"{output_dir}/records",
            ["pull_id"],
        )
        pulls_df = write_parquet(audit_pulls(pagination), f"{output_dir}/pulls")
    is_complete = F.col("complete")
    rows_saved = F.least("rows_read", F.lit(max_rows or None))
    totals_df = pulls_df.agg(
        F.sum("responses"),
        F.sum(F.when(is_complete, rows_saved)),
        F.count_if(is_complete),
        F.count_if(~is_complete),
    )
    report = DownloadReport(*(total or 0 for total in totals_df.first()))
    log.info(
        "saved %d rows of %d pulls to %s",
        report.rows_saved,
        report.complete_pulls,
        output_dir,
    )
    if report.failed_pulls:
        failed_pulls = (
            pulls_df.filter(~is_complete).orderBy("pull_id").take(_PULLS_LOGGED)
        )
        failure_details = ", ".join(
            f"{pull.pull_id} at offset {pull.resume_offset}" for pull in failed_pulls
        )
        log.warning(
            "%d pulls failed, see %s/pulls: %s",
            report.failed_pulls,
            output_dir,
            failure_details,
        )
    return report


def read_download(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read the records written by `download`, keeping feed values as raw strings."""
    records_df = read_csv(spark, f"{download_dir}/records", DOWNLOADED_ROWS_SCHEMA)
    return records_df.select("pull_id", "row_no", *FEED_COLUMNS)
