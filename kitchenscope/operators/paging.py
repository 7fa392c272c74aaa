"""Reassemble complete pulls from the recorded responses of a paginated feed.

A pull is read as contiguous pages from offset 0 through its first partial page. The page sequence
is resolved with joins and aggregations over page sizes rather than by sorting each pull, so one
very long pull parallelizes as well as many short ones.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.csv_text import csv_record_count
from kitchenscope.operators.skew import salted_join
from kitchenscope.schemas import FEED_COLUMNS
from kitchenscope.sources.csv_files import parse_csv_documents
from kitchenscope.sources.scratch import materialize

PAGE_KEY = ("pull_id", "page_offset")


def is_successful_response() -> Column:
    """Return whether a request succeeded. Timeouts evaluate to false."""
    return F.col("http_status").eqNullSafe(HTTPStatus.OK.value)


def _non_blank_body() -> Column:
    return F.when(F.col("body").rlike(r"\S"), F.col("body"))


def parse_page_records(responses: DataFrame) -> DataFrame:
    """Parse response bodies into one row per record, with its `record_no` within the page."""
    pages = responses.select(*PAGE_KEY, "page_id", _non_blank_body().alias("body"))
    records = parse_csv_documents(pages, "body", FEED_COLUMNS)
    return records.select(*PAGE_KEY, "record_no", "page_id", *FEED_COLUMNS)


def resolve_pagination(responses: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the status and latest successful response per pull and offset, without bodies.

    `walked` flags the pages to read, and `complete` flags the pulls whose contiguous pages reach
    a partial page or `max_rows` records. A `max_rows` of None or 0 means no limit.
    """
    if max_rows is not None and max_rows < 0:
        raise InputError(f"max_rows must not be negative, but is {max_rows}")
    pages = _get_latest_responses(responses, max_rows)
    offset = F.col("page_offset")
    record_count = F.col("records")
    next_offsets = (
        pages.filter(record_count > 0)
        .select(
            "pull_id",
            (offset + record_count).alias("page_offset"),
            F.lit(True).alias("follows"),
        )
        .distinct()
    )
    is_orphan_page = (
        record_count.isNotNull() & (offset != 0) & F.col("follows").isNull()
    )
    is_last_page = record_count < F.col("page_limit")
    if max_rows:
        is_last_page |= offset + record_count >= max_rows
    stop_offsets = (
        pages.join(next_offsets, list(PAGE_KEY), "left")
        .groupBy("pull_id")
        .agg(
            F.min(F.when(is_orphan_page, offset)).alias("first_stray"),
            F.min(F.when(is_last_page, offset)).alias("first_last"),
        )
    )
    orphan_offset = F.col("first_stray")
    last_offset = F.col("first_last")
    is_reachable = F.coalesce(
        offset <= F.least(orphan_offset - 1, last_offset), F.lit(True)
    )
    page_status = salted_join(pages, stop_offsets, ["pull_id"]).select(
        *pages.columns,
        (record_count.isNotNull() & is_reachable).alias("walked"),
        (
            last_offset.isNotNull()
            & (orphan_offset.isNull() | (last_offset < orphan_offset))
        ).alias("complete"),
    )
    return materialize(page_status)


def _get_latest_responses(responses: DataFrame, max_rows: int | None) -> DataFrame:
    """Return the latest successful response per offset, counting records only for readable pages."""
    successful_page_id = F.when(is_successful_response(), F.col("page_id"))
    pages = responses.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("responses"),
        F.count_if(~is_successful_response()).alias("failed_responses"),
        F.max(successful_page_id).alias("page_id"),
        F.max_by("page_limit", successful_page_id).alias("page_limit"),
    )
    pages = materialize(pages)
    is_readable = F.col("page_id").isNotNull()
    if max_rows:
        is_readable &= F.col("page_offset") < max_rows
    bodies = (
        responses.filter(is_readable).select("page_id", "body").join(pages, "page_id")
    )
    counted = bodies.select(
        *pages.columns, csv_record_count(_non_blank_body()).alias("records")
    )
    return materialize(
        counted.unionByName(pages.filter(~is_readable), allowMissingColumns=True)
    )


def audit_pulls(page_status: DataFrame) -> DataFrame:
    """Summarize each pull's requests, failures, read progress and resume offset."""
    pulls = page_status.groupBy("pull_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("failed_responses").alias("failed_responses"),
        F.count_if("walked").alias("pages_read"),
        F.sum(F.when(F.col("walked"), F.col("records")).otherwise(0)).alias(
            "rows_read"
        ),
        F.bool_and("complete").alias("complete"),
    )
    return pulls.withColumn(
        "resume_offset", F.when(~F.col("complete"), F.col("rows_read"))
    )


def extract_complete_pulls(
    responses: DataFrame, page_status: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the records of complete pulls, with a zero-based `row_no` within each pull."""
    page_ids = page_status.filter(F.col("walked") & F.col("complete")).select("page_id")
    if max_rows:
        responses = responses.filter(F.col("page_offset") < max_rows)
    row_no = (F.col("page_offset") + F.col("record_no")).alias("row_no")
    # `page_status` is materialized, so Spark knows its size and broadcasts it when possible,
    # which avoids shuffling the response bodies.
    pages = responses.join(page_ids, "page_id", "left_semi")
    records = parse_page_records(pages).select("pull_id", row_no, *FEED_COLUMNS)
    return records.filter(F.col("row_no") < max_rows) if max_rows else records
