"""Queries for feed downloads and CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.cleaning import blank_missing
from kitchenscope.operators.exports import check_export_headers
from kitchenscope.operators.paging import audit_pulls, resolve_pagination
from kitchenscope.plans.cleaning import write_cleaned_exports
from kitchenscope.plans.download import download, read_download
from kitchenscope.queries.inputs import read_table, table_path
from kitchenscope.sources.csv_files import read_csv, write_csv
from kitchenscope.sources.scratch import create_scratch_dir

SAMPLE_ROWS = 25


def download_feed(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Download the records of every complete pull to CSV and read them back."""
    output_dir = create_scratch_dir(spark)
    download(read_table(spark, data_dir, "feed_pages"), output_dir, max_rows)
    return read_download(spark, output_dir)


def download_row_cap(
    spark: SparkSession, data_dir: str, max_rows: int | None = SAMPLE_ROWS
) -> DataFrame:
    """Download a sample: the first `max_rows` records of each pull that does not fail earlier."""
    return download_feed(spark, data_dir, max_rows)


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's completion status, row count and, if incomplete, resume offset."""
    return audit_pulls(resolve_pagination(read_table(spark, data_dir, "feed_pages")))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows to CSV and read them back as strings, with missing-value markers as nulls."""
    path = f"{create_scratch_dir(spark)}/rows"
    write_csv(read_table(spark, data_dir), path)
    return blank_missing(read_csv(spark, path))


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV exports with differing headers into a common schema."""
    path = f"{create_scratch_dir(spark)}/cleaned.parquet"
    cleaned_df = write_cleaned_exports(
        spark, table_path(data_dir, "export_files"), path
    )
    return cleaned_df.drop("file_name")


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns missing from each export's header and the fallbacks that apply."""
    return check_export_headers(read_table(spark, data_dir, "export_files"))
