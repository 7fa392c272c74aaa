"""Input table readers and preprocessing steps shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.cleaning import clean
from kitchenscope.operators.history import aggregate_inspections
from kitchenscope.operators.scoring import add_hygiene_index
from kitchenscope.operators.summaries import summarize_by_area, summarize_latest_month
from kitchenscope.sources.files import read_text_table

_TEXT_TABLES = (
    "inspection_rows",
    "refresh_rows",
    "archive_rows",
    "feed_pages",
    "export_files",
    "parcel_files",
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory, which may be a file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "inspection_rows"
) -> DataFrame:
    """Read an input table without cleaning it."""
    path = table_path(data_dir, table_name)
    return (
        read_text_table(spark, path)
        if table_name in _TEXT_TABLES
        else spark.read.parquet(path)
    )


def load_cleaned_rows(
    spark: SparkSession, data_dir: str, table_name: str = "inspection_rows"
) -> DataFrame:
    """Read and clean a table of raw rows."""
    return clean(read_table(spark, data_dir, table_name))


def inspections(spark: SparkSession, data_dir: str, *value_cols: str) -> DataFrame:
    """Aggregate the feed to one row per inspection, with counts and only the given value columns."""
    return aggregate_inspections(load_cleaned_rows(spark, data_dir), value_cols)


def load_scored_inspections(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    """Load feed inspections with score, hygiene index and `value_cols`, without sequence columns."""
    return add_hygiene_index(inspections(spark, data_dir, "score", *value_cols))


def load_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed by ZIP and month."""
    return summarize_by_area(
        load_scored_inspections(spark, data_dir, "action", "zipcode")
    )


def load_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly summary row for each ZIP."""
    return summarize_latest_month(
        load_scored_inspections(spark, data_dir, "action", "zipcode")
    )
