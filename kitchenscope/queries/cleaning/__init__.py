"""Cleaning queries and data quality reports for the raw rows."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.cleaning import clean
from kitchenscope.operators.quality import (
    profile_field_quality,
    find_duplicate_rows,
    count_normalized_values,
)
from kitchenscope.plans.cleaning import write_cleaned, write_quarantine
from kitchenscope.queries.inputs import read_table
from kitchenscope.sources.scratch import create_scratch_dir


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with typed date and score, normalized grade and ZIP, and a critical flag."""
    path = f"{create_scratch_dir(spark)}/cleaned.parquet"
    return write_cleaned(read_table(spark, data_dir), path).table


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and valid values in each field that the analysis depends on."""
    return profile_field_quality(read_table(spark, data_dir))


def cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw grades and ZIPs that cleaning changes, with their normalized values."""
    return count_normalized_values(read_table(spark, data_dir))


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that the history or ZIP summary would drop, with a reason for each."""
    quarantined_df = write_quarantine(
        read_table(spark, data_dir), f"{create_scratch_dir(spark)}/quarantine"
    )
    return clean(quarantined_df).select(
        "row_seq", "reason", "camis", "RAW_inspection_date"
    )


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate feed rows, which inflate violation counts."""
    return find_duplicate_rows(read_table(spark, data_dir))
