"""Clean and validate CSV exports with varying headers. Input rows hold `file_id` and `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.csv_text import csv_header, csv_record_count
from kitchenscope.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from kitchenscope.schemas import FINDING_COLUMNS
from kitchenscope.sources.csv_files import parse_csv_documents

# Columns that are required to build an inspection history and have no fallback.
REQUIRED_COLUMNS = ("action", "grade", "inspection_date", "score")


def _header_contains(name: str) -> Column:
    return F.array_contains("header", name)


def _first_available(*names: str) -> Column:
    return F.coalesce(*[F.when(_header_contains(name), name) for name in names])


def clean_exports(files: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse and clean all files into a common schema. Fallbacks apply per file, not per row."""
    source_columns = [
        name for name in FINDING_COLUMNS if name != "is_critical_description"
    ]
    records = parse_csv_documents(files, "content", [*source_columns, "postal_code"])
    raw_zip = F.when(_header_contains("zipcode"), F.col("zipcode")).otherwise(
        F.col("postal_code")
    )
    empty_if_absent = {
        name: F.when(_header_contains(name), F.col(name)).otherwise("")
        for name in ("camis", "violation_description")
    }
    file_columns = [name for name in files.columns if name != "content"]
    return (
        clean(records.withColumn("zipcode", raw_zip), rules)
        .withColumns(empty_if_absent)
        .select(*file_columns, F.col("record_no").alias("row_no"), *FINDING_COLUMNS)
    )


def check_export_headers(files: DataFrame) -> DataFrame:
    """Report each file's record count, missing columns and applicable fallbacks."""
    content = F.col("content")
    missing = F.concat_ws(
        ",", *[F.when(~_header_contains(name), name) for name in REQUIRED_COLUMNS]
    )
    return files.withColumn("header", csv_header(content)).select(
        "file_id",
        csv_record_count(content).alias("record_count"),
        missing.alias("missing_columns"),
        (missing == "").alias("usable"),
        _first_available("zipcode", "postal_code").alias("zip_source"),
        _first_available("violation_code", "violation_description").alias(
            "count_source"
        ),
        _header_contains("camis").alias("has_camis"),
        (_header_contains("latitude") & _header_contains("longitude")).alias(
            "has_coordinates"
        ),
    )
