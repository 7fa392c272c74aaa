"""Cleaning jobs that turn raw rows or a directory of exports into a cleaned Parquet table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from kitchenscope.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from kitchenscope.operators.exports import clean_exports
from kitchenscope.operators.quality import find_unusable_rows
from kitchenscope.operators.spatial import COORDINATES, assign_zips, index_boundaries
from kitchenscope.plans.boundaries import BoundarySource, load_if_present
from kitchenscope.sources.files import read_documents, write_parquet
from kitchenscope.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The written table and input row count. The table has more rows only if boundaries overlap."""

    table: DataFrame
    rows_loaded: int


def write_cleaned(
    raw_df: DataFrame,
    path: str,
    boundaries: BoundarySource | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean and write raw rows in one pass, assigning ZIPs by spatial join when possible.

    The report on GeoJSON boundary files is written to `<path>.boundary_files`.
    """
    spark = raw_df.sparkSession
    observation = Observation()
    cleaned_df = clean(raw_df, rules)
    with scratch_scope(spark):
        boundaries_df = load_if_present(
            spark, boundaries, f"{path.rstrip('/')}.boundary_files"
        )
        can_assign_zips = boundaries_df is not None and set(COORDINATES).issubset(
            cleaned_df.columns
        )
        if can_assign_zips:
            cleaned_df = assign_zips(
                cleaned_df,
                index_boundaries(boundaries_df),
                observation,
                whole_rows=True,
            )
        elif boundaries:
            log.warning(
                "keeping the stated ZIPs, for lack of boundaries or of coordinates"
            )
        output_df = write_parquet(cleaned_df, path)
    rows_written = output_df.count()
    result = CleaningResult(
        output_df,
        observation.get["rows"] if can_assign_zips and rows_written else rows_written,
    )
    log.info("loaded %d rows and wrote them cleaned to %s", result.rows_loaded, path)
    return result


def write_cleaned_exports(
    spark: SparkSession,
    exports_path: str,
    path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean CSV files with differing schemas into one table that records each row's source file."""
    return write_parquet(
        clean_exports(read_documents(spark, exports_path), rules), path
    )


def write_quarantine(
    raw_df: DataFrame, path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Quarantine raw rows that the analysis would drop, with the reason, for manual correction."""
    with scratch_scope(raw_df.sparkSession):
        return write_parquet(find_unusable_rows(raw_df, rules), path)
