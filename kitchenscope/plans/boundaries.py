"""Load boundaries from GeoJSON or Parquet for spatial joins and maps."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.projections import Projection
from kitchenscope.operators.boundaries import (
    resolve_declared_crs,
    prepare_boundaries,
    reproject,
)
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.sources.files import exists, read_documents, write_parquet
from kitchenscope.sources.geojson import (
    features_to_boundaries,
    build_file_report,
    scan_features,
)
from kitchenscope.sources.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoundarySource:
    """Path and read options for a boundary dataset.

    `path` points to GeoJSON files, a Parquet table of such files, or a Parquet table with a
    `geometry` column. `crs` is the fallback when the data declares no CRS; with neither,
    coordinates are assumed to be degrees. A GeoJSON file that declares an unknown CRS raises an
    error, or is reported and skipped if `skip_unknown_crs` is set.
    """

    path: str
    crs: Projection | str | None = None
    zip_column: str | None = None
    skip_unknown_crs: bool = False

    def load(self, spark: SparkSession, report_path: str | None = None) -> DataFrame:
        """Load boundaries with coordinates in degrees. For GeoJSON, also write a per-file report."""
        source_df = read_documents(spark, self.path)
        if "content" not in source_df.columns or "geometry" in source_df.columns:
            return reproject(prepare_boundaries(source_df, self.zip_column), self.crs)
        features_df = materialize(scan_features(source_df))
        has_unknown_crs = F.lit(False)
        crs_df = resolve_declared_crs(features_df.filter("readable"))
        if crs_df is not None:
            features_df = broadcast_or_salted_join(
                features_df, crs_df.drop("_constants"), ["crs"], "left"
            )
            has_unknown_crs = F.col("crs").isNotNull() & F.col("_method").isNull()
        _write_report(build_file_report(features_df, has_unknown_crs), report_path)
        if crs_df is not None and self.skip_unknown_crs:
            features_df = features_df.filter(~has_unknown_crs)
            crs_df = crs_df.dropna()
        boundaries_df = reproject(
            features_to_boundaries(features_df, self.zip_column), self.crs, crs_df
        )
        # Indexing reads the boundaries several times, and reprojection is expensive to recompute.
        return boundaries_df if crs_df is None else materialize(boundaries_df)


def scan_boundary_files(
    files_df: DataFrame, report_path: str | None = None
) -> DataFrame:
    """Parse boundaries from GeoJSON files without reprojecting, and write a per-file report."""
    features_df = materialize(scan_features(files_df))
    _write_report(build_file_report(features_df), report_path)
    return features_to_boundaries(features_df)


def _write_report(report_df: DataFrame, path: str | None) -> None:
    """Write the report to `path`, defaulting to a scratch directory, and log any problem counts."""
    path = path or f"{create_scratch_dir(report_df.sparkSession)}/boundary_files"
    totals = write_parquet(report_df, path).groupBy("status")
    totals = totals.agg(F.count("*"), F.sum("skipped_features"))
    for status, file_count, skipped_count in sorted(totals.collect()):
        if status != "ok" or skipped_count:
            message = "%d boundary files are %s, with %d features skipped; see %s"
            log.warning(message, file_count, status, skipped_count, path)


def load_if_present(
    spark: SparkSession, source: BoundarySource | None, report_path: str
) -> DataFrame | None:
    """Load optional boundaries; return None if no source is given or its path does not exist."""
    if source is None:
        return None
    if not exists(spark, source.path):
        log.warning("no boundaries at %s", source.path)
        return None
    return source.load(spark, report_path)


def import_boundaries(
    spark: SparkSession, source: BoundarySource, output_dir: str
) -> DataFrame:
    """Write the boundary table to `boundaries` and, for GeoJSON, a per-file report to `files`."""
    return write_parquet(
        source.load(spark, f"{output_dir}/files"), f"{output_dir}/boundaries"
    )
