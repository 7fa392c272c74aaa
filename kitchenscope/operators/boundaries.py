"""Boundary tables with `boundary_id`, `zipcode`, `geometry` and any additional attributes."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.functions.geometry import map_vertices
from kitchenscope.functions.projections import (
    PROJECTION_TYPES,
    Projection,
    parse_projection,
)
from kitchenscope.functions.text import normalize_zip
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.schemas import GEOMETRY_TYPE, require_columns
from kitchenscope.sources.geojson import ZIP_ATTRIBUTES
from kitchenscope.sources.scratch import materialize
from kitchenscope.sources.shipping import ship_package


def prepare_boundaries(areas: DataFrame, zip_column: str | None = None) -> DataFrame:
    """Add a normalised `zipcode` and, if missing, a `boundary_id` to a table of areas.

    The ZIP is read from `zip_column`, defaulting to the first of `ZIP_ATTRIBUTES` present.
    """
    require_columns(
        areas, ["geometry", *filter(None, [zip_column])], "a boundary table"
    )
    if dict(areas.dtypes)["geometry"] != GEOMETRY_TYPE:
        raise InputError(f"a boundary table needs its geometry as {GEOMETRY_TYPE}")
    source = zip_column or next(
        (name for name in ZIP_ATTRIBUTES if name in areas.columns), None
    )
    if "boundary_id" not in areas.columns:
        areas = materialize(
            areas.withColumn("boundary_id", F.monotonically_increasing_id())
        )
    excluded_columns = {"boundary_id", "zipcode", (source or "").lower()}
    return areas.select(
        "boundary_id",
        normalize_zip(named(source) if source else F.lit(None)).alias("zipcode"),
        *[
            named(name)
            for name in areas.columns
            if name.lower() not in excluded_columns
        ],
    )


def resolve_declared_crs(boundaries: DataFrame) -> DataFrame | None:
    """Build a lookup of each distinct `crs` with its projection `_method` and `_constants`.

    Both columns are null for an unsupported CRS. Return None if no row declares a CRS.
    """

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            methods, constants = zip(*map(_resolved, batch["crs"].to_pylist()))
            batch = batch.append_column("_method", pa.array(methods, pa.string()))
            yield batch.append_column(
                "_constants", pa.array(constants, pa.list_(pa.float64()))
            )

    if "crs" not in boundaries.columns or boundaries.select("crs").dropna().isEmpty():
        return None
    ship_package(boundaries.sparkSession)
    distinct_crs = boundaries.select("crs").dropna().distinct()
    schema = "crs string, _method string, _constants array<double>"
    return materialize(distinct_crs.mapInArrow(resolve_batches, schema))


def _resolved(name: str) -> tuple[str | None, list[float] | None]:
    try:
        projection = parse_projection(name)
        constants = projection.constants() if projection else []
    except (ValueError, ArithmeticError):
        return None, None
    if projection is None:
        return "degrees", constants
    is_valid = projection.scale > 0 and all(map(math.isfinite, constants))
    return (type(projection).__name__, constants) if is_valid else (None, None)


def reproject(
    boundaries: DataFrame,
    crs: Projection | str | None = None,
    crs_lookup: DataFrame | None = None,
) -> DataFrame:
    """Reproject geometries to longitude and latitude, leaving those already in degrees unchanged.

    A row's `crs` value takes precedence over the `crs` argument, so a table may mix coordinate
    systems. The column is dropped from the result. An unsupported CRS raises an error. Pass
    `crs_lookup` to reuse an existing `resolve_declared_crs` result for this table.
    """
    original = F.col("geometry")
    default_crs = parse_projection(crs) if isinstance(crs, str) else crs
    geometry = (
        original
        if default_crs is None
        else map_vertices(original, default_crs.to_degrees)
    )
    crs_lookup = resolve_declared_crs(boundaries) if crs_lookup is None else crs_lookup
    if crs_lookup is None:
        return boundaries.withColumn("geometry", geometry).drop("crs")
    if unknown := crs_lookup.filter(F.col("_method").isNull()).first():
        raise InputError(
            f"boundaries declare the unsupported coordinate system {unknown.crs!r}"
        )
    geometry = F.when(F.col("crs").isNull(), geometry)
    for method in PROJECTION_TYPES:
        converted = map_vertices(
            original, lambda point: method.convert(point, F.col("_constants"))
        )
        geometry = geometry.when(F.col("_method") == method.__name__, converted)
    joined = broadcast_or_salted_join(boundaries, crs_lookup, ["crs"], "left")
    output_columns = [named(name) for name in boundaries.columns if name != "crs"]
    return joined.withColumn("geometry", geometry.otherwise(original)).select(
        *output_columns
    )


def explode_rings(boundaries: DataFrame) -> DataFrame:
    """Explode `geometry` into one row per `ring`, indexed by `polygon_no` and `ring_no`."""
    polygons = boundaries.select(
        "*", F.posexplode("geometry").alias("polygon_no", "polygon")
    )
    rings = polygons.select("*", F.posexplode("polygon").alias("ring_no", "ring"))
    return rings.drop("geometry", "polygon")


def explode_vertices(boundaries: DataFrame) -> DataFrame:
    """Explode `geometry` into one row per stored vertex, with its indices, `x` and `y`."""
    vertices = explode_rings(boundaries).select(
        "*", F.posexplode("ring").alias("vertex_no", "at")
    )
    return vertices.select("*", "at.*").drop("ring", "at")
