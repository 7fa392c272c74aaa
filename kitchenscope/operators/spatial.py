"""Point-in-polygon join that assigns each row the ZIP of the boundary containing its coordinates.

The plane is divided into a grid of wide, short cells. For each polygon, a cell stores only the few
edges that a ray cast to the right could intersect. Each row is then matched with an equi-join on
its cell and a cheap exact test, regardless of the polygon's vertex count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kitchenscope.functions.columns import (
    finite_or_null,
    resolve_name_collisions,
    named,
)
from kitchenscope.functions.geometry import ring_edges, strictly_inside
from kitchenscope.functions.packing import pack_texts, unpack_texts
from kitchenscope.functions.text import parse_number
from kitchenscope.operators.boundaries import explode_rings, prepare_boundaries
from kitchenscope.operators.history import aggregate_inspections
from kitchenscope.operators.skew import add_salt, get_broadcast_threshold
from kitchenscope.sources.scratch import materialize_measuring

COORDINATES = ("latitude", "longitude")

# Size of one edge and one cell (excluding its attributes) in a broadcast table.
_EDGE_BYTES = 48
_CELL_BYTES = 128

_CELL_KEY = ("_band", "_column")

# Cells are shuffled in groups of 2^3 bands, so data shared by a boundary's cells compresses well.
_STACK_BITS = 3

# Boundaries expand greatly when split into cells, so tasks are sized by edge count, not by bytes.
_EDGES_PER_TASK = 250_000

# Hot cells cannot be detected in advance in a stream, so every cell gets this many salt buckets.
STREAM_SALTS_SETTING = "spark.kitchenscope.streamSalts"
DEFAULT_STREAM_SALTS = 16


@dataclass(frozen=True)
class BoundaryGrid:
    """Spatial index of boundaries for point lookups. Build it once with `index_boundaries`."""

    cells: DataFrame
    cell_width: float
    cell_height: float
    size_in_bytes: int


def index_boundaries(boundaries: DataFrame) -> BoundaryGrid:
    """Build a grid index of boundaries, which must use the same coordinate system as the points."""
    boundaries = prepare_boundaries(boundaries)
    width, height, edge_count = _compute_grid_stats(_orient_edges_upward(boundaries))
    parallelism = boundaries.sparkSession.sparkContext.defaultParallelism
    # Repartition whole boundaries once to avoid shuffling their much larger edges and strips.
    boundaries = boundaries.repartition(
        max(parallelism, edge_count // _EDGES_PER_TASK), "boundary_id"
    )

    strips = (
        _orient_edges_upward(boundaries)
        .withColumn("_band", _explode_cell_range(F.col("y1"), F.col("y2"), height))
        .groupBy("boundary_id", "polygon_no", "_band")
        .agg(
            F.min(F.least("x1", "x2")).alias("_left"),
            F.max(F.greatest("x1", "x2")).alias("_right"),
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("_edges"),
        )
    )
    candidate_edges = F.filter(
        "_edges",
        lambda edge: _cell_index(F.greatest(edge.x1, edge.x2), width)
        >= F.col("_column"),
    )
    attributes = F.struct(
        *[named(name) for name in boundaries.columns if name != "geometry"]
    )
    cells = (
        strips.join(
            boundaries.select("boundary_id", attributes.alias("_boundary")),
            "boundary_id",
        )
        .withColumn(
            "_column", _explode_cell_range(F.col("_left"), F.col("_right"), width)
        )
        .select(
            *_CELL_KEY, "_left", "_right", candidate_edges.alias("_edges"), "_boundary"
        )
    )
    cell_bytes = F.size("_edges") * _EDGE_BYTES + F.octet_length(F.to_json("_boundary"))
    cells, metrics = materialize_measuring(cells, size=F.sum(cell_bytes + _CELL_BYTES))
    return BoundaryGrid(cells, width, height, metrics["size"] or 0)


def _orient_edges_upward(boundaries: DataFrame) -> DataFrame:
    xs = F.flatten(F.flatten("geometry")).x
    geometries = boundaries.select(
        "boundary_id", "geometry", (F.array_max(xs) - F.array_min(xs)).alias("span")
    )
    edges = explode_rings(geometries).select("*", F.inline(ring_edges(F.col("ring"))))
    is_upward = F.col("y1") <= F.col("y2")
    return edges.select(
        "boundary_id",
        "polygon_no",
        "span",
        F.when(is_upward, F.col("x1")).otherwise(F.col("x2")).alias("x1"),
        F.least("y1", "y2").alias("y1"),
        F.when(is_upward, F.col("x2")).otherwise(F.col("x1")).alias("x2"),
        F.greatest("y1", "y2").alias("y2"),
    )


def _compute_grid_stats(edges: DataFrame) -> tuple[float, float, int]:
    """Return the cell width, cell height and edge count.

    The width is the boundary width averaged over edges, either unweighted or weighted by edge
    height, whichever is larger. The height is the mean edge height. With these sizes, the index
    stores an edge at most nine times on average, regardless of geometry.
    """
    edge_height = F.col("y2") - F.col("y1")
    span = F.col("span")
    width_expr = F.greatest(
        F.avg(span), F.try_divide(F.sum(span * edge_height), F.sum(edge_height))
    )
    width, height, edge_count = edges.agg(
        width_expr, F.avg(edge_height), F.count("*")
    ).first()
    return width or 1.0, height or 1.0, edge_count


def _cell_index(coordinate: Column, cell_size: float) -> Column:
    return F.floor(coordinate / cell_size)


def _explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    return F.explode(
        F.sequence(_cell_index(low, cell_size), _cell_index(high, cell_size))
    )


def match_boundaries(
    df: DataFrame,
    grid: BoundaryGrid,
    observation: Observation | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Left-join rows to the boundaries that strictly contain them, adding a `_boundary` struct.

    Coordinates are cast to double. An index within the broadcast threshold is broadcast to avoid
    shuffling the rows; a larger one uses a shuffle join with hot cells salted. `observation`
    records the input count as `rows`, before overlapping boundaries duplicate any rows.
    Set `whole_rows` if every column will be used, which allows a more compact shuffle.
    """
    dtypes = dict(df.dtypes)
    df = df.withColumns(
        {name: _parse_coordinate(name, dtypes[name]) for name in COORDINATES}
    )
    x, y = F.col("longitude"), F.col("latitude")
    points = df.withColumns(
        {
            "_band": _cell_index(y, grid.cell_height),
            "_column": _cell_index(x, grid.cell_width),
        }
    )
    cells, join_keys, packed_cols = grid.cells, _CELL_KEY, []
    is_inside = x.between(F.col("_left"), F.col("_right")) & strictly_inside(
        x, y, F.col("_edges")
    )
    if grid.size_in_bytes <= get_broadcast_threshold(df.sparkSession):
        cells = F.broadcast(cells)
    elif df.isStreaming:
        num_buckets = int(
            df.sparkSession.conf.get(STREAM_SALTS_SETTING, str(DEFAULT_STREAM_SALTS))
        )
        points = points.withColumn(
            "_salt", F.pmod(F.hash("row_seq"), F.lit(num_buckets))
        )
        cells = cells.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        join_keys = [*join_keys, "_salt"]
    else:
        points, cells, join_keys = add_salt(points, cells, join_keys)
        points, cells = _split_band(points, "_point_level"), _split_band(
            cells, "_level"
        )
        is_inside = (F.col("_point_level") - F.col("_level") == 0) & is_inside
        packed_cols = [
            name for name, dtype in df.dtypes if whole_rows and dtype == "string"
        ]
        points = pack_texts(points, packed_cols) if packed_cols else points
    if observation is not None:
        points = points.observe(observation, F.count("*").alias("rows"))
    key_conditions = [points[key] == cells[key] for key in join_keys]
    matched = points.join(cells, [*key_conditions, is_inside], "left")
    matched = unpack_texts(matched, packed_cols) if packed_cols else matched
    return matched.select(*map(named, df.columns), "_boundary")


def _split_band(df: DataFrame, offset_col: str) -> DataFrame:
    """Split `_band` into a band group and an offset. `offset_col` must not become a join key."""
    band = F.col("_band")
    parts = {
        offset_col: band.bitwiseAND(2**_STACK_BITS - 1),
        "_band": F.shiftright(band, _STACK_BITS),
    }
    return df.withColumns(parts)


def _parse_coordinate(name: str, dtype: str) -> Column:
    return (
        parse_number(F.col(name))
        if dtype == "string"
        else finite_or_null(F.col(name).cast("double"))
    )


def assign_zips(
    cleaned: DataFrame,
    grid: BoundaryGrid,
    observation: Observation | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Return one row per input row and containing boundary, with that boundary's ZIP and attributes.

    A row outside all boundaries appears once with its original ZIP. Input without coordinate
    columns is returned unchanged. Attribute names that collide with an input column are prefixed
    with `boundary_`.
    """
    if not set(COORDINATES).issubset(cleaned.columns):
        return cleaned
    boundary = F.col("_boundary")
    reserved_names = [name for name in cleaned.columns if name.lower() != "zipcode"]
    aliases = resolve_name_collisions(
        grid.cells.schema["_boundary"].dataType.names, reserved_names, "boundary_"
    )
    attributes = {alias: boundary[name] for name, alias in aliases.items()}
    if "zipcode" in cleaned.columns:
        attributes["zipcode"] = F.coalesce(boundary["zipcode"], "zipcode")
    matched = match_boundaries(cleaned, grid, observation, whole_rows)
    return matched.withColumns(attributes).drop("_boundary")


def locate_inspections(
    cleaned: DataFrame, grid: BoundaryGrid, attribute: str, value_cols: Sequence[str]
) -> DataFrame:
    """Aggregate inspections, adding the first non-null `attribute` of their containing boundaries.

    Each row enters the join twice. One copy has no location, so its violations count once however
    many boundaries contain it. The other has no violations and is used for the spatial match.
    This needs only one scan and one aggregation.
    """
    is_counted = F.col("_counts")
    duplicated = cleaned.withColumn(
        "_counts", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "latitude": F.when(~is_counted, F.col("latitude")),
            "violation_code": F.when(is_counted, F.col("violation_code")),
            "is_critical_description": is_counted & F.col("is_critical_description"),
        }
    )
    matched = match_boundaries(duplicated, grid).withColumns(
        {name: F.col("_boundary")[name] for name in ("boundary_id", attribute)}
    )
    return aggregate_inspections(matched, [*value_cols, attribute])


def compare_zips(cleaned: DataFrame, grid: BoundaryGrid) -> DataFrame:
    """Count rows and establishments per stated and boundary ZIP pair, with the join outcome."""
    stated_zip = F.col("stated_zip")
    boundary_zip = F.col("boundary_zip")
    outcome = (
        F.when(boundary_zip.isNull(), "unplaced")
        .when(stated_zip.isNull(), "filled")
        .when(stated_zip == boundary_zip, "same")
        .otherwise("moved")
    )
    grouped = match_boundaries(cleaned, grid).groupBy(
        F.col("zipcode").alias("stated_zip"),
        F.col("_boundary.zipcode").alias("boundary_zip"),
    )
    counts = grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("camis").alias("establishments"),
    )
    return counts.select(
        stated_zip,
        boundary_zip,
        outcome.alias("outcome"),
        "row_count",
        "establishments",
    )
