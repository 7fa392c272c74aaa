"""Compute a map's centre as the centroid of the land covered by at least one boundary.

The shoelace formula gives the exact area and moments of the distinct polygons. Overlaps are then
estimated along horizontal scan lines and subtracted, which avoids building a union geometry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenscope.functions.geometry import ring_edges
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize

# Scan lines are spaced to give about this many edge crossings, or two per edge if that is more.
SCAN_CROSSINGS = 100_000


def compute_land_centroid(boundaries: DataFrame) -> DataFrame:
    """Return one row with `center_x`, `center_y` and the count of `boundaries` with a geometry."""
    require_columns(boundaries, ["geometry"], "a centroid")
    rings = materialize(_distinct_rings(boundaries))
    boundary_flags = boundaries.select(
        F.col("geometry").isNotNull().alias("is_boundary")
    )
    contributions = (
        rings.select("area", "moment_x", "moment_y")
        .unionByName(_compute_overlap_corrections(rings))
        .unionByName(boundary_flags, allowMissingColumns=True)
    )
    return contributions.agg(
        F.try_divide(F.sum("moment_x"), F.sum("area")).alias("center_x"),
        F.try_divide(F.sum("moment_y"), F.sum("area")).alias("center_y"),
        F.count_if("is_boundary").alias("boundaries"),
    )


def _distinct_rings(boundaries: DataFrame) -> DataFrame:
    """Deduplicate polygons and return each ring's edges, area and moments.

    `sense` is the ring's orientation: 1 if land lies to the left of its edges, otherwise -1.
    """
    polygons = boundaries.select(F.explode("geometry").alias("polygon")).distinct()
    rings = polygons.select(F.posexplode("polygon").alias("ring_no", "ring")).select(
        "ring_no",
        ring_edges(F.col("ring")).alias("edges"),
        F.get("ring", 0).alias("start"),
    )
    start = F.col("start")

    def add_triangle(acc: Column, edge: Column) -> Column:
        # Use the ring's first vertex as the origin to avoid precision loss with large coordinates.
        area = (
            (edge.x1 - start.x) * (edge.y2 - start.y)
            - (edge.x2 - start.x) * (edge.y1 - start.y)
        ) / 2
        return F.array(
            acc[0] + area,
            acc[1] + area * (start.x + edge.x1 + edge.x2) / 3,
            acc[2] + area * (start.y + edge.y1 + edge.y2) / 3,
        )

    sums = F.col("sums")
    orientation = F.signum(sums[0]) * F.when(F.col("ring_no") == 0, 1).otherwise(-1)
    return rings.withColumn(
        "sums", F.aggregate("edges", F.lit([0.0] * 3), add_triangle)
    ).select(
        "edges",
        orientation.alias("sense"),
        (sums[0] * orientation).alias("area"),
        (sums[1] * orientation).alias("moment_x"),
        (sums[2] * orientation).alias("moment_y"),
    )


def _compute_overlap_corrections(rings: DataFrame) -> DataFrame:
    """Return negative areas and moments for scan line segments covered by multiple polygons."""
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    edges = rings.select("sense", F.inline("edges")).filter(y1 != y2)
    total_y_span, edge_count = edges.agg(F.sum(F.abs(y2 - y1)), F.count("*")).first()
    spacing = (total_y_span or 1.0) / max(SCAN_CROSSINGS, 2 * edge_count)

    first = F.ceil(F.least(y1, y2) / spacing)
    last = F.ceil(F.greatest(y1, y2) / spacing) - 1
    y = F.col("line") * spacing
    crossings = (
        edges.filter(first <= last)
        .withColumn("line", F.explode(F.sequence(first, last)))
        .select(
            "line",
            (x1 + (x2 - x1) * (y - y1) / (y2 - y1)).alias("x"),
            (F.col("sense") * F.signum(y1 - y2)).alias("entered"),
        )
    )
    line_window = Window.partitionBy("line").orderBy("x")
    segments = crossings.withColumns(
        {
            "surplus": F.sum("entered").over(line_window) - 1,
            "next_x": F.lead("x").over(line_window),
        }
    )
    area = -F.col("surplus") * (F.col("next_x") - F.col("x")) * spacing
    return segments.filter(F.col("surplus") > 0).select(
        area.alias("area"),
        (area * (F.col("x") + F.col("next_x")) / 2).alias("moment_x"),
        (area * y).alias("moment_y"),
    )
