"""Planar geometry on nested arrays of polygons, rings (exterior first) and vertices."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    """Build a point struct. In geographic coordinates, x is longitude and y is latitude."""
    return F.struct(x.alias("x"), y.alias("y"))


def map_vertices(geometry: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to every vertex, preserving nesting and order."""
    return F.transform(
        geometry,
        lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, func)),
    )


def vertex_count(geometry: Column) -> Column:
    """Count stored vertices, including ring-closing ones; return 0 for a null geometry."""
    return F.coalesce(F.array_size(F.flatten(F.flatten(geometry))), F.lit(0)).cast(
        "long"
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring as structs of `x1`, `y1`, `x2` and `y2`."""
    num_edges = F.greatest(F.array_size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, num_edges),
        F.slice(ring, 2, num_edges),
        lambda a, b: F.struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        ),
    )


def strictly_inside(x: Column, y: Column, edges: Column) -> Column:
    """Run a ray-casting point-in-polygon test (even-odd rule); return null on the boundary.

    `edges` must point upwards (`y1 <= y2`) and include every polygon edge that a rightward ray
    from the point can intersect. The test avoids division, so it is exact for vertices and for
    horizontal or vertical edges.
    """

    def count_crossings(edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        on_edge = (cross_product == 0) & x.between(
            F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2)
        )
        # A point on the edge yields null, which propagates through the sum.
        return (
            F.when(~y.between(edge.y1, edge.y2), 0)
            .when(cross_product > 0, (y < edge.y2).cast("int"))
            .when(~on_edge, 0)
        )

    return (
        F.aggregate(edges, F.lit(0), lambda acc, edge: acc + count_crossings(edge)) % 2
        == 1
    )
