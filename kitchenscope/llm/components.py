"""Connected components by graph contraction, using only DataFrame operations.

Each iteration attaches every node to its smallest lower-id neighbour, flattens the resulting trees
by pointer jumping, and keeps only the edges between different trees. The number of nodes with edges
at least halves every two iterations, the edge count never grows, and every step is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.llm.tables import Checkpoint, write_checkpoint


def connected_components(
    edges_df: DataFrame, previous_roots: Checkpoint | None = None
) -> Checkpoint:
    """Map each `node` of the edges (`a`, `b`) to `root`, the smallest node in its component.

    Root nodes get no row. Pass an earlier result as `previous_roots` to add edges incrementally.
    """
    roots = previous_roots
    edges = write_checkpoint(_get_cross_component_edges(edges_df, previous_roots))
    while edges.count or roots is None:
        edges_by_node = edges.rows.groupBy(F.greatest("a", "b").alias("node"))
        new_roots = _compress_paths(
            write_checkpoint(edges_by_node.agg(F.min(F.least("a", "b")).alias("root")))
        )
        edges = write_checkpoint(_get_cross_component_edges(edges.rows, new_roots))
        if roots is None:
            roots = new_roots
        else:
            roots = write_checkpoint(
                map_to_roots(roots.rows, "root", new_roots).unionByName(new_roots.rows)
            )
    return roots


def map_to_roots(df: DataFrame, column: str, roots: Checkpoint) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmapped nodes unchanged."""
    lookup_df = roots.lookup.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _get_cross_component_edges(
    edges_df: DataFrame, roots: Checkpoint | None
) -> DataFrame:
    if roots is not None:
        edges_df = map_to_roots(map_to_roots(edges_df, "a", roots), "b", roots)
    return edges_df.select("a", "b").filter(F.col("a") != F.col("b"))


def _compress_paths(parents: Checkpoint) -> Checkpoint:
    """Point every node of a forest directly at its root, jumping three levels per iteration."""
    while True:
        grandparents_df = map_to_roots(parents.rows, "root", parents).withColumn(
            "before", F.col("root")
        )
        changed_count = F.count_if(F.col("root") != F.col("before"))
        checkpoint = write_checkpoint(
            map_to_roots(grandparents_df, "root", parents), moved=changed_count
        )
        parents = Checkpoint(
            checkpoint.rows.drop("before"), checkpoint.count, checkpoint.measures
        )
        if not checkpoint.measures["moved"]:
            return parents
