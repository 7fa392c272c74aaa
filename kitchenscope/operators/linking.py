"""Entity resolution: link a business's ids across permits using shared contact details.

Groups are the connected components of the ids, found by the large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows only logarithmically with the longest chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.operators.skew import broadcast_or_salted_join, salted_join
from kitchenscope.sources.scratch import materialize


def link_ids(cleaned: DataFrame) -> DataFrame:
    """Return each id with the smallest id in its group (`group_camis`) and the group size.

    Two ids are linked if they share a building and a ten-digit phone number that is not all zeros.
    """
    digits = F.regexp_replace("phone", r"\D", "")
    is_valid_contact = F.col("building").isNotNull() & digits.rlike(
        r"\A(?!0{10})\d{10}\z"
    )
    contacts = (
        cleaned.select("camis", "building", "phone").dropna(subset=["camis"]).distinct()
    )
    contacts = materialize(
        contacts.withColumn("phone", F.when(is_valid_contact, digits))
    )

    # Link each id to the smallest id with the same contact to avoid generating every pair.
    valid_contacts = contacts.dropna(subset=["phone"])
    min_ids = valid_contacts.groupBy("building", "phone").agg(
        F.min("camis").alias("low")
    )
    edges = salted_join(valid_contacts, min_ids, ["building", "phone"])
    roots = connected_components(edges.select(F.col("camis").alias("high"), "low"))

    ids = contacts.select("camis").distinct()
    members = ids.join(roots, F.col("camis") == F.col("high"), "left").select(
        "camis", F.coalesce("low", "camis").alias("group_camis")
    )
    leaf_counts = roots.groupBy(F.col("low").alias("group_camis")).count()
    group_size = (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    joined = salted_join(members, leaf_counts, ["group_camis"], "left")
    return joined.select("camis", "group_camis", group_size)


def add_business_id(cleaned: DataFrame) -> DataFrame:
    """Add `group_camis` to track a business across permits, dropping rows with a null `camis`."""
    return broadcast_or_salted_join(
        cleaned, materialize(link_ids(cleaned).drop("group_size")), ["camis"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`high` >= `low`) to one star per component, rooted at its smallest node."""
    while True:
        edges = edges.filter(F.col("high") != F.col("low")).distinct()
        edges = materialize(_contract_edges_per_batch(edges))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("low").alias("low")
    )
    return nodes.filter(
        (F.col("low") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with the minimum of that node and its neighbours."""
    min_neighbors = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = salted_join(edges, min_neighbors, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbors, ["high"])
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Replace the edges of each Arrow batch with stars that preserve connectivity.

    This needs no shuffle and little memory, and eliminates most of the iterations that shuffle.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            high, low = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                endpoint_roots = np.sort([root[high], root[low]], axis=0)
                np.minimum.at(root, endpoint_roots[1], endpoint_roots[0])
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(root[leaves])], batch.schema
            )

    pairs = edges.select("high", "low")
    return pairs.mapInArrow(contract_batches, pairs.schema)
