"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with component size, even for a long chain.
Each step is a partially aggregated minimum and a join, which avoids collecting a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from eventlayers.llm.tasks import stage, workspace
from eventlayers.operators.keys import aggregate_by_key


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots and isolated nodes have no row of their own in the result.
    """
    with workspace(pairs.sparkSession) as checkpoint:
        edges = stage(_orient_edges(pairs.select("a", "b")))
        while not _is_star_forest(edges):
            edges = stage(_small_star(stage(_large_star(edges))))
        return checkpoint(edges)


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    return edges.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["node"], F.min("root")).toDF("centre", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    joined = edges.join(_min_neighbours(edges), col("root") == col("centre"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), col("node") == col("centre"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _orient_edges(joined.select(source_node.alias("moved"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a root has no other edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    violation_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").count() == 0
