"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from txnlake.llm.scratch import CheckpointFn


def find_connected_components(
    input_edges: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to `root`, the smallest node in its component.

    Each step is a per-node minimum and a join, so no task collects all edges of a high-degree node.
    The number of iterations is logarithmic in the length of the longest chain.
    """
    edges = checkpoint(
        input_edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        # Large-star: replace each edge's smaller endpoint with that endpoint's minimum neighbour.
        parents = checkpoint(_get_min_neighbours(edges)).withColumnRenamed(
            "node", "root"
        )
        edges = edges.join(parents, "root", "left")
        edges = edges.select("node", coalesce("least", "root").alias("root"))
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = checkpoint(_get_min_neighbours(edges))
        rewired = (
            edges.join(min_neighbours, "node")
            .select("root", "least")
            .filter("root != least")
        )
        edges = checkpoint(
            min_neighbours.union(rewired).toDF("node", "root").distinct()
        )
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("edges")
    )
    return degrees.filter("upper = 1 AND edges > 1").count() == 0
