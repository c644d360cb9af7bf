"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in path length, the number of edges never grows, and no step
materializes a node's adjacency list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.execution import materialize_as_table
from tenderlake.operators.joins import salted_join
from tenderlake.operators.skew import get_hot_key_threshold


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to the `root` of its component.

    The root is the component's smallest node, and has no row of its own.
    """
    src, dst = edges.columns
    graph = materialize_as_table(
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while True:
        num_unconverged, max_degree = _get_convergence_stats(graph)
        if not num_unconverged:
            return graph
        join_fn = (
            salted_join
            if max_degree >= get_hot_key_threshold(graph.sparkSession)
            else _plain_join
        )
        graph = materialize_as_table(_small_star(_large_star(graph, join_fn), join_fn))


def _plain_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys)


def _large_star(edges: DataFrame, join_fn: Callable) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    with_self_loops = edges.unionByName(
        edges.select(F.col("root").alias("node"), "root")
    )
    min_roots = (
        with_self_loops.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    return join_fn(edges, min_roots, ["root"]).select(
        "node", F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame, join_fn: Callable) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbours = join_fn(edges, min_roots, ["node"]).where(
        F.col("root") != F.col("smallest")
    )
    return (
        neighbours.select("root", "smallest")
        .union(min_roots)
        .toDF("node", "root")
        .distinct()
    )


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the number of non-root nodes with more than one edge, and the maximum degree."""
    endpoints = edges.select("node", F.lit(True).alias("has_root")).union(
        edges.select("root", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return nodes.agg(
        F.count_if(F.col("has_root") & (F.col("links") > 1)), F.max("links")
    ).first()
