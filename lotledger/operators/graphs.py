"""Graph algorithms over edges between keys. Both need a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from lotledger.operators.joins import join_null_safe
from lotledger.sinks.scratch import Scratch


def find_terminal_nodes(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow each ``node``'s single ``successor`` to a terminal node, adding ``terminus`` and the number of ``hops``.

    Both are null for a node that is on a cycle or leads into one. Uses pointer jumping, doubling each path's length per
    iteration. If any path can still terminate, the shortest does so next, so the loop stops when none terminates.
    """
    paths = scratch.keep(
        edges.selectExpr(
            "node", "successor", "successor AS reached", "1L AS hops", "false AS ended"
        )
    )
    prev_active_count = None
    while (active_count := paths.filter("NOT ended").count()) not in (
        0,
        prev_active_count,
    ):
        prev_active_count = active_count
        next_paths = paths.selectExpr(
            "node AS reached", "struct(reached, hops, ended) AS onward"
        )
        extended_paths = join_null_safe(
            paths.filter("NOT ended"), next_paths, "reached"
        ).selectExpr(
            "node",
            "successor",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = scratch.keep(paths.filter("ended").union(extended_paths))
    result_exprs = (
        "if(ended, reached, NULL) AS terminus",
        "if(ended, hops, NULL) AS hops",
    )
    return paths.selectExpr("node", "successor", *result_exprs)


def connected_components(undirected_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with its component's minimum node as ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star centred on its minimum node. Neighbours are only aggregated or joined, so
    the adjacency list of a high-degree node is never collected in a single task.
    """
    oriented_edges = undirected_edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = scratch.keep(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    roots = edges.selectExpr("other AS node", "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(of)).agg(
        F.min("other").alias("lowest")
    )
    return join_null_safe(edges, min_neighbours, of)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    return _with_min_neighbour(edges, of="other").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, of="node")
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        (bool_or("is_upper") & (count("*") > 1)).alias("is_inner")
    )
    return degrees.filter("is_inner").isEmpty()
