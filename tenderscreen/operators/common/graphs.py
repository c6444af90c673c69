"""Connected components and transitive closure via iterative joins, materializing each step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    some,
    struct,
    when,
)

from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals


@keeps_only_result
def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest node in its component.

    Each distinct value of the ``scope`` columns is a separate graph. Uses the alternating
    large-star/small-star algorithm of Kiveris et al. (2014), which takes a logarithmic number of
    iterations even on long paths and never increases the edge count.
    """
    oriented_edge = [greatest("a", "b").alias("node"), least("a", "b").alias("to")]
    graph = edges.filter(col("a") != col("b")).select(*scope, *oriented_edge)
    while True:
        graph = materialize(_large_star(graph, scope))
        # Converged to a star forest once no edge was rewired and no node has two outgoing edges.
        is_unconverged = (some("moved") | (count("*") > 1)).alias("is_open")
        if (
            graph.groupBy(*scope, "node")
            .agg(is_unconverged)
            .filter("is_open")
            .isEmpty()
        ):
            break
        graph = _small_star(graph, scope)
    members = explode(array("node", "to")).alias("node")
    return graph.select(*scope, members, col("to").alias("component")).distinct()


def _edge_struct(source: str, target: str) -> Column:
    return struct(col(source).alias("node"), col(target).alias("to"))


def _large_star(graph: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Rewire each edge to the smallest neighbour of its smaller endpoint."""
    min_neighbours = graph.groupBy(*scope, col("node").alias("end")).agg(
        F.min("to").alias("onward")
    )
    return (
        lookup_join(
            graph, min_neighbours.withColumnRenamed("end", "to"), [*scope, "to"]
        )
        .groupBy(*scope, "node", coalesce("onward", "to").alias("to"))
        .agg(some(isnotnull("onward")).alias("moved"))
    )


def _small_star(graph: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    min_neighbours = graph.groupBy(*scope, "node").agg(F.min("to").alias("least"))
    edge = when(col("to") == col("least"), _edge_struct("node", "least"))
    rewired = lookup_join(graph, min_neighbours, [*scope, "node"])
    rewired = rewired.select(
        *scope, edge.otherwise(_edge_struct("to", "least")).alias("edge")
    )
    return rewired.select(*scope, "edge.*")


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``target`` reachable from each ``source``, with the minimum number of ``hops``.

    A shortest path of between ``n`` and ``2n`` hops is a path of exactly ``n`` hops followed by one
    of at most ``n``, so each iteration doubles the maximum path length covered.
    """
    endpoints = ["source", "target"]
    not_self_loop = col("source") != col("target")
    direct_paths = (
        edges.select(*endpoints)
        .filter(not_self_loop)
        .distinct()
        .withColumn("hops", lit(1))
    )
    path_dfs = [materialize(direct_paths)]
    max_hops = 1
    while True:
        known_paths = union_all(path_dfs)
        frontier = known_paths.filter(col("hops") == max_hops).select(
            "source", col("target").alias("via")
        )
        new_paths = (
            lookup_join(
                frontier, known_paths.withColumnRenamed("source", "via"), "via", "inner"
            )
            .filter(not_self_loop)
            .groupBy(*endpoints)
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, endpoints, "left_anti")
        )
        max_hops *= 2
        new_paths, totals = materialize_with_totals(
            new_paths, open=count_if(col("hops") == max_hops)
        )
        path_dfs.append(new_paths)
        if not totals["open"]:
            return union_all(path_dfs)
