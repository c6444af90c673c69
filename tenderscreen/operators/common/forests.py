"""Compute a graph's minimum spanning forest and bridges in a logarithmic number of joins.

Each edge connects ``a`` and ``b``. Its unique ``weight``, of any sortable type, is also its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.functions.times import floor_div
from tenderscreen.operators.common.graphs import connected_components
from tenderscreen.operators.common.ordering import (
    lead_value,
    with_window_measures,
    running_min,
)
from tenderscreen.operators.common.skew import lookup_join, union_all, with_totals
from tenderscreen.session import keeps_only_result, materialize


@keeps_only_result
def spanning_forest(edges: DataFrame) -> DataFrame:
    """Flag minimum spanning forest edges with ``in_forest`` and label each edge with the smallest
    node of its ``component``. Self-loops are dropped.

    Uses Boruvka's algorithm: each tree selects its minimum-weight edge to another tree, and the
    connected trees are contracted into one node. Each iteration at least halves the tree count.
    """
    edges = edges.filter(col("a") != col("b"))
    graph = edges.select("a", "b", "weight")
    labels = edges.select("a", col("a").alias("node")).distinct()
    edge_batches = [graph.limit(0)]
    while True:
        by_pair = graph.groupBy(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        graph = materialize(
            by_pair.agg(F.min("weight").alias("weight")).filter("a != b")
        )
        if graph.isEmpty():
            break
        by_tree = graph.withColumn("tree", explode(array("a", "b"))).groupBy("tree")
        min_edges = by_tree.agg(F.min(struct("weight", "a", "b")).alias("edge"))
        min_edges = materialize(min_edges.select("edge.*"))
        edge_batches.append(min_edges)
        trees = connected_components(min_edges)
        graph = _relabel_by_component(
            _relabel_by_component(graph, "a", trees), "b", trees
        )
        labels = _relabel_by_component(labels, "node", trees)
    forest_edges = (
        union_all(edge_batches)
        .select("weight", lit(True).alias("in_forest"))
        .distinct()
    )
    flagged_edges = edges.join(forest_edges, "weight", "left").fillna(
        False, ["in_forest"]
    )
    return lookup_join(
        flagged_edges, labels.withColumnRenamed("node", "component"), "a"
    )


def _relabel_by_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    labelled = lookup_join(df, components.withColumnRenamed("node", column), column)
    return labelled.withColumn(column, coalesce("component", column)).drop("component")


@keeps_only_result
def bridges(edges: DataFrame) -> DataFrame:
    """Return each bridge's ``weight`` and the size of the smaller component left by removing it
    (``cut_off``). The input is the result of :func:`spanning_forest`.

    Each non-forest edge adds a 64-bit hash (``charge``) to one endpoint and subtracts it from the
    other. A subtree's hashes sum to zero if no such edge leaves it, and otherwise only with a
    collision probability of one in 2**64. An Euler tour visits a subtree between the two traversals
    of its parent edge, so its hash sum and size are both differences of suffix sums along the tour.
    """
    tour = _compute_suffix_sums(_build_euler_tour(edges))
    subtree_stats = tour.groupBy("weight", "component").agg(
        (F.min("charge") == F.max("charge")).alias("is_bridge"),
        floor_div(F.max("steps") - F.min("steps") + 1, 2).alias("below"),
    )
    with_sizes = with_totals(subtree_stats, ["component"], nodes=count("*") + 1)
    smaller_size = least("below", col("nodes") - col("below")).alias("cut_off")
    return with_sizes.filter("is_bridge").select("weight", smaller_size)


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Return both directions of each forest edge as an ``arc`` with the ``next`` arc in the tour.

    After entering a node from one neighbour, the tour continues to the next neighbour. It ends on
    reaching the component's smallest node from that node's last neighbour.
    """
    edge_hash = xxhash64("weight").cast("decimal(38,0)")
    endpoints = union_all(
        edges.withColumns(
            {"node": col(node_col), "other": col(other_col), "charge": signed_hash}
        )
        for node_col, other_col, signed_hash in (
            ("a", "b", edge_hash),
            ("b", "a", -edge_hash),
        )
    ).select("weight", "component", "in_forest", "node", "other", "charge")
    hash_sums = (
        endpoints.filter(~col("in_forest"))
        .groupBy("node")
        .agg(F.sum("charge").alias("charge"))
    )
    measures = {"after": lead_value("other"), "first": running_min("other")}
    incoming_arcs = with_window_measures(
        endpoints.filter("in_forest").drop("charge"), ["node"], ["other"], **measures
    )
    has_next = isnotnull("after") | (col("node") != col("component"))
    return lookup_join(incoming_arcs, hash_sums, "node").select(
        "weight",
        "component",
        array("other", "node").alias("arc"),
        when(has_next, array("node", coalesce("after", "first"))).alias("next"),
        lit(1).cast("long").alias("steps"),
        coalesce_zero(when(col("other") == col("first"), col("charge"))).alias(
            "charge"
        ),
    )


def _compute_suffix_sums(arcs: DataFrame) -> DataFrame:
    """Compute suffix sums of ``steps`` and ``charge`` along the tour by pointer jumping.

    Each iteration doubles the number of arcs covered.
    """
    sums = {name: col(name) + col(f"further_{name}") for name in ("steps", "charge")}
    while True:
        arcs = materialize(arcs)
        pending = arcs.filter(isnotnull("next"))
        if pending.isEmpty():
            return arcs
        successor_cols = [
            col(name).alias(f"further_{name}") for name in ["next", *sums]
        ]
        extended = pending.join(
            arcs.select(col("arc").alias("next"), *successor_cols), "next"
        )
        extended = extended.withColumns({"next": col("further_next"), **sums})
        arcs = (
            arcs.filter(isnull("next"))
            .union(extended.select(*arcs.columns))
            .hint("rebalance")
        )
