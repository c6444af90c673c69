"""Strongly connected components and temporal cycles in a directed ``source``/``target`` graph.

Both algorithms rank nodes by descending degree. A hub's whole neighbourhood is then resolved at
once, instead of the hub being traversed again for every node that can reach it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_from_unix_date,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    some,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tenderscreen.functions.columns import is_true
from tenderscreen.operators.common.skew import lookup_join, union_all, with_totals
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals

ENDPOINT_COLUMNS = ["source", "target"]


def _shuffle_lookup(
    edges: DataFrame, nodes: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join.

    A broadcast join would collect the graph again on every iteration.
    """
    return lookup_join(edges, nodes.hint("merge"), on, how)


@keeps_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected ``component`` and its ``size``.

    Each node is labelled with its top-ranked ancestor and descendant. If these are the same node,
    it belongs to that node's component. A component never spans nodes with different labels, so
    the remaining graph is split by label and all subgraphs are searched again in parallel.
    Components are identified by their smallest node.
    """
    graph = (
        edges.select(*ENDPOINT_COLUMNS)
        .filter(col("source") != col("target"))
        .distinct()
    )
    resolved_batches = [graph.toDF("node", "pivot").limit(0)]
    while True:
        ranked, (remaining,) = materialize_with_totals(
            _rank_and_prune_edges(graph), remaining=F.count("*")
        )
        if not remaining:
            break
        labels = _propagate_min_labels(ranked)
        is_resolved = col("part.behind") == col("part.ahead")
        resolved_batches.append(
            labels.filter(is_resolved).select("node", col("part.ahead").alias("pivot"))
        )
        id_edges = ranked.select("source.id", "target.id").toDF(*ENDPOINT_COLUMNS)
        graph = materialize(
            filter_same_label_edges(id_edges, labels.filter(~is_resolved), "part").drop(
                "part"
            )
        )
    resolved = union_all(resolved_batches).hint("merge")
    members = with_totals(
        resolved, ["pivot"], component=F.min("node"), size=F.count("*")
    )
    return members.filter(col("size") > 1).drop("pivot")


def filter_same_label_edges(
    edges: DataFrame, nodes: DataFrame, label: str
) -> DataFrame:
    """Keep edges whose endpoints have the same ``label`` in ``nodes``, and add that column."""
    labels = nodes.select("node", label)
    labelled = _shuffle_lookup(edges, labels.toDF("source", label), "source")
    return _shuffle_lookup(
        labelled, labels.toDF("target", label), ["target", label], "left_semi"
    )


def _rank_and_prune_edges(edges: DataFrame) -> DataFrame:
    """Replace endpoints with descending-degree sort keys and drop edges of source and sink nodes.

    Ties are broken by hash, because ids that increase along a path would slow convergence.
    """
    nodes = (
        edges.select(posexplode(array(*ENDPOINT_COLUMNS)).alias("is_target", "id"))
        .groupBy("id")
        .agg(F.count("*").alias("degree"), F.sum("is_target").alias("incoming"))
        .filter(col("incoming").between(1, col("degree") - 1))
    )
    rank = struct((-col("degree")).alias("calm"), xxhash64("id").alias("draw"), "id")
    for endpoint in ENDPOINT_COLUMNS:
        ranked = _shuffle_lookup(
            edges, nodes.select(col("id").alias(endpoint), rank.alias("rank")), endpoint
        )
        edges = ranked.withColumn(endpoint, col("rank")).drop("rank")
    return edges


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    reverse = edges.withColumns({"source": col("target"), "target": col("source")})
    return union_all(
        df.withColumn("forward", lit(df is edges)) for df in (edges, reverse)
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Find each node's top-ranked ancestor (``part.behind``) and descendant (``part.ahead``).

    Either can be the node itself. With pointer jumping, each node also adopts the label of the
    node its label points to, so a long cycle converges in a logarithmic number of iterations.
    """
    arcs = _add_reverse_edges(edges)
    nodes = arcs.select(
        "forward", explode(array(*ENDPOINT_COLUMNS)).alias("target"), "source"
    )
    labels = materialize(
        nodes.groupBy("forward", "target").agg(F.min("source").alias("mark"))
    )
    changed = True
    while changed:
        shortcuts = labels.select("forward", "target", col("mark").alias("source"))
        source_labels = labels.select("forward", col("target").alias("source"), "mark")
        all_arcs = union_all([arcs, shortcuts.withColumn("old", col("source"))])
        labels, (changed,) = materialize_with_totals(
            _shuffle_lookup(all_arcs, source_labels, ["forward", "source"])
            .groupBy("forward", "target")
            .agg(
                F.min("mark").alias("mark"),
                (F.min("mark") < F.min("old")).alias("changed"),
            ),
            changed=some("changed"),
        )
    ancestor, descendant = (
        agg_func("mark.id", "forward") for agg_func in (max_by, min_by)
    )
    label_pair = struct(ancestor.alias("behind"), descendant.alias("ahead")).alias(
        "part"
    )
    return labels.groupBy(col("target.id").alias("node")).agg(label_pair)


@keeps_only_result
def timed_returns(edges: DataFrame, label: str | None = None) -> DataFrame:
    """Find each ``node`` with a temporal cycle (a path back to itself with non-decreasing ``day``),
    and return the minimum ``hops`` and the earliest end ``day`` over all such cycles.

    A cycle's pivot is its top-ranked node. Paths are expanded forwards and backwards from each
    pivot, through lower-ranked nodes only. A node has a cycle if a path from it reaches a pivot no
    later than a path back to it departs. A path is pruned as dominated if another between the same
    nodes starts no earlier and ends no later with no more hops, so the number of distinct dates
    bounds the number of paths.

    If a ``label`` column is given, ``trail`` lists its values along a deterministically chosen
    shortest cycle. Duplicate edges on the same day use the smallest label.
    """
    step = array(F.min(label)) if label else array().cast("array<long>")
    daily_edges = (
        edges.dropna(subset=[*ENDPOINT_COLUMNS, "day"])
        .groupBy(*ENDPOINT_COLUMNS, "day")
        .agg(step.alias("step"))
    )
    arcs = _add_reverse_edges(materialize(_rank_and_prune_edges(daily_edges)))
    # Negate days on reversed edges so the backward search can reuse the forward logic.
    sign = when(col("forward"), 1).otherwise(-1)
    arcs = arcs.withColumn("day", sign * unix_date("day"))
    path_keys = ["forward", "pivot", "node"]
    path_window = Window.partitionBy(*path_keys).orderBy(desc("start"), "end", "hops")
    earliest_end = F.min("end").over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    initial_cols = {"pivot": col("source"), "start": col("day"), "trail": col("step")}
    candidates = arcs.withColumns(initial_cols)
    known_paths = []
    latest = F.max(struct("start", "trail"))
    for hops in count(1):
        new_paths = (
            candidates.filter(col("target") >= col("pivot"))
            .groupBy(
                "forward", "pivot", col("target").alias("node"), col("day").alias("end")
            )
            .agg(latest["start"].alias("start"), latest["trail"].alias("trail"))
            .withColumn("hops", lit(hops))
        )
        is_new = col("hops") == hops
        flagged_paths = union_all([*known_paths, new_paths]).withColumn(
            "beaten", is_true(earliest_end <= col("end"))
        )
        paths, (has_new_paths,) = materialize_with_totals(
            flagged_paths.filter(~(is_new & col("beaten"))).drop("beaten"),
            growing=some(is_new),
        )
        if not has_new_paths:
            return _build_cycles_through_pivots(
                paths.withColumn("at_pivot", sign * col("start"))
            )
        frontier = paths.filter(is_new & (col("node") != col("pivot")))
        extended = _shuffle_lookup(
            arcs, frontier.withColumnRenamed("node", "source"), ["forward", "source"]
        )
        extended = extended.withColumn("trail", concat("trail", "step"))
        candidates = extended.filter(col("day") >= col("end"))
        known_paths = [paths]


def _build_cycles_through_pivots(paths: DataFrame) -> DataFrame:
    """Prefix each path out of a pivot with the shortest inbound path arriving by its start day."""
    time_window = Window.partitionBy("pivot", "node").orderBy("at_pivot")
    path = struct("hops", "trail")
    inbound = col("inbound")
    cycle = struct(
        (inbound["hops"] + col("hops")).alias("hops"),
        concat(F.reverse(inbound["trail"]), "trail").alias("trail"),
    )
    return (
        paths.withColumn(
            "inbound", F.min(when(~col("forward"), path)).over(time_window)
        )
        .withColumn("trip", when(col("node") == col("pivot"), path).otherwise(cycle))
        .filter(col("forward") & isnotnull("trip.hops"))
        .groupBy(col("node.id").alias("node"))
        .agg(
            F.min("trip").alias("trip"), date_from_unix_date(F.min("end")).alias("day")
        )
        .select("node", "trip.*", "day")
    )
