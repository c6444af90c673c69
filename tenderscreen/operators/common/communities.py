"""Detect high-modularity communities of firms with the Louvain method (Blondel et al., 2008).

The edge weight between two firms is the number of groups they share. Edges are never materialized:
the weight between a node and a community is the sum, over groups, of the product of their
membership counts (``seats``).

All nodes find their best community in parallel, and a hash-sampled fraction of them moves. These
moves can conflict, so an iteration that does not increase modularity is rolled back and retried
with a smaller fraction. All sums are exact, so row order and partitioning do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tenderscreen.operators.common.graphs import connected_components
from tenderscreen.operators.common.skew import (
    HotGroups,
    lookup_join,
    union_all,
    with_totals,
)
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals

# Stop once the remaining modularity gain is at most this fraction of the gain so far.
TOLERANCE = 0.02
MOVING_PERMILLE = 700
# In a hot group, only the top N communities by membership count are candidates for a move.
MAX_TARGET_COMMUNITIES = 64


@keeps_only_result
def find_communities(
    df: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the ``strength`` and ``community`` of each firm (``inn``) that shares a group.

    Strength is the firm's weighted degree. Each community is internally connected and labelled
    with its smallest firm id. The input must have one row per group and firm.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    group_nodes = df.select(struct(*keys).alias("group"), col("inn").alias("node"))
    shared_groups = with_totals(group_nodes, ["group"], size=F.count("*")).filter(
        col("size") > 1
    )
    memberships = materialize(shared_groups.withColumn("seats", lit(1).cast("long")))
    firms, (total_strength,) = materialize_with_totals(
        memberships.groupBy("node").agg(F.sum(col("size") - 1).alias("strength")),
        total=F.sum("strength"),
    )
    memberships = memberships.drop("size")

    labels = nodes = firms.withColumn("community", col("node"))
    level_memberships = memberships
    cumulative_gain = 0.0
    while True:
        level_labels, level_gain = _move_nodes(
            level_memberships,
            nodes,
            total_strength,
            tolerance,
            cumulative_gain,
            MOVING_PERMILLE,
        )
        label_map = level_labels.select("node", "community")
        labels = lookup_join(labels, label_map.toDF("community", "merged"), "community")
        labels = materialize(
            labels.drop("community").withColumnRenamed("merged", "community")
        )
        if level_gain <= tolerance * cumulative_gain:
            break
        cumulative_gain += level_gain
        merged = lookup_join(level_memberships, label_map, "node").withColumn(
            "node", col("community")
        )
        merged = merged.groupBy("group", "node").agg(F.sum("seats").alias("seats"))
        nodes = level_labels.groupBy("community").agg(
            F.sum("strength").alias("strength")
        )
        level_memberships = materialize(merged)
        nodes = nodes.withColumn("node", col("community"))
    # A firm that was merged early may belong elsewhere now that the communities have grown.
    refined, _ = _move_nodes(
        memberships, labels, total_strength, tolerance, earlier=0, permille=1000
    )
    return _split_disconnected_communities(memberships, refined)


def _move_nodes(
    memberships: DataFrame,
    labels: DataFrame,
    total_strength: int,
    tolerance: float,
    earlier: float,
    permille: int,
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the new labels and their gain over singletons.

    ``labels`` has the columns ``node``, ``strength`` and ``community``. In a dense graph, early
    moves gain much less than later ones. Iteration therefore continues while the potential gain
    exceeds this level's gain, even if it is small relative to that of prior levels (``earlier``).
    """
    has_hot_groups = bool(
        HotGroups.find(memberships, ["group"], MAX_TARGET_COMMUNITIES)
    )
    best_moves, stats = _find_best_moves(
        memberships, labels, total_strength, has_hot_groups
    )
    for attempt in count():
        level_gain = float(stats.quality or 0)
        potential_gain = 2 * float(stats.gains or 0)
        if not potential_gain or (
            attempt
            and potential_gain < min(level_gain, tolerance * (earlier + level_gain))
        ):
            break
        # Always apply the highest-gain move: on its own, it is guaranteed to increase modularity.
        is_sampled = pmod(xxhash64("node", lit(attempt)), lit(1000)) < permille
        should_move = (col("gain") > 0) & (is_sampled | (col("node") == stats.keenest))
        community = (
            when(should_move, col("best"))
            .otherwise(col("community"))
            .alias("community")
        )
        trial_labels = best_moves.select("node", "strength", community)
        trial_moves, trial_stats = _find_best_moves(
            memberships, trial_labels, total_strength, has_hot_groups
        )
        if trial_stats.quality > stats.quality:
            best_moves, stats = trial_moves, trial_stats
        elif permille:
            permille //= 2
        else:
            break
    return best_moves, level_gain


def _find_best_moves(
    memberships: DataFrame, labels: DataFrame, total_strength: int, has_hot_groups: bool
) -> tuple[DataFrame, Row]:
    """Return each node's ``best`` alternative community and its ``gain``, plus overall totals.

    A node's ``fit`` is its weight to a community minus the weight expected by chance. ``quality``
    sums the current fits and equals ``total_strength`` times the modularity, plus a constant.
    """
    is_own = col("other") == col("community")
    strength = col("strength")
    community_strengths = labels.groupBy(col("community").alias("other")).agg(
        F.sum(strength).alias("mass")
    )
    strength_excl_node = (col("mass") - when(is_own, strength).otherwise(0)).cast(
        "double"
    )
    fit = (col("weight") - strength_excl_node * strength / total_strength).cast(
        "decimal(28,9)"
    )
    current_fit = F.max(when(is_own, fit))
    tiebreaker = xxhash64("other").alias("draw")
    best = F.max(when(~is_own, struct(fit.alias("fit"), tiebreaker, "other")))
    best_moves = (
        lookup_join(
            _compute_community_weights(memberships, labels, has_hot_groups),
            community_strengths,
            "other",
        )
        .groupBy("node", "strength", "community")
        .agg(
            current_fit.alias("fit"),
            best["other"].alias("best"),
            (best["fit"] - current_fit).alias("gain"),
        )
    )
    return materialize_with_totals(
        best_moves,
        quality=F.sum("fit"),
        gains=F.sum(greatest("gain", lit(0))),
        keenest=F.max(struct("gain", "node"))["node"],
    )


def _compute_community_weights(
    memberships: DataFrame, labels: DataFrame, has_hot_groups: bool
) -> DataFrame:
    """Sum each node's edge ``weight`` to its own and each neighbouring community (``other``).

    The weight to its own community is exact. Weights to other communities can be underestimated
    in hot groups, so gains are never overestimated.
    """
    labelled = lookup_join(memberships, labels, "node", "inner")
    community_counts = labelled.groupBy("group", col("community").alias("other"))
    community_counts = community_counts.agg(F.sum("seats").alias("present"))
    is_own = col("other") == col("community")
    if has_hot_groups:
        rank = row_number().over(
            Window.partitionBy("group").orderBy(desc("present"), "other")
        )
        top_communities = community_counts.withColumn("rank", rank).filter(
            col("rank") <= MAX_TARGET_COMMUNITIES
        )
        own_community = lookup_join(
            labelled.withColumn("other", col("community")),
            community_counts,
            ["group", "other"],
        )
        candidates = union_all(
            [
                own_community,
                lookup_join(labelled, top_communities, "group", "inner").filter(
                    ~is_own
                ),
            ]
        )
    else:
        candidates = lookup_join(labelled, community_counts, "group", "inner")
    weight = col("seats") * (col("present") - when(is_own, col("seats")).otherwise(0))
    return candidates.groupBy(*labels.columns, "other").agg(
        F.sum(weight).alias("weight")
    )


def _split_disconnected_communities(
    memberships: DataFrame, labels: DataFrame
) -> DataFrame:
    """Split communities into their connected components, which never decreases modularity."""
    labelled = lookup_join(
        memberships, labels.select("node", "community"), "node", "inner"
    )
    star_edges = with_totals(labelled, ["group", "community"], first=F.min("node"))
    components = connected_components(
        materialize(star_edges.select("node", "first").toDF("a", "b").distinct())
    )
    return labels.join(components, "node", "left").select(
        col("node").alias("inn"),
        "strength",
        coalesce("component", "node").alias("community"),
    )
