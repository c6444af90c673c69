"""Generate pairs of firms that co-occur in a group, such as the bidders of one procurement.

The input has one row per group and firm, with the firm in the column ``inn``. In the output the
two firms' columns have the suffixes ``_a`` and ``_b``, and ``inn_a < inn_b``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.operators.common.dedup import dedup_latest
from tenderscreen.operators.common.skew import (
    HotGroups,
    lookup_join,
    tiled_join,
    with_totals,
)
from tenderscreen.session import materialize, materialize_all

PAIR_KEY = ["inn_a", "inn_b"]


def suffix_non_key_columns(
    df: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Append the suffix to every non-key column to prepare one side of a self-join."""
    return df.toDF(
        *[name if name in keys else f"{name}_{suffix}" for name in df.columns]
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair twice: unchanged, and with its ``_a`` and ``_b`` columns swapped."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    swapped = [
        col(name[:-2] + opposite_suffix.get(name[-2:], name[-2:])).alias(name)
        for name in pairs.columns
    ]
    return pairs.select(inline(array(struct(*pairs.columns), struct(*swapped))))


def generate_group_pairs(
    df: DataFrame,
    keys: Sequence[str],
    hot_groups: HotGroups | None = None,
    member_col: str = "inn",
) -> DataFrame:
    """Return one row per group and pair of its members, for results that need every pair.

    Hot groups are spread across tasks with a tiled join. If only recurring pairs matter, use
    :func:`generate_recurring_pairs`, which avoids enumerating all the pairs of a hot group.
    """
    hot_groups = HotGroups.crowded(df, keys) if hot_groups is None else hot_groups
    joined = tiled_join(
        suffix_non_key_columns(df, keys, "a"),
        suffix_non_key_columns(df, keys, "b"),
        keys,
        hot_groups,
    )
    return joined.filter(col(f"{member_col}_a") < col(f"{member_col}_b"))


def expand_matches(
    matches: DataFrame,
    items: DataFrame,
    key_col: str,
    member_col: str,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Expand matches between distinct keys, such as texts, into pairs of the items with those keys.

    Matching keys instead of items keeps duplicates out of the search. A key that matches itself
    pairs its items with each other.
    """
    key_a, key_b = f"{key_col}_a", f"{key_col}_b"
    hot_groups = (
        HotGroups.crowded(items, [key_col]) if hot_groups is None else hot_groups
    )
    # Hot keys are joined separately, which reads the matches a second time.
    matches = materialize(matches) if hot_groups else matches
    left = lookup_join(
        suffix_non_key_columns(items, [], "a"), matches, key_a, "inner"
    ).withColumnRenamed(key_b, key_col)
    joined = tiled_join(
        left, suffix_non_key_columns(items, [key_col], "b"), [key_col], hot_groups
    )
    pairs = joined.withColumnRenamed(key_col, key_b)
    is_ordered = col(f"{member_col}_a") < col(f"{member_col}_b")
    return pairs.filter((col(key_a) != col(key_b)) | is_ordered)


def canonicalize_pairs(pairs: DataFrame, member_col: str) -> DataFrame:
    """Swap the two sides of each pair whose ``member_col`` ids are in descending order."""
    return symmetrize_pairs(pairs).filter(
        col(f"{member_col}_a") < col(f"{member_col}_b")
    )


def find_shared_groups(
    pairs: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each given pair, return one row per group of ``df`` that contains both firms.

    Only the groups of the less active firm are candidates, which avoids join fan-out for a firm
    that appears in most groups and has many partners.
    """
    group_counts = df.groupBy("inn").agg(count("*").alias("_groups"))
    with_counts = lookup_join(
        pairs, suffix_non_key_columns(group_counts, [], "a"), "inn_a", "inner"
    )
    with_counts = lookup_join(
        with_counts, suffix_non_key_columns(group_counts, [], "b"), "inn_b", "inner"
    )
    a_is_rarer = col("_groups_a") <= col("_groups_b")
    with_counts = with_counts.withColumn(
        "inn", when(a_is_rarer, col("inn_a")).otherwise(col("inn_b"))
    )
    candidates = lookup_join(
        with_counts, df.select("inn", *keys), "inn", "inner"
    ).select(*pairs.columns, *keys)
    with_firm_a = candidates.join(
        suffix_non_key_columns(df, keys, "a"), [*keys, "inn_a"]
    )
    return with_firm_a.join(suffix_non_key_columns(df, keys, "b"), [*keys, "inn_b"])


def find_groups_containing(
    member_sets: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each distinct ``members`` array, return the groups of ``df`` that contain every member.

    As in :func:`find_shared_groups`, only the groups of the least active member are candidates.
    """
    group_counts = df.groupBy("inn").agg(count("*").alias("_groups"))
    member = explode("members").alias("inn")
    rarest = lookup_join(
        member_sets.select("members", member), group_counts, "inn"
    ).groupBy("members")
    rarest = rarest.agg(F.min(struct("_groups", "inn"))["inn"].alias("inn"))
    candidates = lookup_join(df.select(*keys, "inn"), rarest, "inn", "inner").select(
        "members", *keys, member
    )
    match_counts = (
        candidates.join(df, [*keys, "inn"], "left_semi")
        .groupBy("members", *keys)
        .count()
    )
    return match_counts.filter(col("count") == size("members")).drop("count")


def count_cooccurring_firms(
    entity_groups: DataFrame, entity_col: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the distinct ``firms`` of ``df`` across each entity's groups in ``entity_groups``.

    An entity's largest group contributes only its size, so hot groups are not expanded per entity.
    """
    df = df.select(*keys, "inn")
    entity_groups = entity_groups.select(entity_col, *keys)
    group_key = struct(*keys)
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_firms"))
    with_sizes = lookup_join(entity_groups, group_sizes, keys, "inner").select(
        entity_col, "_firms", group_key.alias("_group")
    )
    largest_groups = dedup_latest(with_sizes, [entity_col], ["_firms", "_group"])
    smaller_groups = lookup_join(entity_groups, largest_groups, entity_col).filter(
        group_key != col("_group")
    )
    additional_counts = (
        lookup_join(smaller_groups, df, keys, "inner")
        .select(entity_col, "_group.*", "inn")
        .distinct()
        .join(df, [*keys, "inn"], "left_anti")
        .groupBy(entity_col)
        .count()
    )
    firm_count = (col("_firms") + coalesce_zero("count")).alias("firms")
    return largest_groups.join(additional_counts, entity_col, "left").select(
        entity_col, firm_count
    )


def validate_min_meetings(min_meetings: int) -> None:
    """Reject thresholds below 2, since :func:`generate_recurring_pairs` may omit one-off pairs."""
    if min_meetings < 2:
        raise ValueError("Firms recur only if they meet at least twice")


def find_cooccurring_member_pairs(
    members: DataFrame, cluster_keys: Sequence[str], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the firm pairs in each cluster that share groups of ``df``, counted as ``meetings``.

    Members of a regular cluster are paired first and then looked up in the groups. Members of a
    hot cluster are paired only within a group, so every pair generated there is part of the result.
    """
    members = members.select(*cluster_keys, "inn")
    df = df.select(*keys, "inn")
    hot_clusters = HotGroups.crowded(members, cluster_keys)
    pairs = generate_group_pairs(
        hot_clusters.outside(members), cluster_keys, HotGroups(cluster_keys)
    )
    pair_counts = (
        find_shared_groups(pairs.select(*PAIR_KEY).distinct(), df, keys)
        .groupBy(*PAIR_KEY)
        .count()
    )
    cooccurring_pairs = lookup_join(pairs, pair_counts, PAIR_KEY, "inner")
    if hot_clusters:
        memberships = lookup_join(
            df, hot_clusters.inside(members).drop("_rows"), "inn", "inner"
        )
        hot_pairs = generate_group_pairs(
            materialize(memberships), [*cluster_keys, *keys]
        )
        cooccurring_pairs = cooccurring_pairs.unionByName(
            hot_pairs.groupBy(*cluster_keys, *PAIR_KEY).count()
        )
    return cooccurring_pairs.withColumnRenamed("count", "meetings")


def generate_recurring_pairs(
    df: DataFrame, keys: Sequence[str], hot_groups: HotGroups | None = None
) -> DataFrame:
    """Like :func:`generate_group_pairs`, but pairs that co-occur only once may be omitted.

    Any pair that is returned has a row for every group it shares. Two members of a hot group are
    paired only if they share a regular group, or if both are also in a larger hot group.
    """
    hot_groups = HotGroups.crowded(df, keys) if hot_groups is None else hot_groups
    regular_pairs = generate_group_pairs(hot_groups.outside(df), keys, HotGroups(keys))
    if not hot_groups:
        return regular_pairs

    regular_pairs, hot_df = materialize_all(regular_pairs, hot_groups.inside(df))
    # Skip each firm's largest hot group: a pair sharing two is still found in the smaller one.
    size_and_key = struct("_rows", *keys)
    smaller_groups = with_totals(hot_df, ["inn"], largest=F.max(size_and_key)).filter(
        size_and_key != col("largest")
    )
    hot_candidates = generate_group_pairs(
        smaller_groups.select(*keys, "inn"), keys, hot_groups
    )
    candidates = (
        regular_pairs.select(*PAIR_KEY)
        .unionByName(hot_candidates.select(*PAIR_KEY))
        .distinct()
    )
    return regular_pairs.unionByName(
        materialize(find_shared_groups(candidates, hot_df.drop("_rows"), keys))
    )


def find_top_partners(
    df: DataFrame, keys: Sequence[str], top_n: int, hot_groups: HotGroups | None = None
) -> DataFrame:
    """For each firm ``inn_a``, return the ``top_n`` firms ``inn_b`` by number of shared groups.

    Ties are broken by the smaller id, so among firms that co-occur only once in a hot group, only
    the group's ``top_n + 1`` smallest ids can qualify.
    """
    df = df.select(*keys, "inn")
    hot_groups = HotGroups.crowded(df, keys) if hot_groups is None else hot_groups
    pair_counts = (
        generate_recurring_pairs(df, keys, hot_groups)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("meetings"))
    )
    partners = symmetrize_pairs(pair_counts)
    if hot_groups:
        hot_df = hot_groups.inside(df).drop("_rows")
        id_rank = row_number().over(Window.partitionBy(*keys).orderBy("inn"))
        smallest_ids = hot_df.withColumn("seat", id_rank).filter(
            col("seat") <= top_n + 1
        )
        one_off_pairs = (
            lookup_join(
                suffix_non_key_columns(hot_df, keys, "a"),
                suffix_non_key_columns(smallest_ids, keys, "b"),
                keys,
                "inner",
            )
            .filter(col("inn_a") != col("inn_b"))
            .select(*PAIR_KEY, lit(1).alias("meetings"))
        )
        partners = partners.unionByName(one_off_pairs).groupBy(*PAIR_KEY)
        partners = partners.agg(F.max("meetings").alias("meetings"))
    rank_window = Window.partitionBy("inn_a").orderBy(desc("meetings"), "inn_b")
    ranked = partners.withColumn("partner_rank", row_number().over(rank_window))
    return ranked.filter(col("partner_rank") <= top_n)
