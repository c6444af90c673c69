"""Recorded corporate links: direct links, connected groups, and linked firms that bid together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    make_date,
    some,
    struct,
    when,
)

from tenderscreen.functions.columns import (
    ColumnOrName,
    coalesce_zero,
    ordered_pair,
    pair_key,
    sorted_set,
)
from tenderscreen.functions.evidence import validate_level, level_rank, not_refuted
from tenderscreen.functions.times import is_valid_on, utc_date, utc_year
from tenderscreen.operators.common.forests import bridges, spanning_forest
from tenderscreen.operators.common.graphs import (
    connected_components,
    compute_transitive_closure,
)
from tenderscreen.operators.common.pairing import (
    PAIR_KEY,
    symmetrize_pairs,
    find_shared_groups,
)
from tenderscreen.operators.common.skew import lookup_join, union_all, with_totals
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, entries
from tenderscreen.session import materialize

SUBJECT_COLUMNS = ("subject_a_inn", "subject_b_inn")


def normalize_firm_pairs(df: DataFrame) -> DataFrame:
    """Keep links or indicators between two different firms and add the ordered pair columns."""
    first, second = map(col, SUBJECT_COLUMNS)
    return df.filter(first != second).select("*", *ordered_pair(first, second))


def links_as_of(
    pair_events: DataFrame, links: DataFrame, date_col: ColumnOrName
) -> DataFrame:
    """Join each dated event of a firm pair to every link between them valid on that date.

    Links that started later or had already ended are irrelevant to the event and are excluded.
    """
    return lookup_join(pair_events, links, PAIR_KEY, "inner").filter(
        is_valid_on(date_col)
    )


def linked_rivals(
    participations: DataFrame, procurements: DataFrame, links: DataFrame
) -> DataFrame:
    """Find procurements where two bidders had a link valid on the publication date."""
    detail_cols = ["link_type", "evidence_level", "status"]
    pair_links = normalize_firm_pairs(links).select(
        "link_id", *PAIR_KEY, "valid_from", "valid_to", *detail_cols
    )
    co_bids = find_shared_groups(
        pair_links.select(*PAIR_KEY).distinct(),
        entries(participations),
        PROCUREMENT_KEY,
    )
    dates = procurements.select(
        *PROCUREMENT_KEY, utc_date("published_at").alias("published_on")
    )
    return links_as_of(
        co_bids.join(dates, PROCUREMENT_KEY), pair_links.distinct(), "published_on"
    ).select(
        *PROCUREMENT_KEY,
        "link_id",
        "published_on",
        *PAIR_KEY,
        *detail_cols,
        (col("won_a") | col("won_b")).alias("one_won"),
    )


def pair_evidence(
    links: DataFrame, indicators: DataFrame, participations: DataFrame
) -> DataFrame:
    """Aggregate links, indicators, shared procurements and source documents per firm pair."""
    pair_links = normalize_firm_pairs(links).select(
        *PAIR_KEY, "source_document_id", "link_id"
    )
    pair_indicators = normalize_firm_pairs(indicators).select(
        *PAIR_KEY, "source_document_id", "indicator_id", *PROCUREMENT_KEY
    )
    evidence = materialize(
        union_all([pair_links, pair_indicators])
        .distinct()
        .groupBy(*PAIR_KEY)
        .agg(
            count("link_id").alias("link_count"),
            count("indicator_id").alias("indicator_count"),
            count_distinct(*PROCUREMENT_KEY).alias("indicator_procurements"),
            sorted_set("source_document_id").alias("source_document_ids"),
        )
    )
    co_bids = find_shared_groups(
        evidence.select(*PAIR_KEY), entries(participations), PROCUREMENT_KEY
    )
    return evidence.join(co_bids.groupBy(*PAIR_KEY).count(), PAIR_KEY, "left").select(
        pair_key(*PAIR_KEY).alias("pair_key"),
        "link_count",
        "indicator_count",
        "indicator_procurements",
        coalesce_zero("count").alias("shared_procurements"),
        "source_document_ids",
    )


def _filter_unrefuted_links(links: DataFrame) -> DataFrame:
    return normalize_firm_pairs(links).filter(not_refuted())


def _find_connected_groups(links: DataFrame, *scope: str) -> DataFrame:
    edges = links.select(*scope, col("inn_a").alias("a"), col("inn_b").alias("b"))
    components = connected_components(edges, scope)
    return components.withColumnsRenamed({"node": "inn", "component": "group_id"})


def linked_groups(links: DataFrame, as_of: date) -> DataFrame:
    """Group firms into connected components using the unrefuted links valid on ``as_of``."""
    active_links = _filter_unrefuted_links(links).filter(is_valid_on(lit(as_of)))
    pairs = active_links.groupBy(*PAIR_KEY).agg(
        count_distinct("link_id").alias("links")
    )
    firms = symmetrize_pairs(pairs).groupBy(col("inn_a").alias("inn"))
    firms = firms.agg(
        count("*").alias("neighbours"),
        F.sum(when(col("inn_a") < col("inn_b"), col("links"))).alias("links"),
    )
    members = _find_connected_groups(active_links).join(firms, "inn")
    with_sizes = with_totals(
        members, ["group_id"], group_size=count("*"), group_links=F.sum("links")
    )
    return with_sizes.select(
        "inn", "group_id", "group_size", "group_links", "neighbours"
    )


def critical_links(links: DataFrame, as_of: date) -> DataFrame:
    """Flag the spanning forest edges and bridges within each of the :func:`linked_groups`.

    Links are ordered by evidence level, strongest first, then by id. ``in_backbone`` marks the
    minimum spanning forest under that order, which gives the best-evidenced path between any two
    members. ``is_bridge`` marks links whose refutation would split the group, and ``cut_off``
    counts the firms that would be disconnected. Review bridges with weak evidence first.
    """
    active_links = _filter_unrefuted_links(links).filter(is_valid_on(lit(as_of)))
    level = validate_level().alias("evidence_level")
    weight = struct(level_rank().alias("rank"), "link_id", level)
    edges = materialize(
        active_links.select(*PAIR_KEY, weight).toDF("a", "b", "weight").distinct()
    )
    forest = spanning_forest(edges)
    return forest.join(bridges(forest), "weight", "left").select(
        "weight.link_id",
        col("a").alias("inn_a"),
        col("b").alias("inn_b"),
        col("component").alias("group_id"),
        "weight.evidence_level",
        col("in_forest").alias("in_backbone"),
        isnotnull("cut_off").alias("is_bridge"),
        coalesce_zero("cut_off").alias("cut_off"),
    )


def group_bidding(
    links: DataFrame, participations: DataFrame, procurements: DataFrame
) -> DataFrame:
    """Find procurements with multiple bidders from one linked group as of the start of the year.

    Groups for all years are computed together on a single graph with (year, firm) nodes.
    """
    procurement_years = procurements.select(
        *PROCUREMENT_KEY, utc_year("published_at").alias("year")
    )
    years = lit(procurement_years.agg(collect_set("year")).first()[0]).cast(
        "array<int>"
    )
    yearly_links = _filter_unrefuted_links(links).withColumn("year", explode(years))
    groups = _find_connected_groups(
        yearly_links.filter(is_valid_on(make_date("year", lit(1), lit(1)))), "year"
    )
    bidders = entries(participations)
    group_bids = (
        lookup_join(
            bidders.join(procurement_years, PROCUREMENT_KEY),
            groups,
            ["year", "inn"],
            "inner",
        )
        .groupBy(*PROCUREMENT_KEY, "group_id", "year")
        .agg(count("*").alias("group_bidders"), some("won").alias("group_won"))
        .filter(col("group_bidders") > 1)
    )
    bidder_counts = bidders.groupBy(*PROCUREMENT_KEY).agg(
        count("*").alias("all_bidders")
    )
    return lookup_join(group_bids, bidder_counts, PROCUREMENT_KEY).select(
        *PROCUREMENT_KEY,
        "group_id",
        "year",
        "group_bidders",
        "all_bidders",
        (col("group_bidders") == col("all_bidders")).alias("group_only"),
        "group_won",
    )


def reorganisation_chains(links: DataFrame) -> DataFrame:
    """Return each firm's direct and indirect successors, so its history can be traced.

    A firm cannot succeed its own successor, so ``in_cycle`` indicates a data quality issue.
    """
    successions = _filter_unrefuted_links(links).filter(col("link_type") == "successor")
    edges = successions.select(*SUBJECT_COLUMNS).toDF("source", "target")
    closure = compute_transitive_closure(edges)
    non_terminal = edges.select(
        col("source").alias("target"), lit(True).alias("continues")
    )
    reverse_paths = closure.select("target", "source", "hops").toDF(
        "source", "target", "hops_back"
    )
    return (
        lookup_join(closure, non_terminal.distinct(), "target")
        .join(reverse_paths, ["source", "target"], "left")
        .select(
            col("source").alias("predecessor_inn"),
            col("target").alias("successor_inn"),
            "hops",
            isnull("continues").alias("is_final"),
            isnotnull("hops_back").alias("in_cycle"),
        )
    )
