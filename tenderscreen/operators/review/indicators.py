"""Compute indicators for firm pairs, apply FDR correction and rank the pairs for review."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tenderscreen.functions.cleaning import to_text
from tenderscreen.functions.columns import is_true, coalesce_zero, sorted_set
from tenderscreen.functions.evidence import (
    NEEDS_REVIEW,
    NOT_ASSESSED,
    OBSERVED,
    not_refuted,
)
from tenderscreen.functions.prices import ratio
from tenderscreen.operators.affiliation.links import normalize_firm_pairs
from tenderscreen.operators.affiliation.traces import (
    MARKER,
    shared_in_auction,
    technical_markers,
)
from tenderscreen.operators.bidding import timing
from tenderscreen.operators.common.ordering import with_window_measures, running_sum
from tenderscreen.operators.common.pairing import PAIR_KEY, suffix_non_key_columns
from tenderscreen.operators.common.significance import adjust_fdr
from tenderscreen.operators.common.skew import HotGroups, lookup_join, union_all
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY
from tenderscreen.operators.competition.repeats import (
    RECURRING_MEETINGS,
    recurring_meetings,
)
from tenderscreen.session import materialize, materialize_all

# An indicator's value is a p-value when its method is in TEST_METHODS.
ALERT_CONTEXT = ("threshold", "alternative_explanation")
TEST_METHODS = ("permutation", "exact_test")
REVIEW_WEIGHTS = {"document": 3, "network": 2, "price": 1, "rotation": 2, "timing": 2}

_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Screen:
    """An indicator's review threshold, source table, method and alternative explanation."""

    threshold: float
    source_table: str
    method: str
    alternative_explanation: str


SCREENS = {
    "pair_repeat": Screen(
        5,
        "participations",
        "Number of procurements that both firms entered.",
        "Few firms may serve this product in this region.",
    ),
    "rotation": Screen(
        0.5,
        "participations",
        "The smaller of the two firms' wins in their common procurements divided by the larger.",
        "Evenly matched firms share wins without any agreement.",
    ),
    "synchrony": Screen(
        timing.NOTABLE_NEAR_FRACTION,
        "bids",
        f"Share of the two firms' pairs of bids at most {timing.DELTA_SECONDS:g} seconds apart.",
        "Both react to the same public bids, perhaps automatically, and clocks may be coarse.",
    ),
    "technical": Screen(
        1,
        "bids",
        "Number of procurements with a shared IP address, session, device or certificate.",
        "The firms may share an internet provider, an office building or a bidding agent.",
    ),
    "corporate": Screen(
        1,
        "corporate_links",
        "Number of recorded corporate links between the firms, whatever their dates or status.",
        "A link may be out of date or mistaken, and affiliation is lawful in itself.",
    ),
}


def _get_pair_bids(
    co_bids: DataFrame, bids: DataFrame, skewed_auctions: HotGroups
) -> DataFrame:
    """Return the bids of co-bidding firms. Without skew, all downstream steps share one shuffle."""
    bidders = co_bids.select(
        *PROCUREMENT_KEY, explode(array(*PAIR_KEY)).alias("participant_inn")
    )
    if skewed_auctions:
        return lookup_join(bids, bidders.distinct(), bidders.columns, "left_semi")
    firms = bidders.groupBy(*PROCUREMENT_KEY).agg(
        collect_set("participant_inn").alias("firms")
    )
    joined = skewed_auctions.together(bids).join(
        materialize(firms).hint("merge"), PROCUREMENT_KEY
    )
    return joined.filter(array_contains("firms", col("participant_inn")))


def _compute_pair_metrics(
    participations: DataFrame, bids: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per recurring pair, with a metric column for each entry in ``SCREENS``."""
    co_bids = recurring_meetings(participations, RECURRING_MEETINGS)
    skewed_auctions = timing.long_auctions(bids, PROCUREMENT_KEY)
    pair_bids = _get_pair_bids(co_bids, bids, skewed_auctions)
    ticks = timing.bid_ticks(pair_bids, PROCUREMENT_KEY)
    ticks = materialize(ticks) if skewed_auctions else ticks
    timing_counts = [
        ticks.groupBy(*PROCUREMENT_KEY, "inn").agg(F.sum("bids").alias("bids")),
        timing.rival_near_pairs(
            ticks, PROCUREMENT_KEY, timing.DELTA_SECONDS, skewed_auctions
        ),
    ]
    markers = shared_in_auction(
        technical_markers(pair_bids, with_subnets=False), skewed_auctions
    )
    timing_counts, markers = materialize_all(union_all(timing_counts), markers)
    co_bid_keys = [*PROCUREMENT_KEY, *PAIR_KEY]
    marker_keys = [*PROCUREMENT_KEY, *MARKER]
    shared_marker_counts = (
        lookup_join(
            co_bids,
            suffix_non_key_columns(markers, marker_keys, "a"),
            [*PROCUREMENT_KEY, "inn_a"],
            "inner",
        )
        .join(
            suffix_non_key_columns(markers, marker_keys, "b"),
            [*marker_keys, "inn_b"],
            "left_semi",
        )
        .groupBy(*co_bid_keys)
        .agg(F.count("*").alias("shared_markers"))
    )
    bid_counts = timing_counts.select(*PROCUREMENT_KEY, "inn", "bids").dropna()
    for side in "ab":
        side_counts = suffix_non_key_columns(bid_counts, PROCUREMENT_KEY, side)
        co_bids = lookup_join(co_bids, side_counts, [*PROCUREMENT_KEY, f"inn_{side}"])
    near_pair_counts = timing_counts.select(*co_bid_keys, "near_pairs").dropna()
    wins = count_if("won_a"), count_if("won_b")
    total_bid_pairs = F.sum(col("bids_a") * col("bids_b"))
    link_counts = (
        normalize_firm_pairs(links)
        .groupBy(*PAIR_KEY)
        .agg(count_distinct("link_id").alias("links"))
    )
    return (
        co_bids.join(near_pair_counts, co_bid_keys, "left")
        .join(shared_marker_counts, co_bid_keys, "left")
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("pair_repeat"),
            ratio(least(*wins), greatest(*wins)).alias("rotation"),
            ratio(coalesce_zero(F.sum("near_pairs")), total_bid_pairs).alias(
                "synchrony"
            ),
            F.count("shared_markers").alias("technical"),
        )
        .join(link_counts, PAIR_KEY, "left")
        .withColumn("corporate", coalesce_zero("links"))
    )


def build_indicator_records(
    participations: DataFrame, bids: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per recurring pair and screen, with its value, status and screen metadata."""

    def build_record(name: str, screen: Screen) -> Column:
        value = col(name).cast("double")
        status = (
            when(value.isNull(), NOT_ASSESSED)
            .when(value >= screen.threshold, NEEDS_REVIEW)
            .otherwise(OBSERVED)
        )
        return struct(
            lit(name).alias("indicator_type"),
            value.alias("value"),
            lit(float(screen.threshold)).alias("threshold"),
            status.alias("status"),
            lit(screen.source_table).alias("source_table"),
            lit(screen.method).alias("method"),
            lit(screen.alternative_explanation).alias("alternative_explanation"),
        )

    records = array(*[build_record(name, screen) for name, screen in SCREENS.items()])
    return _compute_pair_metrics(participations, bids, links).select(
        *PAIR_KEY, inline(records)
    )


def build_indicator_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the :func:`build_indicator_records` rows added, removed or changed in value or status.

    ``alert`` is ``raised`` if an indicator newly needs review, ``cleared`` if it no longer does, and
    ``changed`` otherwise. Each row includes its screen's threshold and alternative explanation.
    """
    join_keys = [*PAIR_KEY, "indicator_type"]
    compare_cols = ["value", "status"]
    old, new = (
        df.select(*join_keys, struct(*compare_cols, *ALERT_CONTEXT).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    has_changed = {
        name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in compare_cols
    }
    within_tolerance = is_true(
        F.abs(col("new.value") - col("old.value")) <= _ROUNDING_TOLERANCE
    )
    was_open, is_open = (
        is_true(col(name)["status"] == NEEDS_REVIEW) for name in ("old", "new")
    )
    alert = (
        when(was_open == is_open, "changed")
        .when(is_open, "raised")
        .otherwise("cleared")
    )
    return (
        old.join(new, join_keys, "full")
        .filter(has_changed["status"] | (has_changed["value"] & ~within_tolerance))
        .select(
            *join_keys,
            *[
                col(version)[name].alias(f"{version}_{name}")
                for version in ("old", "new")
                for name in compare_cols
            ],
            alert.alias("alert"),
            *[coalesce("new", "old")[name].alias(name) for name in ALERT_CONTEXT],
        )
    )


def adjust_indicator_fdr(indicators: DataFrame) -> DataFrame:
    """Apply false discovery rate correction to the recorded p-values within each indicator type."""
    is_test = col("method").isin(*TEST_METHODS) & col("value").between(0, 1)
    tests = indicators.filter(is_test).select(
        "indicator_id", "indicator_type", col("value").alias("p_value")
    )
    return adjust_fdr(materialize(tests.distinct()), "p_value", ["indicator_type"])


def rank_pairs_for_review(
    indicators: DataFrame, weights: Mapping[str, int] = REVIEW_WEIGHTS
) -> DataFrame:
    """Rank pairs for manual review by the total weight of their distinct, unrefuted indicator types.

    Each type counts once, because the score reflects independent kinds of evidence. The score only
    sets review priority and is not proof of collusion. It is returned with its components, sources
    and alternative explanations.
    """
    indicator_type = col("indicator_type")
    eligible_indicators = (
        normalize_firm_pairs(indicators)
        .filter(not_refuted() & indicator_type.isin(*weights))
        .select(
            *PAIR_KEY,
            "indicator_id",
            indicator_type,
            "source_document_id",
            "alternative_explanation",
        )
        .distinct()
    )
    counts = {name: count_if(indicator_type == name) for name in weights}
    components = [
        when(count > 0, concat(lit(f"{name}:{weights[name]}:"), count.cast("string")))
        for name, count in counts.items()
    ]
    score = sum(
        when(count > 0, weights[name]).otherwise(0) for name, count in counts.items()
    )
    pairs = materialize(
        eligible_indicators.groupBy(*PAIR_KEY).agg(
            score.cast("long").alias("score"),
            sort_array(array_compact(array(*components))).alias("components"),
            sorted_set(to_text("source_document_id")).alias("source_document_ids"),
            sorted_set(to_text("alternative_explanation")).alias(
                "alternative_explanations"
            ),
        )
    )
    score_counts = (
        pairs.groupBy("score").count().withColumn("descending", -col("score"))
    )
    ranks = with_window_measures(
        score_counts, [], ["descending"], seen=running_sum("count")
    ).select("score", (col("seen") - col("count") + 1).alias("priority"))
    return lookup_join(pairs, ranks, "score").select(
        *PAIR_KEY, "score", "priority", *pairs.columns[3:]
    )
