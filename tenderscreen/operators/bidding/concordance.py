"""Test whether a core of bidders has a more consistent entry or exit order than expected by chance.

A core is a closed set of firms that repeatedly bid together. Script detection needs exact sequence
matches, and among many firms some sequences recur by chance. This module tests each core on all its
shared auctions, so it is robust to occasional swaps. Cores are selected by participation rather
than timing, so the selection does not bias the test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tenderscreen.functions.columns import ID_SEPARATOR
from tenderscreen.functions.statistics import chi_square_tail, sign_test
from tenderscreen.operators.bidding.activity import AUCTION_KEYS, TURN_SEPARATOR
from tenderscreen.operators.bidding.scripts import SCRIPT_KINDS, bidder_orders
from tenderscreen.operators.common.patterns import closed_sets
from tenderscreen.operators.common.significance import adjust_fdr
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.session import materialize

MIN_MEETINGS = 3


def script_concordance(
    bids: DataFrame,
    min_meetings: int = MIN_MEETINGS,
    keys: Sequence[str] = AUCTION_KEYS,
) -> DataFrame:
    """Compute rank concordance and ``usual_order`` (by mean rank) per core and ``script_kind``.

    ``concordance`` is Kendall's W: 1 if members have the same relative order in all shared auctions
    (``meetings``), and 0 if they all have the same mean rank. ``p_value`` tests the null hypothesis
    that all orders are equally likely. It is exact for two firms and uses Friedman's chi-square
    approximation for more. ``q_value`` is FDR-adjusted within each ``script_kind``. Bids without a
    timestamp are ignored. A firm that habitually bids early or late also produces concordance.
    """
    orderings = materialize(bidder_orders(bids, keys))
    rank_sums = _compute_rank_sums(
        closed_sets(orderings, keys, min_meetings), orderings, keys
    )
    rank_sums = rank_sums.withColumn("member_count", size("members").cast("long"))
    n_firms = col("member_count")
    n_auctions = col("meetings")
    cores = rank_sums.groupBy("members", "member_count", "script_kind", "meetings").agg(
        sort_array(collect_list(struct("places", "inn")))["inn"].alias("order"),
        F.sum(F.pow(col("places") - n_auctions * (n_firms + 1) / 2, 2)).alias("spread"),
        F.max("places").alias("latest"),
    )
    concordance = (
        12 * col("spread") / (F.pow(n_auctions, 2) * (F.pow(n_firms, 3) - n_firms))
    )
    friedman_p_value = chi_square_tail(
        n_auctions * (n_firms - 1) * concordance, n_firms - 1
    )
    # With two firms, a rank sum minus the auction count is how often that firm ranked second.
    p_value = when(n_firms == 2, sign_test(col("latest") - n_auctions, n_auctions))
    results = cores.select(
        array_join("members", ID_SEPARATOR).alias("members"),
        "script_kind",
        "member_count",
        "meetings",
        array_join("order", TURN_SEPARATOR).alias("usual_order"),
        concordance.alias("concordance"),
        p_value.otherwise(friedman_p_value).alias("p_value"),
    )
    return adjust_fdr(materialize(results), "p_value", ["script_kind"]).drop(
        "family_size", "p_rank"
    )


def _compute_rank_sums(
    core_auctions: DataFrame, orderings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum each member's within-core ranks (``places``) and count its auctions (``meetings``)."""
    member_auctions = core_auctions.select(
        "members", *keys, explode("members").alias("inn")
    )
    turns = lookup_join(member_auctions, orderings, [*keys, "inn"], "inner").unpivot(
        ["members", *keys, "inn"], list(SCRIPT_KINDS), "script_kind", "turn"
    )
    rank_window = Window.partitionBy("members", *keys, "script_kind").orderBy("turn")
    return (
        turns.withColumn("place", row_number().over(rank_window))
        .groupBy("members", "script_kind", "inn")
        .agg(F.sum("place").alias("places"), count("*").alias("meetings"))
    )
