"""Bid progression and bidder activity metrics for each auction."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
)

from tenderscreen.functions.prices import ratio, reduction_pct
from tenderscreen.functions.times import seconds_between
from tenderscreen.operators.common.ordering import (
    concat_ordered_text,
    running_row_number,
    lag_value,
    with_window_measures,
    with_rank,
)
from tenderscreen.operators.common.skew import HotGroups, lookup_join, with_totals
from tenderscreen.session import materialize

AUCTION_KEYS = ("procurement_id",)
BID_ORDER = ("submitted_at", "bid_id")
TURN_SEPARATOR = ">"


def filter_priced_bids(
    bids: DataFrame, keys: Sequence[str] = AUCTION_KEYS
) -> DataFrame:
    """Keep bids with a non-null timestamp and price, as both are needed to build a price path."""
    valid_bids = bids.filter(isnotnull("submitted_at") & isnotnull("price"))
    return valid_bids.select(*keys, "participant_inn", *BID_ORDER, "price")


def get_start_prices(
    procurements: DataFrame, keys: Sequence[str] = AUCTION_KEYS
) -> DataFrame:
    """Return auctions with a positive start price (``nmck``), as required for relative prices."""
    return procurements.filter(col("nmck") > 0).select(*keys, "nmck")


def bid_steps(
    bids: DataFrame,
    procurements: DataFrame,
    keys: Sequence[str] = AUCTION_KEYS,
    per_bidder: bool = False,
) -> DataFrame:
    """Compute each bid's ratio to the start price and its price and time deltas.

    Deltas are from the auction's previous bid or, if ``per_bidder`` is set, the firm's own.
    """
    hot_groups = HotGroups.find(bids, keys)
    steps = with_window_measures(
        filter_priced_bids(bids, keys),
        [*keys, "participant_inn"] if per_bidder else keys,
        BID_ORDER,
        hot_groups,
        step_no=running_row_number(),
        price_before=lag_value("price"),
        time_before=lag_value("submitted_at"),
    )
    return hot_groups.attach(steps, procurements.select(*keys, "nmck")).select(
        "bid_id",
        *keys,
        "participant_inn",
        "step_no",
        ratio("price", "nmck").alias("relative_price"),
        reduction_pct("nmck", "price").alias("reduction_pct"),
        (col("price_before") - col("price")).alias("step_drop"),
        reduction_pct("price_before", "price").alias("step_drop_pct"),
        seconds_between("time_before", "submitted_at").alias("gap_seconds"),
    )


def bidder_activity(
    bids: DataFrame, procurements: DataFrame, keys: Sequence[str] = AUCTION_KEYS
) -> DataFrame:
    """Compute bid count, entry delay, mean interval, last step and rank per auction and bidder."""
    hot_groups = HotGroups.find(bids, keys)
    steps = with_window_measures(
        filter_priced_bids(bids, keys),
        keys,
        BID_ORDER,
        hot_groups,
        step_no=running_row_number(),
    )
    bidders = steps.groupBy(*keys, "participant_inn").agg(
        count("*").alias("bid_count"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        F.max("step_no").alias("last_step"),
        max_by("price", "step_no").alias("last_price"),
    )
    ranked = with_rank(
        bidders,
        keys,
        "last_price",
        hot_groups,
        lowest="place",
        highest="last_tied_place",
    )
    mean_interval = try_divide(
        seconds_between("first_at", "last_at"), col("bid_count") - 1
    )
    return hot_groups.attach(
        ranked, procurements.select(*keys, "nmck", "opened_at")
    ).select(
        *keys,
        "participant_inn",
        "bid_count",
        seconds_between("opened_at", "first_at").alias("first_bid_seconds"),
        mean_interval.alias("mean_interval_seconds"),
        "last_step",
        "last_price",
        reduction_pct("nmck", "last_price").alias("final_reduction_pct"),
        "place",
    )


def bid_sequences(bids: DataFrame, keys: Sequence[str] = AUCTION_KEYS) -> DataFrame:
    """Build each auction's bidder turn and entry sequences, and count the auctions sharing each.

    A sequence that recurs across auctions is hard to explain by independent bidding.
    """
    bidder_col = "participant_inn"
    timed_bids = bids.filter(isnotnull("submitted_at")).select(
        *keys, bidder_col, *BID_ORDER
    )
    hot_groups = HotGroups.find(bids, keys)
    steps = with_window_measures(
        hot_groups.together(timed_bids),
        keys,
        BID_ORDER,
        hot_groups,
        step_no=running_row_number(),
        before=lag_value(bidder_col),
    )
    turns = steps.filter(~col(bidder_col).eqNullSafe(col("before")))
    first_bids = turns.groupBy(*keys, bidder_col).agg(F.min("step_no").alias("step_no"))

    def build_sequence(df: DataFrame, sequence_col: str, length_col: str) -> DataFrame:
        concatenated = concat_ordered_text(
            df, keys, "step_no", bidder_col, TURN_SEPARATOR
        )
        return concatenated.withColumnsRenamed(
            {"text": sequence_col, "parts": length_col}
        )

    sequences = materialize(
        build_sequence(turns, "bidder_order", "turns")
        .join(build_sequence(first_bids, "entry_order", "bidders"), list(keys))
        .filter(col("bidders") > 1)
        .drop("bidders")
    )
    entry_order_counts = sequences.groupBy("entry_order").agg(
        count("*").alias("entry_repeats")
    )
    with_repeats = with_totals(sequences, ["bidder_order"], order_repeats=count("*"))
    return lookup_join(with_repeats, entry_order_counts, "entry_order")


def passive_bidders(
    bids: DataFrame,
    procurements: DataFrame,
    keys: Sequence[str] = AUCTION_KEYS,
    min_price_ratio: Decimal = Decimal("0.99"),
) -> DataFrame:
    """Compute each firm's counts and rates of cover bidding indicators in contested auctions.

    The indicators are a single bid, a last price of at least ``min_price_ratio`` times the start
    price, and an exit in the first half of the auction. An entry is ``passive`` if it has at least
    two of them and is underbid.
    """
    bidder_stats = materialize(
        filter_priced_bids(bids, keys)
        .groupBy(*keys, "participant_inn")
        .agg(
            count("*").alias("bids"),
            F.min(unix_micros("submitted_at")).alias("first_at"),
            F.max(unix_micros("submitted_at")).alias("last_at"),
            max_by("price", struct(*BID_ORDER)).alias("last_price"),
        )
    )
    contested_auctions = (
        bidder_stats.groupBy(*keys)
        .agg(
            count("*").alias("bidders"),
            F.min("first_at").alias("opened"),
            F.max("last_at").alias("closed"),
            F.min("last_price").alias("best_price"),
        )
        .filter(col("bidders") > 1)
        .join(get_start_prices(procurements, keys), list(keys))
    )
    flags = {
        "single_bid": col("bids") == 1,
        "token_reduction": col("last_price") >= col("nmck") * lit(min_price_ratio),
        "early_exit": 2 * col("last_at") < col("opened") + col("closed"),
    }
    flag_count = sum(flag.cast("int") for flag in flags.values())
    flags["passive"] = (flag_count >= 2) & (col("last_price") > col("best_price"))
    by_firm = lookup_join(bidder_stats, contested_auctions, keys, "inner").groupBy(
        "participant_inn"
    )
    return by_firm.agg(
        count("*").alias("entries"),
        *[count_if(flag).alias(name) for name, flag in flags.items()],
    ).withColumns({f"{name}_rate": ratio(name, "entries") for name in flags})
