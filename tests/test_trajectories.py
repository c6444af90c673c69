"""Test dynamic time warping (DTW) against the textbook recurrence, and per-lot auction analysis."""

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from tenderscreen.operators.bidding import activity
from tenderscreen.plans import bidding
from tests.building import (
    make_auction_bids,
    collect_by_key,
    read_table_rows,
    make_df,
    collect_sorted_tuples,
)


def reference_dtw_distance(series_a, series_b):
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0})
    for (i, a), (j, b) in itertools.product(enumerate(series_a), enumerate(series_b)):
        cost[i, j] = abs(a - b) + min(
            cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
        )
    return cost[len(series_a) - 1, len(series_b) - 1]


def test_dtw_distances_match_reference_on_sample_data(spark, small_dir):
    start_prices = {
        row["procurement_id"]: row["nmck"]
        for row in read_table_rows(small_dir, "procurements")
    }
    valid_bids = [
        bid
        for bid in read_table_rows(small_dir, "bids")
        if None not in (bid["submitted_at"], bid["price"])
        and start_prices.get(bid["procurement_id"])
    ]
    auctions = defaultdict(lambda: defaultdict(list))
    for bid in sorted(valid_bids, key=lambda bid: (bid["submitted_at"], bid["bid_id"])):
        procurement_id = bid["procurement_id"]
        auctions[procurement_id][bid["participant_inn"]].append(
            float(bid["price"] / start_prices[procurement_id])
        )
    expected = {
        (procurement_id, inn_a, inn_b): reference_dtw_distance(
            trajectories[inn_a], trajectories[inn_b]
        )
        for procurement_id, trajectories in auctions.items()
        for inn_a, inn_b in itertools.combinations(sorted(trajectories), 2)
    }
    rows = collect_by_key(
        bidding.trajectory_dtw(spark, small_dir), "procurement_id", "inn_a", "inn_b"
    )
    assert {key: row["dtw_distance"] for key, row in rows.items()} == pytest.approx(
        expected
    )


def test_bid_steps_can_be_partitioned_by_lot(spark):
    bids_df = make_df(
        spark, "bids", make_auction_bids("p", "ABAB", [0, 1, 2, 3], [90, 9, 80, 7])
    )
    bids_df = bids_df.withColumn("lot", when(col("price") > 10, 1).otherwise(2))
    lots_df = make_df(
        spark, "procurement_id string, lot int, nmck int", [("p", 1, 100), ("p", 2, 10)]
    )
    steps_df = activity.bid_steps(bids_df, lots_df, keys=["procurement_id", "lot"])
    expected = [(1, 1, 10, None), (1, 2, 20, 10), (2, 1, 10, None), (2, 2, 30, 2)]
    assert (
        collect_sorted_tuples(steps_df, "lot", "step_no", "reduction_pct", "step_drop")
        == expected
    )


def test_bid_steps_can_be_partitioned_by_bidder(spark):
    bids_df = make_df(
        spark, "bids", make_auction_bids("p", "ABA", [0, 1, 3], [90, 85, 80])
    )
    steps_df = activity.bid_steps(
        bids_df, make_df(spark, "procurements", []), per_bidder=True
    )
    expected = [("A", 1, None, None), ("A", 2, 10, 3), ("B", 1, None, None)]
    assert (
        collect_sorted_tuples(
            steps_df, "participant_inn", "step_no", "step_drop", "gap_seconds"
        )
        == expected
    )
