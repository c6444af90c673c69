"""Check the bid synchrony tests against exact enumeration of all bidder permutations."""

import itertools
import math
import random

import numpy as np
import pytest
from tenderscreen.plans import bidding, expand_includes
from tests.building import (
    make_auction_bids,
    collect_dicts,
    save_files,
    make_df,
    collect_sorted_tuples,
    read_json_report,
)
from tests.comparing import assert_matches_sql

DRAWS = 4000
AUCTIONS = {
    "example": ("ABAB", [0, 3, 300, 320]),
    "boundary": ("ABCAB", [0, 5, 10.000001, 15, 900]),
    "in step": ("ABABABAB", [0, 1, 60, 61, 120, 121, 180, 181]),
    "burst": ("AABCABCB", [0, 0, 0, 0, 0, 2, 6, 9]),
    "own bids": ("AABB", [0, 1, 50, 99]),
    "repeated bid": ("AABAB", [0, 0, 50, 52, 99]),
    "all at once": ("ABB", [0, 0, 3]),
    "apart": ("ABC", [0, 50, 99]),
}


def make_bids_df(spark, auctions=AUCTIONS):
    return make_df(
        spark,
        "bids",
        [
            bid
            for procurement_id, bid_log in auctions.items()
            for bid in make_auction_bids(procurement_id, *bid_log)
        ],
    )


def near_fraction(bidders, seconds):
    pairs = itertools.combinations(zip(bidders, seconds), 2)
    return np.mean(
        [
            abs(time_a - time_b) <= 5
            for (bidder_a, time_a), (bidder_b, time_b) in pairs
            if bidder_a != bidder_b
        ]
    )


def exact_null_distribution(blocks, seconds):
    permutations = itertools.product(
        *(set(itertools.permutations(block)) for block in blocks)
    )
    return np.array(
        [near_fraction(sum(permutation, ()), seconds) for permutation in permutations]
    )


def assert_p_value(row, blocks, seconds):
    observed = near_fraction("".join(blocks), seconds)
    exact_p = np.mean(exact_null_distribution(blocks, seconds) >= observed)
    assert row["near_fraction"] == pytest.approx(observed)
    tolerance = (
        0
        if exact_p == 1
        else 4 * math.sqrt(exact_p * (1 - exact_p) / DRAWS) + 2 / DRAWS
    )
    assert row["p_value"] == pytest.approx(exact_p, abs=tolerance)


def test_null_means_match_exact_expectation_on_sample_data(spark, medium_dir):
    exact_df = bidding.synchrony_sensitivity(spark, medium_dir).filter(
        "delta_seconds = 5"
    )
    expected = dict(
        collect_sorted_tuples(exact_df, "procurement_id", "expected_fraction")
    )
    for row in collect_dicts(
        bidding.synchrony_test(spark, medium_dir).filter("bidders > 1")
    ):
        tolerance = 5 * row["null_sd"] / math.sqrt(row["permutations"]) + 1e-12
        assert row["null_mean"] == pytest.approx(
            expected[row["procurement_id"]], abs=tolerance
        )


def test_complete_logs_only_excludes_incomplete_logs(spark, small_dir):
    logs_df = bidding.synchrony_sensitivity(spark, small_dir).filter(
        "delta_seconds = 5"
    )
    result = bidding.synchrony_test(
        spark, small_dir, permutations=100, complete_logs_only=True
    )
    assert collect_sorted_tuples(result, "procurement_id") == collect_sorted_tuples(
        logs_df.filter("complete_log"), "procurement_id"
    )
    assert 0 < result.count() < logs_df.count()


def test_observed_pair_statistics_match_brute_force_sql(any_spark, small_dir):
    reference_sql = """WITH
-- include shared/all_bid_pairs
        SELECT procurement_id, least(first_inn, second_inn) AS inn_a,
               greatest(first_inn, second_inn) AS inn_b, count(*) AS cross_pairs,
               avg((gap_seconds <= 5)::INT) AS near_fraction, min(gap_seconds) AS min_gap_seconds
        FROM bid_pairs WHERE different_bidders GROUP BY ALL"""
    result = bidding.pair_synchrony_test(any_spark, small_dir, permutations=100)
    observed_df = result.drop("p_value", "ci_low", "ci_high", "q_value")
    assert (
        assert_matches_sql(observed_df, expand_includes(reference_sql), small_dir) > 0
    )


def test_csv_synchrony_job_writes_report_and_validates_input(spark, tmp_path):
    header = "procurement_id,bidder,submitted_at\n"
    lines = "02,A,2020-04-01T10:00:00+03:00\n02,B,2020-04-01 07:00:03\n"
    lines += "02,B,вчера\n02,C\n01,A,2020-04-01 07:00\n"
    save_files(
        tmp_path, {"log.csv": header + lines, "void.csv": header + "1,A,вчера\n"}
    )
    log_path = str(tmp_path / "log.csv")
    invalid_log_path = str(tmp_path / "void.csv")
    bidding.synchrony_test_of_file(
        spark, log_path, str(tmp_path), permutations=100, bidder="bidder"
    )
    report = read_json_report(tmp_path / "synchrony.json")
    assert [(row["procurement_id"], row["min_gap_seconds"]) for row in report] == [
        ("01", None),
        ("02", 3),
    ]
    assert all(
        "not proof" in row["warning"] and row["seed"] == 20260815 for row in report
    )
    for path, options, message in [
        (log_path, {}, "participant_inn"),
        (invalid_log_path, {"bidder": "bidder"}, "No row"),
        (log_path, {"bidder": "bidder", "delta_seconds": 0}, "positive"),
        (log_path, {"bidder": "bidder", "permutations": 99}, "at least 100"),
    ]:
        with pytest.raises(ValueError, match=message):
            bidding.synchrony_test_of_file(spark, path, **options)
