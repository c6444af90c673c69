"""Tests for price analysis on a manually verified sample and for market profile accuracy."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tenderscreen.plans import prices
from tests.building import (
    make_auction_bids,
    collect_by_key,
    save_files,
    save_tables,
    read_table_rows,
    collect_sorted_tuples,
    read_csv_report,
    read_json_report,
)

SAMPLE_CSV = """procurement_id,initial,final,role
001,58685.76,28000.00,Победитель
002,360000.00,27000.00,Победитель
003,64240.00,64240.00,Не Альфа; победитель Бета
004,1000000.00,189378.71,Участник; победитель Гамма
005,уточняется,100,Победитель
"""


def test_price_analysis_matches_manually_verified_results(spark, tmp_path):
    path = save_files(tmp_path, {"sample.csv": SAMPLE_CSV}) + "/sample.csv"
    prices.price_analysis_of_csv(
        spark, path, str(tmp_path), "initial", "final", loser_role="Не Альфа"
    )
    rows = read_csv_report(tmp_path / "reductions.csv")
    assert [row["procurement_id"] for row in rows] == ["002", "004", "001", "003"]
    reductions = [float(row["reduction_pct"]) for row in rows]
    assert reductions == pytest.approx(
        [92.5, 81.062129, 52.288255276918974, 0], rel=1e-14
    )
    assert [row["won"] for row in rows] == ["true", "true", "true", "false"]
    assert [row["won_exact"] for row in rows] == ["true", "false", "true", "false"]
    [summary] = read_json_report(tmp_path / "summary.json")
    assert (summary.pop("participant_inn"), summary.pop("source")) == ("ALL", path)
    assert summary == pytest.approx(
        {
            "rows_in_source": 5,
            "rows_with_both_prices": 4,
            "unique_procurements": 4,
            "winner_rows": 3,
            "other_rows": 1,
            "min_pct": 0,
            "q1_pct": 39.216191457689234,
            "median_pct": 66.6751921384595,
            "mean_pct": 56.46259606922974,
            "q3_pct": 83.92159675,
            "max_pct": 92.5,
        },
        rel=1e-14,
    )


def test_error_lists_missing_columns(spark, tmp_path):
    path = save_files(tmp_path, {"sample.csv": SAMPLE_CSV}) + "/sample.csv"
    with pytest.raises(ValueError, match="final_price, nmck"):
        prices.price_analysis_of_csv(spark, path)


def test_approx_market_profile_is_within_tolerance_of_exact_values(spark, medium_dir):
    procurements = {
        row["procurement_id"]: row
        for row in read_table_rows(medium_dir, "procurements")
    }
    bids_by_market = defaultdict(list)
    for bid in read_table_rows(medium_dir, "bids"):
        procurement = procurements.get(bid["procurement_id"], defaultdict(lambda: None))
        if (
            None
            not in (
                bid["price"],
                procurement["region"],
                procurement["okpd2"],
                procurement["nmck"],
            )
            and procurement["nmck"] > 0
        ):
            bid["reduction"] = float(
                100 * (procurement["nmck"] - bid["price"])
            ) / float(procurement["nmck"])
            for market in (
                (procurement["region"], procurement["okpd2"]),
                (procurement["region"], None),
                (None, None),
            ):
                bids_by_market[market].append(bid)
    profile = collect_by_key(
        prices.approx_market_profile(spark, medium_dir), "region", "okpd2"
    )
    assert profile.keys() == bids_by_market.keys()
    for market, bids in bids_by_market.items():
        row, bid_count = profile[market], len(bids)
        assert row["bid_count"] == bid_count
        for metric, column in (
            ("bidders", "participant_inn"),
            ("procurement_count", "procurement_id"),
        ):
            assert row[metric] == pytest.approx(
                len({bid[column] for bid in bids}), rel=0.03
            )
        for metric, quantile in (
            ("q1_pct", 0.25),
            ("median_pct", 0.5),
            ("q3_pct", 0.75),
        ):
            assert (
                sum(bid["reduction"] < row[metric] for bid in bids)
                <= (quantile + 0.005) * bid_count + 1
            )
            assert (
                sum(bid["reduction"] > row[metric] for bid in bids)
                <= (1.005 - quantile) * bid_count + 1
            )


def test_market_profile_rollups_do_not_double_count_bidders(spark, tmp_path):
    procurement_specs = {
        "p": ("1", 100),
        "q": ("2", 100),
        "free": ("1", 0),
        "no product": (None, 100),
    }
    procurements = [
        {
            "procurement_id": key,
            "region": "north",
            "okpd2": product,
            "nmck": Decimal(nmck),
        }
        for key, (product, nmck) in procurement_specs.items()
    ]
    bids = [
        bid
        for key in [*procurement_specs, "unknown"]
        for bid in make_auction_bids(key, "AB", [0, None], [120] * 2)
    ]
    data_dir = save_tables(
        tmp_path,
        procurements=procurements,
        bids=bids + make_auction_bids("p", "C", [1]),
    )
    assert collect_sorted_tuples(
        prices.approx_market_profile(spark, data_dir).drop("q1_pct", "q3_pct")
    ) == [
        ("north", "1", 2, 2, 1, -20),
        ("north", "2", 2, 2, 1, -20),
        ("north", None, 4, 2, 2, -20),
        (None, None, 4, 2, 2, -20),
    ]
