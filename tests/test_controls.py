"""Check matched controls, price trajectory controls and the exact rotation test by brute force."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tenderscreen.functions.prices import rounded_reduction_pct
from tenderscreen.operators.common.multinomial import squared_count_tails
from tenderscreen.plans import bidding, competition
from tests.building import (
    AUCTION_START,
    field,
    collect_by_key,
    save_tables,
    read_table_rows,
    make_df,
    collect_sorted_tuples,
    read_json_report,
)


def test_matched_controls_detect_injected_price_effect_without_false_positives(
    spark, tmp_path
):
    rng = random.Random(7)
    procurements = []
    participations = []
    for i in range(700):
        firms = [f"f{n}" for n in rng.sample(range(40), 3)] if i else ["alone"]
        nmck = Decimal(rng.randrange(1, 90) * 10_000)
        reduction = Decimal(rng.randrange(100 if "f0" in firms else 3000)) / 10_000
        participations += field(f"P{i}", firms, final_price=nmck * (1 - reduction))
        published_at = AUCTION_START + timedelta(hours=rng.randrange(20_000))
        attributes = {
            "nmck": nmck,
            "published_at": published_at,
            "region": "r",
            "okpd2": str(i > 0),
        }
        procurements.append({"procurement_id": f"P{i}", **attributes})
    data_dir = save_tables(
        tmp_path, procurements=procurements, participations=participations
    )
    output_dir = tmp_path / "out"
    actual = collect_by_key(
        competition.matched_control_test(spark, data_dir, str(output_dir)),
        "participant_inn",
    )
    assert list(actual.pop("alone").values())[1:] == [
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert [inn for inn, row in actual.items() if row["q_value"] <= 0.05] == ["f0"]
    assert actual["f0"]["case_median"] < 1 < 10 < actual["f0"]["control_median"]
    assert {row["warning"] for row in read_json_report(output_dir / "tests.json")} == {
        competition.MATCHING_WARNING
    }
    assert (
        spark.read.parquet(str(output_dir / "control_group")).count() == 699 * 3 * 3 + 1
    )


def test_reduction_pct_rounds_half_away_from_zero(spark):
    cases = {("200", "197.99"): 1.01, ("200", "202.01"): -1.01, ("3", "2"): 33.33}
    cases |= {
        ("9999999999999999.99", "9999500000000000"): 0.0,
        ("100000", "100000.01"): 0.0,
    }
    prices_df = make_df(
        spark,
        "a decimal(18,2), b decimal(18,2)",
        [tuple(map(Decimal, c)) for c in cases],
    )
    actual = [
        str(row[0])
        for row in prices_df.select(rounded_reduction_pct("a", "b")).collect()
    ]
    assert actual == list(map(str, cases.values()))


def test_trajectory_controls_match_brute_force_comparison(spark, small_dir, tmp_path):
    procurements = {
        row["procurement_id"]: row for row in read_table_rows(small_dir, "procurements")
    }
    for i, row in enumerate(procurements.values()):
        row["published_at"] = (
            AUCTION_START.replace(year=2020 + i % 2) if i % 9 else None
        )
    data_dir = save_tables(
        tmp_path,
        procurements=[*procurements.values()],
        bids=read_table_rows(small_dir, "bids"),
    )
    key_columns = "procurement_id", "inn_a", "inn_b"
    actual = collect_by_key(
        competition.trajectory_controls(spark, data_dir, str(tmp_path / "out")),
        *key_columns,
    )
    strata = defaultdict(list)
    for key in actual:
        stratum = tuple(
            map(
                procurements[key[0]].get,
                ["platform", "procurement_method", "published_at"],
            )
        )
        strata[key if None in stratum else stratum].append(key)
    for keys in strata.values():
        for key in keys:
            row, controls = actual[key], [
                actual[other_key] for other_key in keys if not {*key} & {*other_key}
            ]
            shares = [
                (
                    1
                    + sum(
                        control[metric] <= row[metric] + 1e-12 for control in controls
                    )
                )
                / (1 + len(controls))
                for metric in ("warp_distance", "grid_distance")
            ]
            assert (row["controls"], row["unusual"]) == (
                len(controls),
                max(shares) <= 0.05,
            )
            assert [row["warp_share"], row["grid_share"]] == (
                shares if controls else [None, None]
            )
    assert any(row["unusual"] for row in actual.values())
    grid_distances = collect_sorted_tuples(
        bidding.trajectory_distance(spark, data_dir), *key_columns, "distance"
    )
    assert grid_distances == sorted(
        ((*key, row["grid_distance"]) for key, row in actual.items()), key=str
    )
    assert (tmp_path / "out" / "price_paths").is_dir()


def count_outcomes_by_sum_of_squares(cells, draws):
    """Return (sum of squared counts, frequency) pairs covering all ``cells**draws`` outcomes."""
    state_counts = Counter({(draws, 0): 1})
    for _ in range(cells - 1):
        previous_counts, state_counts = state_counts, Counter()
        for (remaining, sum_sq), frequency in previous_counts.items():
            for count in range(remaining + 1):
                state_counts[
                    remaining - count, sum_sq + count**2
                ] += frequency * math.comb(remaining, count)
    return [
        (sum_sq + remaining**2, frequency)
        for (remaining, sum_sq), frequency in state_counts.items()
    ]


def test_multinomial_tails_match_enumeration(spark):
    expected = {}
    for cells, draws in [
        (2, 2),
        (3, 3),
        (2, 1001),
        (3, 200),
        (4, 9),
        (7, 16),
        (300, 4),
    ]:
        outcome_counts = count_outcomes_by_sum_of_squares(cells, draws)
        sums = sorted({sum_sq for sum_sq, _ in outcome_counts})
        for observed in {*sums[:3], *sums[:: len(sums) // 6 + 1], sums[-1]}:
            upper_tail_count = sum(
                frequency for sum_sq, frequency in outcome_counts if sum_sq >= observed
            )
            lower_tail_count = sum(
                frequency for sum_sq, frequency in outcome_counts if sum_sq <= observed
            )
            expected[cells, draws, observed] = (
                upper_tail_count / cells**draws,
                lower_tail_count / cells**draws,
            )
    tails_df = squared_count_tails(
        make_df(spark, "cells int, draws int, squares int", list(expected))
    )
    actual = {row[:3]: row[3:] for row in collect_sorted_tuples(tails_df)}
    assert actual == {
        case: pytest.approx(p, rel=1e-10, abs=1e-22) for case, p in expected.items()
    }
