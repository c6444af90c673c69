"""Check bidder core order and price screens against reference implementations on synthetic data."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from tenderscreen.operators.bidding.concordance import script_concordance
from tenderscreen.operators.competition.overcharges import (
    AWARD_COVARIATES,
    compute_core_price_effects,
    estimate_award_reductions,
)
from tenderscreen.session import materialize
from tests.building import (
    AUCTION_START,
    make_auction_bids,
    field,
    collect_by_key,
    make_df,
    collect_sorted_tuples,
)
from tests.test_panel_model import fit_dense_model


def reference_closed_itemsets(bidders_by_auction):
    """Map each closed itemset of firms that share at least three auctions to those auction IDs."""
    auctions_by_itemset = {}
    for auction_id, firms in bidders_by_auction.items():
        for size in range(2, len(firms) + 1):
            for members in combinations(sorted(firms), size):
                auctions_by_itemset.setdefault(members, []).append(auction_id)
    return {
        members: auction_ids
        for members, auction_ids in auctions_by_itemset.items()
        if auction_ids[2:]
        and set(members)
        == set.intersection(*(set(bidders_by_auction[a]) for a in auction_ids))
    }


def reference_sign_test(successes, trials):
    extreme_outcomes = [
        k
        for k in range(trials + 1)
        if abs(2 * k - trials) >= abs(2 * successes - trials)
    ]
    return sum(math.comb(trials, k) for k in extreme_outcomes) / 2**trials


def reference_chi_square_tail(statistic, dof):
    x = (math.sqrt(statistic) + np.linspace(0, 12, 40_001)) ** 2
    density = x ** (dof / 2 - 1) * np.exp(-x / 2) / 2 ** (dof / 2) / math.gamma(dof / 2)
    return np.trapezoid(density, x)


def test_concordance_flags_scripted_order_with_swaps_but_not_random_order(spark):
    rng, bidders_by_auction = random.Random(2), {}
    for i in range(12):
        order, swap_idx = list("DBCA"), i % 3
        order[swap_idx : swap_idx + 2] = order[swap_idx + 1], order[swap_idx]
        order.insert(rng.randrange(5), f"outsider{i}")
        bidders_by_auction[f"ring{i}"] = order
    bidders_by_auction |= {
        f"open{n}": rng.sample("uvwxyz", rng.randint(1, 4)) for n in range(60)
    }
    bids = [
        bid
        for auction_id, bidders in bidders_by_auction.items()
        for bid in make_auction_bids(auction_id, bidders, range(len(bidders)))
    ]
    bids += make_auction_bids("untimed", "ABCD", [None] * 4)
    actual = collect_by_key(
        script_concordance(make_df(spark, "bids", bids)), "members", "script_kind"
    )

    cores = reference_closed_itemsets(bidders_by_auction)
    assert len(actual) == 2 * len(cores)
    for members, auction_ids in cores.items():
        orders = [
            [firm for firm in bidders_by_auction[auction_id] if firm in members]
            for auction_id in auction_ids
        ]
        rank_sums = {
            firm: sum(order.index(firm) for order in orders) for firm in members
        }
        num_firms = len(members)
        num_auctions = len(auction_ids)
        concordance = np.var([*rank_sums.values()]) / np.var(
            num_auctions * np.arange(num_firms)
        )
        if num_firms == 2:
            p_value = reference_sign_test(rank_sums[members[0]], num_auctions)
        else:
            p_value = reference_chi_square_tail(
                num_auctions * (num_firms - 1) * concordance, num_firms - 1
            )
        row = actual["__".join(members), "entry"]
        assert row["usual_order"] == ">".join(sorted(members, key=rank_sums.get))
        assert (row["meetings"], row["concordance"]) == pytest.approx(
            (num_auctions, concordance)
        )
        assert row["p_value"] == pytest.approx(p_value, rel=1e-4)
        assert row["significant"] == (members == tuple("ABCD"))


def test_entry_and_exit_orders_are_tested_separately(splitting_spark):
    sequences = ["ABAB", "ABBA", "ABAB", "ABBA"]
    bids = [
        bid
        for n, bidders in enumerate(sequences)
        for bid in make_auction_bids(str(n), bidders, range(4))
    ]
    result_df = script_concordance(make_df(splitting_spark, "bids", bids))
    assert collect_sorted_tuples(
        result_df, "script_kind", "usual_order", "concordance", "p_value"
    ) == [
        ("entry", "A>B", 1, pytest.approx(1 / 8)),
        ("exit", "A>B", 0, 1),
    ]


def test_price_effects_distinguish_cartel_overcharge_from_high_price_market(spark):
    rng = random.Random(6)
    bidders_by_auction = {}
    model_rows = []
    participations = []
    procurements = []
    for i in range(160):
        auction_id, region = f"P{i}", "dear" if i % 4 == 0 else "cheap"
        core = {0: "XY", 1: "ABC"}.get(i % 16, "")
        bidders_by_auction[auction_id] = [
            *core,
            *(f"{auction_id}-{n}" for n in range(rng.randint(1, 4))),
        ]
        nmck = rng.randint(10**5, 10**6)
        published_at = AUCTION_START + timedelta(7 * i)
        reduction_pct = (
            rng.uniform(12, 18) + 20 * (region == "cheap") - 10 * (core == "ABC")
        )
        price = round(nmck * (1 - reduction_pct / 100))
        method = rng.choice("mn")
        common_fields = {
            "procurement_id": auction_id,
            "region": region,
            "okpd2": "1",
            "platform": "p",
        }
        participations += field(
            auction_id, bidders_by_auction[auction_id], final_price=Decimal(price)
        )
        notice_fields = {
            "nmck": Decimal(nmck),
            "published_at": published_at,
            "procurement_method": method,
        }
        procurements.append(common_fields | notice_fields)
        covariates = {
            "bidders": len(bidders_by_auction[auction_id]),
            "log_nmck": math.log(nmck),
            "year": published_at.year,
        }
        model_rows.append(
            common_fields
            | covariates
            | {"method": method, "y": 100 - 100 * price / nmck}
        )
    for i in range(3):
        participations += field(f"unpriced{i}", "UV")
    participations_df = make_df(spark, "participations", participations)
    awards_df = materialize(
        estimate_award_reductions(
            participations_df, make_df(spark, "procurements", procurements)
        )
    )
    actual = collect_by_key(
        compute_core_price_effects(participations_df, awards_df), "members"
    )

    unpriced_core = actual.pop("U__V")
    assert (
        unpriced_core["priced"],
        unpriced_core["excess_rub"],
        unpriced_core["p_value"],
    ) == (0, None, None)
    assert {auction_id: row["significant"] for auction_id, row in actual.items()} == {
        "A__B__C": True,
        "X__Y": False,
    }
    assert actual["X__Y"]["reduction_pct"] < actual["A__B__C"]["reduction_pct"]
    _, residuals = fit_dense_model(
        model_rows, "y", ["region", "okpd2"], AWARD_COVARIATES, "procurement_id"
    )
    start_prices = np.array([float(row["nmck"]) for row in procurements])
    for members, auction_ids in reference_closed_itemsets(bidders_by_auction).items():
        row, core_mask = actual["__".join(members)], np.isin(
            list(bidders_by_auction), auction_ids
        )
        core_residuals = residuals[core_mask]
        other_residuals = residuals[~core_mask]
        num_pairs = len(core_residuals) * len(other_residuals)
        u_statistic = (core_residuals[:, None] > other_residuals).sum()
        mann_whitney = NormalDist(
            num_pairs / 2, math.sqrt(num_pairs * (len(model_rows) + 1) / 12)
        )
        assert row["p_value"] == pytest.approx(mann_whitney.cdf(u_statistic))
        assert row["shortfall_pct"] == pytest.approx(-core_residuals.mean())
        assert row["excess_rub"] == pytest.approx(
            -core_residuals @ start_prices[core_mask] / 100
        )


def test_tied_residuals_share_a_rank_and_p_value_is_null_without_control_awards(spark):
    participations = [
        row for n in range(5) for row in field(str(n), "ABC" if n < 3 else "AB")
    ]
    schema = "procurement_id string, residual double, nmck int, reduction_pct int, expected_pct int"
    awards_df = make_df(spark, schema, [*zip("01234", [-1, -1 + 1e-12, 0, 1e-12, 2])])
    actual = collect_by_key(
        compute_core_price_effects(
            make_df(spark, "participations", participations), awards_df
        ),
        "members",
    )
    mean_ranks = [
        np.mean(sample) for sample in combinations([1.5, 1.5, 3.5, 3.5, 5], 3)
    ]
    expected = NormalDist(np.mean(mean_ranks), np.std(mean_ranks)).cdf(mean_ranks[0])
    assert actual["A__B__C"]["p_value"] == pytest.approx(expected)
    assert actual["A__B"]["p_value"] is None
