"""Test the regression models against a direct solver and on held-out data."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tenderscreen.operators.competition import models
from tenderscreen.plans import competition
from tests.building import (
    AUCTION_START,
    make_auction_bids,
    make_df,
    collect_sorted_tuples,
)


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_win_model_is_calibrated_and_outperforms_base_rate(spark, medium_dir):
    predictions = competition.win_model(spark, medium_dir).toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert train.probability.mean() == pytest.approx(train.won.mean(), abs=0.005)
    assert log_loss(test.won, test.probability) < 0.9 * log_loss(
        test.won, train.won.mean()
    )
    assert (predictions.groupby("procurement_id").probability.nunique() == 1).all()
    assert (
        predictions.groupby("procurement_id").won.transform("size")
        == predictions.bidders
    ).all()


def test_win_probability_decreases_with_bidder_count(spark):
    procurements = [{"procurement_id": "undated", "nmck": Decimal(1)}]
    participations = [("undated", "A")]
    for i in range(90):
        attributes = {
            "nmck": Decimal(100),
            "published_at": AUCTION_START.replace(year=2020 + i // 81 * 4),
        }
        procurements.append({"procurement_id": str(i), **attributes})
        participations.append((str(i), "winner", None, None, 1))
        participations += [
            (str(i), str(competitor)) for competitor in range([1, 3, 9][i % 3])
        ]
    outcomes_df = models.label_win_outcomes(
        make_df(spark, "participations", participations)
    )
    procurements_df = make_df(spark, "procurements", procurements)
    result_df = models.fit_outcome_model(
        outcomes_df, "won", procurements_df, date(2023, 1, 1)
    )
    probabilities = dict(
        collect_sorted_tuples(
            result_df.filter("split = 'test'"), "bidders", "probability"
        )
    )
    assert probabilities == pytest.approx({2: 0.5, 4: 0.25, 10: 0.1}, abs=0.02)


def test_exit_model_recovers_synthetic_region_effect(spark):
    region_years = [("north", 2020), ("south", 2020)] * 30 + [
        (r, 2024) for r in ("north", "south", "new", None)
    ]
    procurements = []
    bids = make_auction_bids("no final stage", "AB", [0, 1])
    for i, (region, year) in enumerate(region_years):
        attributes = {
            "region": region,
            "nmck": Decimal(100),
            "published_at": AUCTION_START.replace(year=year),
        }
        procurements.append({"procurement_id": str(i), **attributes})
        finalists = "A" if region == "north" else "ABC"
        for bid in make_auction_bids(str(i), "ABCD", [0, 1, 2, None]):
            bids.append(
                bid
                | {"stage": "final" if bid["participant_inn"] in finalists else None}
            )
    outcomes_df = models.label_exit_outcomes(make_df(spark, "bids", bids))
    result_df = models.fit_outcome_model(
        outcomes_df,
        "exited",
        make_df(spark, "procurements", procurements),
        date(2023, 1, 1),
    )
    probabilities = dict(
        collect_sorted_tuples(
            result_df.filter("split = 'test'"), "procurement_id", "probability"
        )
    )
    assert probabilities == pytest.approx(
        {"60": 0.75, "61": 0.25, "62": 0.5, "63": 0.5}, abs=0.02
    )


def test_empty_training_set_yields_default_probability(spark, small_dir):
    result_df = competition.win_model(spark, small_dir, test_from=date(1990, 1, 1))
    assert set(collect_sorted_tuples(result_df, "split", "probability")) == {
        ("test", 0.5)
    }


def test_panel_residuals_match_least_squares(any_spark, small_dir):
    panel = competition.panel_residuals(any_spark, small_dir).toArrow().to_pandas()
    group_ids = [panel.procurement_id.to_numpy(), panel.participant_inn.to_numpy()]
    design = np.hstack(
        [values[:, None] == np.unique(values) for values in group_ids]
    ).astype(float)
    effects = np.linalg.lstsq(design, panel.reduction_pct)[0]
    assert panel.residual.to_numpy() == pytest.approx(
        panel.reduction_pct - design @ effects, abs=0.05
    )
    total = panel.procurement_effect + panel.bidder_effect + panel.residual
    assert total.to_numpy() == pytest.approx(panel.reduction_pct, abs=1e-9)
    assert all(
        panel.residual.groupby(values).mean().abs().max() <= 0.005
        for values in group_ids
    )


def test_panel_residuals_support_rank_as_outcome(spark):
    ranks = {"p": {"A": 1, "B": 2}, "q": {"A": 2, "B": 1, "C": None}}
    participations = [
        {
            "procurement_id": key,
            "participant_inn": inn,
            "rank": rank,
            "final_price": Decimal(1),
        }
        for key, bidder_ranks in ranks.items()
        for inn, rank in bidder_ranks.items()
    ]
    procurements = [{"procurement_id": key, "nmck": Decimal(2)} for key in ranks]
    residuals_df = models.compute_panel_residuals(
        make_df(spark, "participations", participations),
        make_df(spark, "procurements", procurements),
        "rank",
    )
    assert set(collect_sorted_tuples(residuals_df, "rank", "residual")) == {
        (1, -0.5),
        (2, 0.5),
    }


def test_fit_raises_on_non_convergence(spark):
    df = make_df(
        spark,
        "g int, m int, y double",
        [(i // 2, (i + 1) // 2, i % 3 * 9.0) for i in range(20)],
    )
    with pytest.raises(models.ConvergenceError):
        models.fit_two_way_effects(df, "y", "g", "m", max_steps=2)
