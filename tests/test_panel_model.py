"""Test the panel model against a dense regression with one dummy variable per fixed-effect level."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tenderscreen.operators.common import regression
from tenderscreen.plans import competition
from tests.building import collect_by_key, collect_dicts, read_table_rows, make_df
from tests.traffic import each_step

PANEL_SCHEMA = "tender int, firm int, buyer int, week int, x double, size double, kind string, y double"


def fit_dense_model(rows, outcome, effects, covariates, cluster):
    """Return (coefficient, standard error) per term, both None if absorbed, and the residuals."""

    def get_column(name):
        return np.array([row[name] for row in rows])

    def get_dummies(name):
        return {
            f"{name}={value}": get_column(name) == value
            for value in sorted(set(get_column(name)))
        }

    effect_matrix = np.column_stack(
        [np.ones(len(rows)), *(d for e in effects for d in get_dummies(e).values())]
    )
    basis, singular_values, _ = np.linalg.svd(effect_matrix, full_matrices=False)
    design = basis[:, singular_values > 1e-8]
    term_indices = {}
    for name in covariates:
        terms = (
            get_dummies(name)
            if isinstance(rows[0][name], str)
            else {name: get_column(name)}
        )
        for term, values in terms.items():
            augmented = np.column_stack([design, values])
            is_independent = abs(np.linalg.qr(augmented, "r")[-1, -1]) > 1e-6
            term_indices[term], design = (
                (design.shape[1], augmented) if is_independent else (None, design)
            )
    pseudoinverse = np.linalg.pinv(design)
    coefficients = pseudoinverse @ get_column(outcome)
    residuals = get_column(outcome) - design @ coefficients
    std_errors = np.linalg.norm(
        (pseudoinverse * residuals) @ np.array([*get_dummies(cluster).values()]).T,
        axis=1,
    )
    estimates = {
        t: (None, None) if i is None else (coefficients[i], std_errors[i])
        for t, i in term_indices.items()
    }
    return estimates, residuals


def assert_same_terms(terms_df, expected, observation_count):
    actual = collect_dicts(terms_df)
    assert [row["term"] for row in actual] == list(expected)
    for row, estimate in zip(actual, expected.values()):
        approx_estimate = (
            estimate if row["absorbed"] else pytest.approx(estimate, rel=1e-7)
        )
        assert (row["coefficient"], row["std_error"]) == approx_estimate
        assert (row["absorbed"], row["observations"]) == (
            estimate[0] is None,
            observation_count,
        )


def test_panel_model_matches_dense_regression_and_writes_residuals(
    spark, medium_dir, tmp_path
):
    procurements = {
        row["procurement_id"]: row
        for row in read_table_rows(medium_dir, "procurements")
    }
    participations = read_table_rows(medium_dir, "participations")
    bidder_counts = Counter(record["procurement_id"] for record in participations)
    rows = []
    required_columns = "customer_inn region okpd2 procurement_method platform published_at nmck final_price"
    for row in (
        procurements.get(record["procurement_id"], {}) | record
        for record in participations
    ):
        if (
            None not in map(row.get, required_columns.split())
            and 0 < row["final_price"] <= row["nmck"]
        ):
            row |= {
                "bidders": bidder_counts[row["procurement_id"]],
                "log_nmck": math.log(row["nmck"]),
            }
            row |= {
                "year": row["published_at"].year,
                "method": row["procurement_method"],
            }
            rows.append(
                row | {"y": float(100 - 100 * row["final_price"] / row["nmck"])}
            )
    effects = ["participant_inn", "customer_inn", "region", "okpd2"]
    covariates = ["bidders", "log_nmck", "year", "method", "platform", "region"]
    expected, residuals = fit_dense_model(
        rows, "y", effects, covariates, "procurement_id"
    )

    assert_same_terms(
        competition.panel_model(spark, medium_dir, str(tmp_path)), expected, len(rows)
    )
    observations = spark.read.parquet(str(tmp_path / "observations"))
    observations = collect_by_key(observations, "procurement_id", "participant_inn")
    actual = [
        observations[row["procurement_id"], row["participant_inn"]] for row in rows
    ]
    assert [row["residual"] for row in actual] == pytest.approx(residuals, abs=1e-6)
    assert [row["fitted"] + row["residual"] for row in actual] == pytest.approx(
        [r["y"] for r in rows]
    )


@pytest.mark.parametrize(
    "effects", [[], ["tender"], ["firm", "buyer", "week", "tender"]]
)
def test_nested_and_disconnected_effects_absorb_collinear_covariates(
    spark, monkeypatch, effects
):
    monkeypatch.setattr(regression, "FEW_LEVELS", 3)
    rng, rows = random.Random(3), []
    for tender in range(24):
        component = tender % 2
        for firm in [
            *rng.sample(range(component, 12, 2), 4),
            *([99] if tender == 5 else []),
        ]:
            x = rng.gauss(1e4, 1)
            kind = rng.choice(["a", "B", " a"])
            effect_levels = {
                "tender": tender,
                "firm": firm,
                "buyer": tender % 6,
                "week": tender // 5,
            }
            y = 2 * x + firm + rng.gauss(tender, 1)
            rows.append(
                effect_levels
                | {"x": x, "size": firm**2 + tender % 6 / 7, "kind": kind, "y": y}
            )
    model_spec = "y", effects, ["x", "size", "kind"], "tender"
    expected, _ = fit_dense_model(rows, *model_spec)
    assert (expected["size"] == (None, None)) == ("firm" in effects)
    fit = regression.fit_fixed_effects(
        make_df(spark, PANEL_SCHEMA, [*rows, {"tender": 1, "y": 0.0}]), *model_spec
    )
    assert_same_terms(fit.terms, expected, len(rows))


def test_rejects_unknown_columns_and_high_cardinality_covariates(spark, medium_dir):
    with pytest.raises(ValueError, match="no column colour"):
        competition.panel_model(spark, medium_dir, effects=["colour"])
    with pytest.raises(ValueError, match="an effect"):
        competition.panel_model(
            spark, medium_dir, outcome="rank", covariates=["procurement_id"]
        )


def test_iterations_store_no_state_for_highest_cardinality_effect(spark):
    rng, rows = random.Random(4), []
    for i in range(900):
        firm = rng.randrange(150)
        buyer = i % 40
        x = rng.random()
        y = 3 * x + firm / 9 - buyer + rng.gauss(0, 1)
        group_keys = {"tender": i // 3, "firm": firm, "buyer": buyer}
        rows.append(group_keys | {"x": x, "kind": rng.choice("abcdefghijkl"), "y": y})

    def count_state_rows(df, path):
        return spark.read.parquet(path).count() if "state" in df.columns else 0

    model_spec = "y", ["buyer", "firm"], ["x", "kind"], "tender"
    with each_step(count_state_rows) as state_counts:
        fit = regression.fit_fixed_effects(
            make_df(spark, PANEL_SCHEMA, rows), *model_spec
        )
    assert max(state_counts) == 40
    assert_same_terms(fit.terms, fit_dense_model(rows, *model_spec)[0], len(rows))
