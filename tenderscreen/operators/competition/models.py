"""Regression models that control for ordinary factors to isolate unexplained variation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    posexplode,
    when,
)

from tenderscreen.functions.columns import is_true, coalesce_zero
from tenderscreen.functions.prices import reduction_pct
from tenderscreen.functions.times import utc_date, utc_year
from tenderscreen.operators.common.regression import (
    ConvergenceError,
    FitResult,
    fit_fixed_effects,
)
from tenderscreen.operators.common.skew import HotGroups, lookup_join
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY
from tenderscreen.session import materialize, materialize_with_totals

CATEGORIES = ("okpd2", "region")
NUM_HASHED_FEATURES = 2**13
REG_PARAM = 0.005
DAYS_PER_YEAR = 365.25

PANEL_EFFECTS = ("participant_inn", "customer_inn", "region", "okpd2")
PANEL_COVARIATES = ("bidders", "log_nmck", "year", "method", "platform", "region")


def fit_outcome_model(
    outcomes: DataFrame, label_col: str, procurements: DataFrame, test_from: date
) -> DataFrame:
    """Estimate the ``probability`` of each bidder's outcome using logistic regression.

    The features are all known before the outcome: start price, product, region, bidder count and
    publication time. The model is trained on procurements published before ``test_from``; the rest
    form a holdout set for evaluation.
    """
    published_on = utc_date("published_at")
    numeric_features = {
        "log_nmck": log("nmck"),
        "log_bidders": log("bidders"),
        "even_chance": 1 / col("bidders"),
        "years": datediff(published_on, lit(test_from)) / DAYS_PER_YEAR,
    }
    features_df = materialize(
        outcomes.groupBy(*PROCUREMENT_KEY)
        .agg(count("*").alias("bidders"), count_if(label_col).alias("positives"))
        .join(
            procurements.filter(published_on.isNotNull() & (col("nmck") > 0)),
            PROCUREMENT_KEY,
        )
        .withColumns(
            {
                "split": when(published_on < test_from, "train").otherwise("test"),
                **numeric_features,
            }
        )
        .select(
            *PROCUREMENT_KEY,
            "split",
            "bidders",
            "positives",
            *CATEGORIES,
            *numeric_features,
        )
    )
    scored_df = _fit_and_score(features_df, list(numeric_features))
    return lookup_join(outcomes, scored_df, PROCUREMENT_KEY, "inner").select(
        *PROCUREMENT_KEY,
        "participant_inn",
        "split",
        "bidders",
        label_col,
        "probability",
    )


def _fit_and_score(features_df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Fit the model on the training split and score all procurements.

    Bidders in a procurement share the same features, so each procurement is represented by two
    weighted rows. Categorical features are hashed, so unseen and missing values have no effect.
    """
    train_df = features_df.filter(col("split") == "train")
    train_stats = train_df.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in ("bidders", "positives")],
        *[(F.min(name) < F.max(name)).alias(name) for name in numeric_cols],
    ).first()
    if not 0 < train_stats["positives"] < train_stats["bidders"]:
        # Fall back to Laplace's rule of succession if training has fewer than two classes.
        return features_df.withColumn(
            "probability",
            lit((train_stats["positives"] + 1) / (train_stats["bidders"] + 2)),
        )

    # Drop constant numeric features, since standardisation would amplify their rounding noise.
    input_cols = [*CATEGORIES, *(name for name in numeric_cols if train_stats[name])]
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    weights = posexplode(array(col("bidders") - col("positives"), "positives"))
    weighted_df = hasher.transform(train_df).select(
        "features", weights.alias("label", "weight")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-5)
    model = estimator.fit(weighted_df.filter(col("weight") > 0))
    scored_df = model.transform(hasher.transform(features_df))
    return scored_df.withColumn("probability", vector_to_array("probability")[1])


def label_win_outcomes(participations: DataFrame) -> DataFrame:
    """Label each entry with whether it ``won``."""
    won = is_true(col("rank") == 1).alias("won")
    return participations.select(*PROCUREMENT_KEY, "participant_inn", won)


def label_exit_outcomes(bids: DataFrame) -> DataFrame:
    """Label whether each bidder ``exited`` before the final stage, for auctions that had one."""
    is_final_stage = col("stage") == "final"
    bidders = bids.groupBy(*PROCUREMENT_KEY, "participant_inn")
    bidders = bidders.agg((count_if(is_final_stage) == 0).alias("exited"))
    final_stage_ids_df = bids.filter(is_final_stage).select(*PROCUREMENT_KEY).distinct()
    return materialize(
        lookup_join(bidders, final_stage_ids_df, PROCUREMENT_KEY, "left_semi")
    )


def _has_plausible_price() -> Column:
    return (col("final_price") > 0) & (col("final_price") <= col("nmck"))


def fit_panel_model(
    participations: DataFrame,
    procurements: DataFrame,
    outcome: str = "reduction_pct",
    effects: Sequence[str] = PANEL_EFFECTS,
    covariates: Sequence[str] = PANEL_COVARIATES,
) -> FitResult:
    """Regress each entry's ``reduction_pct`` or ``rank`` on covariates with fixed effects.

    Only entries with a positive final price no greater than the start price are included. Effects
    and covariates may be the procurement and participant IDs, or the procurement's
    ``customer_inn``, ``region``, ``okpd2``, ``law``, ``method``, ``platform``, ``nmck``,
    ``log_nmck``, UTC ``year`` and number of ``bidders``. Standard errors are clustered by
    procurement because its bidders face the same conditions. See :func:`fit_fixed_effects` for
    the return value.
    """
    return fit_panel(
        build_entry_panel(participations, procurements), outcome, effects, covariates
    )


def build_entry_panel(participations: DataFrame, procurements: DataFrame) -> DataFrame:
    """Return plausibly priced entries with their ``reduction_pct`` and procurement attributes."""
    bidder_counts_df = participations.groupBy(*PROCUREMENT_KEY).agg(
        count("*").alias("bidders")
    )
    attributes_df = procurements.join(bidder_counts_df, PROCUREMENT_KEY).select(
        *PROCUREMENT_KEY,
        *["customer_inn", "region", "okpd2", "law", "platform", "nmck", "bidders"],
        col("procurement_method").alias("method"),
        log("nmck").alias("log_nmck"),
        utc_year("published_at").alias("year"),
    )
    entries_df = participations.select(
        *PROCUREMENT_KEY, "participant_inn", "rank", "final_price"
    )
    panel_df = lookup_join(entries_df, attributes_df, PROCUREMENT_KEY, "inner").filter(
        _has_plausible_price()
    )
    return panel_df.withColumn("reduction_pct", reduction_pct("nmck", "final_price"))


def fit_panel(
    panel_df: DataFrame,
    outcome: str,
    effects: Sequence[str],
    covariates: Sequence[str],
    carried: Sequence[str] = ("participant_inn",),
) -> FitResult:
    """Fit a fixed-effects model to rows from :func:`build_entry_panel`.

    The ``carried`` columns are passed through to the result's observations.
    """
    required_cols = dict.fromkeys(
        [*PROCUREMENT_KEY, *carried, outcome, *effects, *covariates]
    )
    if missing_cols := [name for name in required_cols if name not in panel_df.columns]:
        raise ValueError(f"The panel has no column {', '.join(missing_cols)}")
    return fit_fixed_effects(
        panel_df.select(*required_cols), outcome, effects, covariates, "procurement_id"
    )


def compute_panel_residuals(
    participations: DataFrame, procurements: DataFrame, value_col: str = "reduction_pct"
) -> DataFrame:
    """Compute reduction or ``rank`` residuals under procurement and bidder fixed effects.

    The procurement effect absorbs customer, region, product, year and start price.
    To use other effects or estimate covariates, see :func:`fit_panel_model`.
    """
    observations_df = (
        participations.join(
            procurements.select(*PROCUREMENT_KEY, "nmck"), PROCUREMENT_KEY
        )
        .filter(_has_plausible_price())
        .withColumn("reduction_pct", reduction_pct("nmck", "final_price"))
        .select(*PROCUREMENT_KEY, "participant_inn", value_col)
        .dropna()
    )
    fitted_df = fit_two_way_effects(
        observations_df, value_col, "procurement_id", "participant_inn"
    )
    return fitted_df.withColumnsRenamed(
        {"group_effect": "procurement_effect", "member_effect": "bidder_effect"}
    )


def fit_two_way_effects(
    df: DataFrame,
    value_col: str,
    group_col: str,
    member_col: str,
    tolerance: float = 0.005,
    max_steps: int = 500,
) -> DataFrame:
    """Fit ``value_col = group_effect + member_effect + residual`` by least squares.

    Demeaning by group removes the group effects, leaving a sparse linear system for the member
    effects. It is solved with the preconditioned conjugate gradient method of Chronopoulos and
    Gear (1989), which needs one pass over the data per iteration. All vectors are stored in
    DataFrames. The fit converges when no member's mean residual exceeds ``tolerance`` in absolute
    value; each group's mean residual is zero by construction.
    """
    input_df = materialize(df)
    hot_groups = HotGroups.find(input_df, [group_col])
    # Single-row groups are fitted exactly by the group effect and do not inform member effects.
    stats_df = hot_groups.with_totals(input_df, size=count("*"), mean=avg(value_col))
    non_singleton_df = materialize(stats_df.filter(col("size") > 1))
    state_df = non_singleton_df.groupBy(member_col).agg(
        count("*").alias("rows"),
        F.sum(1 - 1 / col("size")).alias("diagonal"),
        F.sum(col(value_col) - col("mean")).alias("residual"),
        *[lit(0.0).alias(name) for name in ("member_effect", "direction", "response")],
    )
    residual = col("residual")
    precond_residual = col("residual") / col("diagonal")
    prev_gamma = prev_step_size = math.inf
    for _ in range(max_steps):
        precond_df = lookup_join(
            non_singleton_df,
            state_df.select(member_col, precond_residual.alias("guess")),
            member_col,
            "inner",
        )
        matvec_df = (
            hot_groups.with_totals(precond_df, absorbed=avg("guess"))
            .groupBy(member_col)
            .agg(F.sum(col("guess") - col("absorbed")).alias("product"))
        )
        state_df, (max_mean_residual, gamma, curvature) = materialize_with_totals(
            state_df.drop("product").join(matvec_df, member_col),
            worst=coalesce_zero(F.max(F.abs(residual) / col("rows"))),
            progress=F.sum(residual * precond_residual),
            curvature=F.sum(col("product") * precond_residual),
        )
        if max_mean_residual <= tolerance:
            return _with_effects(
                input_df,
                state_df.select(member_col, "member_effect"),
                value_col,
                hot_groups,
            )
        beta = gamma / prev_gamma
        step_size = gamma / (curvature - beta * gamma / prev_step_size)
        direction = precond_residual + beta * col("direction")
        direction_matvec = col("product") + beta * col("response")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "response": direction_matvec,
                "member_effect": col("member_effect") + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
        prev_gamma, prev_step_size = gamma, step_size
    raise ConvergenceError(f"The fit is not within {tolerance} after {max_steps} steps")


def _with_effects(
    df: DataFrame, effects_df: DataFrame, value_col: str, hot_groups: HotGroups
) -> DataFrame:
    fitted_df = lookup_join(df, effects_df, effects_df.columns[0]).fillna(
        0, ["member_effect"]
    )
    partial_residual = col(value_col) - col("member_effect")
    return hot_groups.with_totals(fitted_df, group_effect=avg(partial_residual)).select(
        *df.columns,
        "group_effect",
        "member_effect",
        (partial_residual - col("group_effect")).alias("residual"),
    )
