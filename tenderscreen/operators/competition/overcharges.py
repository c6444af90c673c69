"""Estimate price reduction shortfalls and overcharges for cores (recurring groups of bidders).

Repeated co-bidding is not harmful in itself. Harm is a price effect not explained by market, bidder
count, start price, year, method or platform, so those are first fitted on all procurements.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    lit,
    size,
    sqrt,
    var_pop,
    when,
)

from tenderscreen.functions.columns import ID_SEPARATOR
from tenderscreen.functions.statistics import erfc
from tenderscreen.operators.common.dedup import dedup_first
from tenderscreen.operators.common.ordering import with_window_measures, running_sum
from tenderscreen.operators.common.patterns import closed_sets
from tenderscreen.operators.common.significance import adjust_fdr
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.competition.entries import (
    MARKET_KEY,
    PROCUREMENT_KEY,
    entries,
)
from tenderscreen.operators.competition.models import build_entry_panel, fit_panel
from tenderscreen.operators.competition.repeats import RECURRING_MEETINGS
from tenderscreen.session import materialize, materialize_with_totals

AWARD_COVARIATES = ("bidders", "log_nmck", "year", "method", "platform")
# Round residuals to this many decimals so that floating-point noise does not break ties.
TIE_DECIMALS = 6


def estimate_award_reductions(
    participations: DataFrame,
    procurements: DataFrame,
    effects: Sequence[str] = MARKET_KEY,
    covariates: Sequence[str] = AWARD_COVARIATES,
) -> DataFrame:
    """Estimate the expected winning price reduction for each procurement.

    Returns ``nmck``, the winning ``reduction_pct``, ``expected_pct`` and ``residual``. If there are
    multiple winners, the lowest price is used. Procurements with no plausible winning price or a
    missing effect or covariate are excluded. Customer and winner are not fixed effects by default,
    since they would absorb the shortfall of a cartel that wins all of a customer's business.
    """
    winners_df = build_entry_panel(participations, procurements).filter(
        col("rank") == 1
    )
    awards_df = dedup_first(
        winners_df, PROCUREMENT_KEY, ["final_price", "participant_inn"]
    )
    fit = fit_panel(awards_df, "reduction_pct", effects, covariates, carried=["nmck"])
    return fit.observations.select(
        *PROCUREMENT_KEY,
        "nmck",
        "reduction_pct",
        col("fitted").alias("expected_pct"),
        "residual",
    )


def compute_core_price_effects(
    participations: DataFrame,
    awards_df: DataFrame,
    min_meetings: int = RECURRING_MEETINGS,
) -> DataFrame:
    """Compare the awards in each core's shared procurements (``meetings``) with all other awards.

    ``awards_df`` is the output of :func:`estimate_award_reductions`. Over the ``priced`` meetings,
    ``shortfall_pct`` is the mean of expected minus actual reduction in percentage points, and
    ``excess_rub`` is the total overcharge. The core's own awards are included in the fit, so both
    understate the effect of a core that dominates its market.

    ``p_value`` comes from a one-sided rank-sum test on the residuals (normal approximation with tie
    correction), so it is robust to a single outlier. It is null if the core has none or all of the
    awards, or if all residuals tie. ``q_value`` applies FDR correction across all tested cores.
    """
    ranked_df, (award_count, rank_variance) = materialize_with_totals(
        _with_mid_rank(awards_df), awarded=count("*"), variance=var_pop("mid_rank")
    )
    core_procurements_df = closed_sets(
        entries(participations), PROCUREMENT_KEY, min_meetings
    )
    core_stats_df = (
        lookup_join(core_procurements_df, ranked_df, PROCUREMENT_KEY)
        .groupBy("members")
        .agg(
            count("*").alias("meetings"),
            count("residual").alias("priced"),
            avg("reduction_pct").alias("reduction_pct"),
            avg("expected_pct").alias("expected_pct"),
            avg(-col("residual")).alias("shortfall_pct"),
            F.sum(-col("residual") / 100 * col("nmck")).alias("excess_rub"),
            avg("mid_rank").alias("mean_rank"),
        )
    )
    results_df = core_stats_df.select(
        array_join("members", ID_SEPARATOR).alias("members"),
        size("members").cast("long").alias("member_count"),
        *[
            "meetings",
            "priced",
            "reduction_pct",
            "expected_pct",
            "shortfall_pct",
            "excess_rub",
        ],
        _rank_sum_p_value(award_count, rank_variance).alias("p_value"),
    )
    return adjust_fdr(materialize(results_df), "p_value", []).drop(
        "family_size", "p_rank"
    )


def _with_mid_rank(awards_df: DataFrame) -> DataFrame:
    """Add each residual's 1-based rank as ``mid_rank``, assigning the average rank to ties."""
    rounded_df = awards_df.withColumn("level", F.round("residual", TIE_DECIMALS))
    counts_df = with_window_measures(
        rounded_df.groupBy("level").count(), [], ["level"], last=running_sum("count")
    )
    mid_rank = (col("last") - (col("count") - 1) / 2).alias("mid_rank")
    return lookup_join(rounded_df, counts_df.select("level", mid_rank), "level").drop(
        "level"
    )


def _rank_sum_p_value(award_count: int, rank_variance: float | None) -> Column:
    """Return the lower-tail p-value of the rank-sum test.

    This is the probability that ``priced`` ranks sampled without replacement have a mean of at
    most ``mean_rank``.
    """
    if not rank_variance:
        return lit(None).cast("double")
    sample_size = col("priced")
    std_error = sqrt(
        rank_variance / sample_size * (award_count - sample_size) / (award_count - 1)
    )
    z = (col("mean_rank") - (award_count + 1) / 2) / std_error
    tail_prob = erfc(F.abs(z) / math.sqrt(2)) / 2
    return when(
        sample_size.between(1, award_count - 1),
        when(z < 0, tail_prob).otherwise(1 - tail_prob),
    )
