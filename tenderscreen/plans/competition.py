"""Jobs that analyze co-bidding and win patterns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderscreen.operators.bidding.activity import bid_steps
from tenderscreen.operators.common.significance import PERMUTATIONS, SEED, Resampling
from tenderscreen.operators.competition import (
    admission,
    controls,
    lottery,
    matching,
    models,
    overcharges,
    repeats,
    rings,
    rotation,
    shares,
)
from tenderscreen.operators.competition import effects as price_effects
from tenderscreen.operators.competition.entries import MARKET_KEY
from tenderscreen.plans import defaults
from tenderscreen.session import new_checkpoint_path
from tenderscreen.sources.reports import write_json, write_table
from tenderscreen.sources.warehouse import read_table, read_tables

MATCHING_WARNING = (
    "A small p-value marks prices that differ from those of similar procurements. It is not proof "
    "of collusion: the matches may differ in ways that the data does not show."
)


def _read_entry_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "participations", "procurements")


def pair_repeats(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Count each bidder pair's co-occurrences and wins across comparable procurements."""
    return repeats.pair_repeats(*_read_entry_tables(spark, data_dir), market)


def recurring_pairs(
    spark: SparkSession, data_dir: str, min_meetings: int = repeats.RECURRING_MEETINGS
) -> DataFrame:
    """Find recurring bidder pairs across all markets, with their wins and tied final prices."""
    return repeats.recurring_pairs(
        read_table(spark, data_dir, "participations"), min_meetings
    )


def recurring_trios(
    spark: SparkSession, data_dir: str, min_meetings: int = repeats.RECURRING_MEETINGS
) -> DataFrame:
    """Find trios of firms that repeatedly co-bid, regardless of the other bidders."""
    return repeats.recurring_trios(
        read_table(spark, data_dir, "participations"), min_meetings
    )


def recurring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical sets of bidders that recur across procurements."""
    return repeats.recurring_groups(*_read_entry_tables(spark, data_dir))


def bidder_cores(
    spark: SparkSession, data_dir: str, min_meetings: int = repeats.RECURRING_MEETINGS
) -> DataFrame:
    """Find core groups of any size that repeatedly co-bid while the other bidders vary."""
    return rings.bidder_cores(
        read_table(spark, data_dir, "participations"), min_meetings
    )


def core_price_effects(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_meetings: int = repeats.RECURRING_MEETINGS,
    effects: Sequence[str] = MARKET_KEY,
    covariates: Sequence[str] = overcharges.AWARD_COVARIATES,
) -> DataFrame:
    """Test core bidder groups for lower-than-expected reductions and write per-award estimates."""
    out = out or new_checkpoint_path(spark, "report")
    participations, procurements = _read_entry_tables(spark, data_dir)
    estimates = overcharges.estimate_award_reductions(
        participations, procurements, effects, covariates
    )
    awards = write_table(estimates, f"{out}/awards")
    return overcharges.compute_core_price_effects(participations, awards, min_meetings)


def bidding_communities(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Detect communities of co-bidding firms and report where each wins most."""
    return rings.bidding_communities(*_read_entry_tables(spark, data_dir), market)


def peer_suppliers(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """List the most similar suppliers for each firm."""
    tables = read_tables(spark, data_dir, "participations", "firm_records")
    return repeats.peer_suppliers(*tables, peers)


def customer_supplier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participations and wins by supplier, customer, region and year."""
    return shares.customer_supplier_matrix(*_read_entry_tables(spark, data_dir))


def uncontested_share(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Compute the share of procurements without active competition by market and year."""
    return shares.compute_uncontested_share(
        *_read_entry_tables(spark, data_dir), market
    )


def market_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each supplier's wins for a product are concentrated by region or customer."""
    return shares.compute_market_division(*_read_entry_tables(spark, data_dir))


def winner_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each firm's wins with an equal-probability baseline and count winner changes."""
    return rotation.winner_rotation(*_read_entry_tables(spark, data_dir))


def rotation_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of equal win probabilities within each recurring bidder set."""
    return rotation.rotation_chi_square(read_table(spark, data_dir, "participations"))


def rotation_exact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact test for unusually concentrated or even wins in each recurring bidder set."""
    return rotation.rotation_exact_test(read_table(spark, data_dir, "participations"))


def rotation_fisher_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a firm wins less often when a particular competitor participates."""
    return rotation.rotation_fisher_test(read_table(spark, data_dir, "participations"))


def rotation_permutation_test(
    spark: SparkSession,
    data_dir: str,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Test whether wins per customer and product are unusually concentrated or unusually even."""
    resampling = Resampling(permutations, seed)
    return lottery.rotation_permutation_test(
        *_read_entry_tables(spark, data_dir), resampling
    )


def control_by_platform(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compare each procurement's bid synchrony with controls from its platform and period."""
    return controls.control_by_platform(
        *read_tables(spark, data_dir, "bids", "procurements"), days
    )


def control_by_subject(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Compare each winning reduction with controls from the same market and price band."""
    return controls.control_by_subject(*_read_entry_tables(spark, data_dir), market)


def control_by_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each competitor's reductions and wins with and without each focal firm."""
    return controls.control_by_participants(*_read_entry_tables(spark, data_dir))


def trajectory_controls(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare price trajectory similarity with controls and write the results and trajectories."""
    out = out or new_checkpoint_path(spark, "report")
    tables = read_tables(spark, data_dir, "bids", "procurements")
    write_table(bid_steps(*tables, per_bidder=True), f"{out}/price_paths")
    return write_table(controls.trajectory_controls(*tables), f"{out}/results")


def matched_control_test(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    market: Sequence[str] = MARKET_KEY,
    matches: int = matching.MATCHES,
) -> DataFrame:
    """Test each firm's winning reductions against matched controls; write controls and results."""
    out = out or new_checkpoint_path(spark, "report")
    control_group = matching.matched_controls(
        *_read_entry_tables(spark, data_dir), market, matches
    )
    return write_json(
        matching.matched_control_test(
            write_table(control_group, f"{out}/control_group")
        ),
        f"{out}/tests.json",
        matched_on=list(market),
        matches=matches,
        distance=matching.DISTANCE,
        warning=MATCHING_WARNING,
    )


def panel_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    outcome: str = "reduction_pct",
    effects: Sequence[str] = models.PANEL_EFFECTS,
    covariates: Sequence[str] = models.PANEL_COVARIATES,
) -> DataFrame:
    """Fit a fixed-effects model to reductions or ranks and write the residuals."""
    fit = models.fit_panel_model(
        *_read_entry_tables(spark, data_dir), outcome, effects, covariates
    )
    write_table(
        fit.observations, f"{out or new_checkpoint_path(spark, 'report')}/observations"
    )
    return fit.terms


def panel_residuals(
    spark: SparkSession, data_dir: str, value: str = "reduction_pct"
) -> DataFrame:
    """Fit procurement and bidder fixed effects to reductions or ranks and return the residuals."""
    return models.compute_panel_residuals(*_read_entry_tables(spark, data_dir), value)


def win_model(
    spark: SparkSession, data_dir: str, test_from: date = defaults.TEST_FROM
) -> DataFrame:
    """Estimate a participant's win probability from features known before bidding."""
    participations, procurements = _read_entry_tables(spark, data_dir)
    return models.fit_outcome_model(
        models.label_win_outcomes(participations), "won", procurements, test_from
    )


def early_exit_model(
    spark: SparkSession, data_dir: str, test_from: date = defaults.TEST_FROM
) -> DataFrame:
    """Estimate the probability that a bidder exits an auction before its final stage."""
    bids, procurements = read_tables(spark, data_dir, "bids", "procurements")
    return models.fit_outcome_model(
        models.label_exit_outcomes(bids), "exited", procurements, test_from
    )


def admission_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection rates by customer and firm, and wins with all competitors rejected."""
    tables = read_tables(spark, data_dir, "participations", "procurements")
    return admission.admission_screen(*tables)


def price_effect_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reductions are smaller when two firms co-bid, across twelve specifications."""
    tables = read_tables(spark, data_dir, "participations", "procurements")
    return price_effects.price_effect_sensitivity(*tables)
