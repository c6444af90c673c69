"""Bid log jobs: bid steps, bidder activity, price trajectories and synchrony tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tenderscreen.functions.cleaning import to_instant
from tenderscreen.operators.bidding import (
    activity,
    concordance,
    scripts,
    synchrony,
    timing,
    trajectories,
)
from tenderscreen.operators.bidding.timing import DELTA_SECONDS
from tenderscreen.operators.common.significance import PERMUTATIONS, SEED, Resampling
from tenderscreen.operators.loading.cleaning import filter_complete_rows
from tenderscreen.session import new_checkpoint_path, materialize
from tenderscreen.sources.flat_files import read_flat, require_columns
from tenderscreen.sources.reports import write_json
from tenderscreen.sources.warehouse import read_table, read_tables

TIMED_BID_COLUMNS = ("procurement_id", "participant_inn", "submitted_at")
NULL_MODEL = (
    "Bidders are dealt at random onto a procurement's bids; the times and each bidder's number of "
    "bids stay as they are."
)
POOLED_NULL_MODEL = (
    "In every procurement that two firms share, they are dealt at random onto their own bids, "
    "independently of the others; the times and each firm's number of bids stay as they are."
)
TIMING_WARNING = (
    "A small p-value marks unusual timing for review. It is not proof of collusion."
)


def bid_steps(
    spark: SparkSession, data_dir: str, per_bidder: bool = False
) -> DataFrame:
    """Compare each bid with the start price and the previous bid."""
    tables = read_tables(spark, data_dir, "bids", "procurements")
    return activity.bid_steps(*tables, per_bidder=per_bidder)


def bidder_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bidding activity per bidder and procurement."""
    return activity.bidder_activity(
        *read_tables(spark, data_dir, "bids", "procurements")
    )


def bid_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bidder turn sequences and count how often each sequence recurs."""
    return activity.bid_sequences(read_table(spark, data_dir, "bids"))


def bid_scripts(
    spark: SparkSession, data_dir: str, min_followed: int = scripts.MIN_FOLLOWED
) -> DataFrame:
    """Find recurring auction entry and exit sequences, allowing other bidders in between."""
    return scripts.bid_scripts(read_table(spark, data_dir, "bids"), min_followed)


def script_concordance(
    spark: SparkSession, data_dir: str, min_meetings: int = concordance.MIN_MEETINGS
) -> DataFrame:
    """Test each core bidder group for a consistent order, tolerating occasional swaps."""
    return concordance.script_concordance(
        read_table(spark, data_dir, "bids"), min_meetings
    )


def passive_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each firm bids without actively competing."""
    return activity.passive_bidders(
        *read_tables(spark, data_dir, "bids", "procurements")
    )


def trajectory_correlation(
    spark: SparkSession, data_dir: str, window_seconds: float = 120
) -> DataFrame:
    """Correlate competitors' price changes over shared time windows of an auction."""
    return trajectories.trajectory_correlation(
        read_table(spark, data_dir, "bids"), window_seconds
    )


def trajectory_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare competitors' relative prices at five fixed points of an auction."""
    return trajectories.trajectory_distance(
        *read_tables(spark, data_dir, "bids", "procurements")
    )


def trajectory_dtw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dynamic time warping distance between competitors' price trajectories."""
    return trajectories.trajectory_dtw(
        *read_tables(spark, data_dir, "bids", "procurements")
    )


def near_bid_pairs(
    spark: SparkSession, data_dir: str, delta_seconds: float = DELTA_SECONDS
) -> DataFrame:
    """List pairs of bids submitted within ``delta_seconds`` of each other in a procurement."""
    return timing.near_bid_pairs(read_table(spark, data_dir, "bids"), delta_seconds)


def synchrony_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bid synchrony at thresholds of 1, 5 and 30 seconds, flagging incomplete logs."""
    return timing.sensitivity(read_table(spark, data_dir, "bids"))


def synchrony_leave_one_out(
    spark: SparkSession, data_dir: str, delta_seconds: float = DELTA_SECONDS
) -> DataFrame:
    """Check whether a pair's bid synchrony is robust to excluding any single procurement."""
    return timing.leave_one_out(read_table(spark, data_dir, "bids"), delta_seconds)


def synchrony_stats(
    spark: SparkSession, data_dir: str, delta_seconds: float = DELTA_SECONDS
) -> DataFrame:
    """Compute observed synchrony statistics per procurement without running the test."""
    return synchrony.synchrony_stats(read_table(spark, data_dir, "bids"), delta_seconds)


def synchrony_null_distribution(
    spark: SparkSession,
    data_dir: str,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the null histogram of near-bid fractions used for each procurement's p-value."""
    bids = read_table(spark, data_dir, "bids")
    return synchrony.null_distribution(
        bids, delta_seconds, Resampling(permutations, seed)
    )


def _report_synchrony(
    bids: DataFrame,
    source: str,
    out: str | None,
    delta_seconds: float,
    resampling: Resampling,
) -> DataFrame:
    valid_bids = filter_complete_rows(bids, TIMED_BID_COLUMNS)
    results = materialize(
        synchrony.synchrony_test(valid_bids, delta_seconds, resampling)
    )
    write_json(
        results.orderBy("procurement_id"),
        f"{out or new_checkpoint_path(bids.sparkSession, 'report')}/synchrony.json",
        source=source,
        delta_seconds=delta_seconds,
        permutations_asked=resampling.permutations,
        seed=resampling.seed,
        null_model=NULL_MODEL,
        warning=TIMING_WARNING,
    )
    return results


def synchrony_test(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
    complete_logs_only: bool = False,
) -> DataFrame:
    """Test each procurement for competing bids unusually close in time and write a JSON report."""
    bids = read_table(spark, data_dir, "bids")
    if complete_logs_only:
        bids = timing.in_complete_logs(bids)
    return _report_synchrony(
        bids, data_dir, out, delta_seconds, Resampling(permutations, seed)
    )


def synchrony_test_of_file(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
    bidder: str = "participant_inn",
    multi_line: bool = True,
) -> DataFrame:
    """Run the synchrony test on a CSV or Parquet log, dropping rows without a valid timestamp.

    If no field contains a newline, disable ``multi_line`` to split a large CSV across tasks.
    """
    columns = ["procurement_id", bidder, "submitted_at"]
    raw = read_flat(spark, path, multi_line)
    bids = require_columns(raw, columns).select(*columns).toDF(*TIMED_BID_COLUMNS)
    if dict(bids.dtypes)["submitted_at"] != "timestamp":
        timestamp_str = bids["submitted_at"].cast("string")
        timestamp = coalesce(
            to_instant(timestamp_str), timestamp_str.try_cast("timestamp")
        )
        bids = bids.withColumn("submitted_at", timestamp)
    return _report_synchrony(
        bids, path, out, delta_seconds, Resampling(permutations, seed)
    )


def pair_synchrony_test(
    spark: SparkSession,
    data_dir: str,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Run the synchrony test per bidder pair, with intervals and false discovery rate control."""
    bids = read_table(spark, data_dir, "bids")
    return synchrony.pair_synchrony_test(
        bids, delta_seconds, Resampling(permutations, seed)
    )


def blocked_synchrony_test(
    spark: SparkSession,
    data_dir: str,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
    block_seconds: float = synchrony.BLOCK_SECONDS,
) -> DataFrame:
    """Run the synchrony test, permuting bidders only within the same stage and time window."""
    bids = read_table(spark, data_dir, "bids")
    strata = synchrony.stage_and_window(block_seconds)
    resampling = Resampling(permutations, seed)
    return synchrony.blocked_synchrony_test(bids, strata, delta_seconds, resampling)


def pooled_synchrony_test(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    delta_seconds: float = DELTA_SECONDS,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Test each pair's synchrony pooled over its shared procurements and write a JSON report."""
    bids = read_table(spark, data_dir, "bids")
    resampling = Resampling(permutations, seed)
    results = synchrony.pooled_synchrony_test(bids, delta_seconds, resampling)
    write_json(
        results,
        f"{out or new_checkpoint_path(spark, 'report')}/pooled_synchrony.json",
        source=data_dir,
        delta_seconds=delta_seconds,
        permutations=permutations,
        seed=seed,
        null_model=POOLED_NULL_MODEL,
        warning=TIMING_WARNING,
    )
    return results
