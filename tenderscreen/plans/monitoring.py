"""Jobs that monitor an input directory and incrementally update the warehouse ``out``.

Streaming jobs read Parquet files from ``inbox``. They process all available files and return the
resulting state, or run until stopped if given a trigger interval such as ``every="15 minutes"``.
Restarting with the same ``out`` resumes the stream. A new warehouse is seeded from ``seed_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenderscreen.operators.loading.load import read_provenance
from tenderscreen.sources.warehouse import Warehouse
from tenderscreen.streaming import loading, monitors, watcher
from tenderscreen.streaming.deliveries import read_deliveries


def _run_stream(
    start: Callable, rows: DataFrame, out: str, seed_dir: str | None, every: str | None
) -> Warehouse:
    start(
        rows, Warehouse.open(rows.sparkSession, out, seed_dir), every
    ).awaitTermination()
    return Warehouse.open(rows.sparkSession, out, seed_dir)


def stream_export_load(
    spark: SparkSession,
    inbox: str,
    out: str,
    seed_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming staged rows into the five tables and return each row's provenance."""
    staged_rows = read_deliveries(spark, inbox, "staged_rows")
    return read_provenance(
        _run_stream(loading.load_stream, staged_rows, out, seed_dir, every)
    )


def stream_near_bids(
    spark: SparkSession,
    inbox: str,
    out: str,
    seed_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track competitors with near-simultaneous bids in the incoming stream."""
    bids = read_deliveries(spark, inbox, "bids")
    return _run_stream(monitors.watch_near_bids, bids, out, seed_dir, every).get(
        "near_bids"
    )


def stream_pair_repeats(
    spark: SparkSession,
    inbox: str,
    out: str,
    seed_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the co-bidding and win counts of recurring pairs as participations arrive."""
    participations = read_deliveries(spark, inbox, "participations")
    return _run_stream(
        monitors.watch_pair_repeats, participations, out, seed_dir, every
    ).get("recurring_pairs")


def stream_contract_alerts(
    spark: SparkSession,
    inbox: str,
    out: str,
    seed_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track contracts with a termination, refusal or penalty event."""
    events = read_deliveries(spark, inbox, "execution_events")
    return _run_stream(monitors.watch_contracts, events, out, seed_dir, every).get(
        "contract_alerts"
    )


def export_watcher(
    spark: SparkSession,
    input_dir: str,
    manifest_dir: str,
    out: str,
    seed_dir: str | None = None,
) -> DataFrame:
    """Poll ``input_dir/exports`` once, load new and changed files, and return the manifest."""
    return watcher.poll_exports(spark, input_dir, manifest_dir, out, seed_dir)


def pending_exports(
    spark: SparkSession, input_dir: str, manifest_dir: str
) -> DataFrame:
    """List the files that the watcher would process, without loading or recording anything."""
    return watcher.list_pending_exports(spark, input_dir, manifest_dir).orderBy("path")
