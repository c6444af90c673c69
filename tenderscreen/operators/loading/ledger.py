"""Track export files in the batch ledger and the manifest of a watched folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tenderscreen.functions.columns import is_true, coalesce_zero
from tenderscreen.operators.common.dedup import dedup_latest
from tenderscreen.operators.common.ordering import (
    running_row_number,
    lag_value,
    with_window_measures,
)
from tenderscreen.operators.common.skew import HotGroups, lookup_join
from tenderscreen.sources.flat_files import require_columns

PROCESSED = "processed"


def get_latest_batches(ledger_df: DataFrame) -> DataFrame:
    """Return the latest registered batch for each ``path``."""
    renamed_df = ledger_df.withColumnsRenamed(
        {"source_file": "path", "source_sha256": "sha256"}
    )
    return dedup_latest(renamed_df, ["path"], ["batch_id"])


def register_batches(
    ledger_df: DataFrame, versions: DataFrame, last_batch_id: int, now: datetime
) -> DataFrame:
    """Build ledger rows for checked files whose checksum differs from the path's previous version.

    Batch ids are assigned sequentially after ``last_batch_id``, ordered by file id, then path.
    Registering the same files again returns no rows.
    """
    registered_df = get_latest_batches(ledger_df).select(
        "path",
        col("file_id").alias("known_file_id"),
        col("sha256").alias("known_sha256"),
    )
    unregistered_df = lookup_join(versions, registered_df, "path").filter(
        ~is_true(col("file_id") <= col("known_file_id"))
    )
    history_df = with_window_measures(
        unregistered_df,
        ["path"],
        ["file_id"],
        HotGroups.find(versions, ["path"]),
        before=lag_value("sha256"),
    )
    changed_df = history_df.filter(
        ~col("sha256").eqNullSafe(coalesce("before", "known_sha256"))
    )
    return with_window_measures(
        changed_df, [], ["file_id", "path"], number=running_row_number()
    ).select(
        "file_id",
        (col("number") + last_batch_id).alias("batch_id"),
        col("path").alias("source_file"),
        col("sha256").alias("source_sha256"),
        "row_count",
        "status",
        "problem",
        lit(now).alias("loaded_at"),
    )


def find_pending_files(inventory_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files not marked as processed in the manifest with their current checksum.

    The ``reason`` is ``new`` for an unknown path, including a renamed copy; ``changed`` for
    a different checksum; and ``unfinished`` for an entry with a status other than ``processed``.
    """
    entries_df = require_columns(manifest, ["path", "sha256", "status"]).select(
        "path", struct("sha256", "status").alias("entry")
    )
    reason = (
        when(isnull("entry"), "new")
        .when(~col("entry.sha256").eqNullSafe(col("sha256")), "changed")
        .when(~col("entry.status").eqNullSafe(PROCESSED), "unfinished")
    )
    return (
        inventory_df.join(entries_df, "path", "left")
        .select("path", reason.alias("reason"), "sha256", "size_bytes")
        .filter(isnotnull("reason"))
    )


def advance_manifest(
    manifest: DataFrame, loaded_df: DataFrame, poll_id: int, now: datetime
) -> DataFrame:
    """Build updated manifest entries for the files loaded by a poll."""
    return loaded_df.join(manifest.select("path", "loads"), "path", "left").select(
        "path",
        "sha256",
        lit(PROCESSED).alias("status"),
        "row_count",
        (coalesce_zero("loads") + 1).alias("loads"),
        lit(poll_id).alias("last_poll"),
        lit(now).alias("processed_at"),
    )
