"""Poll an export directory and load each new or changed file once per checksum.

Spark's streaming file source never reprocesses a path, so it would miss a file that is corrected
in place. Each poll compares checksums against a manifest instead. Run polls from a scheduler.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from tenderscreen.operators.loading import ledger
from tenderscreen.operators.loading.load import load_files
from tenderscreen.session import (
    materialize,
    materialize_with_totals,
    get_task_count,
    temporary_steps,
)
from tenderscreen.sources import folders, storage
from tenderscreen.sources.exports import EXPORTS_FOLDER, filter_export_files
from tenderscreen.sources.warehouse import Upsert, Warehouse


def open_manifest(spark: SparkSession, manifest_dir: str) -> Warehouse:
    """Open the store for the ``manifest`` table, treating a missing store as empty.

    Raise ``ValueError`` if the path holds something else: treating a corrupt manifest as empty
    would silently reload every file.
    """
    store = Warehouse.open(spark, manifest_dir)
    if "manifest" in store.tables:
        return store
    unexpected_file = storage.find_last_glob_match(spark, f"{manifest_dir}/*.*")
    if store.version or unexpected_file or storage.is_file(spark, manifest_dir):
        raise ValueError(f"{manifest_dir} is not a manifest")
    return store


def filter_pending_files(files: DataFrame, manifest_dir: str) -> DataFrame:
    """Return the files in a directory listing or table that a poll would process (dry run)."""
    manifest = open_manifest(files.sparkSession, manifest_dir).get("manifest")
    return ledger.find_pending_files(
        folders.file_inventory(filter_export_files(files)), manifest
    )


def list_pending_exports(
    spark: SparkSession, input_dir: str, manifest_dir: str
) -> DataFrame:
    """List the files under ``input_dir`` that a poll would process (dry run)."""
    return filter_pending_files(
        folders.list_files(spark, input_dir, EXPORTS_FOLDER), manifest_dir
    )


def poll_exports(
    spark: SparkSession,
    input_dir: str,
    manifest_dir: str,
    warehouse_dir: str,
    seed_dir: str | None = None,
    poll: int | None = None,
) -> DataFrame:
    """Load the pending export files into the warehouse, then update and return the manifest.

    A malformed file is recorded as failed and left out of the manifest without blocking other
    files. The manifest is written last. If a run stops just before that, the next run finds the
    files in the ledger and only updates the manifest. Source files are never modified.
    """
    store = open_manifest(spark, manifest_dir)
    manifest = store.get("manifest")
    warehouse = Warehouse.open(spark, warehouse_dir, seed_dir)
    succeeded = col("status") != "failed"
    with temporary_steps(spark):
        files = materialize(folders.list_files(spark, input_dir, EXPORTS_FOLDER))
        pending = filter_pending_files(
            files.repartition(get_task_count(spark), "path"), manifest_dir
        )
        existing_batches = ledger.get_latest_batches(warehouse.get("load_batches"))
        pending, (new_file_count, already_loaded_count) = materialize_with_totals(
            pending.join(existing_batches, ["path", "sha256"], "left"),
            unseen=count_if(isnull("batch_id")),
            unrecorded=count_if(succeeded),
        )
        if new_file_count:
            files = files.join(pending.filter(isnull("batch_id")), "path", "left_semi")
            warehouse, _ = load_files(
                warehouse, files.repartition(get_task_count(spark), "path")
            )
        elif not already_loaded_count:
            return manifest

        # A file may have changed since listing, so use the ledger's checksum of the loaded content.
        batches = ledger.get_latest_batches(warehouse.get("load_batches"))
        loaded = batches.filter(succeeded).join(pending, "path", "left_semi")
        poll = poll or store.version + 1
        entries = ledger.advance_manifest(manifest, loaded, poll, datetime.now(UTC))
        return store.publish({"manifest": Upsert(materialize(entries), ["path"])})[
            "manifest"
        ]
