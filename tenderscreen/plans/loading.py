"""Jobs that stage exports, merge them into warehouse tables and record audit logs and metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sha2,
    substring_index,
    when,
)

from tenderscreen.functions.cleaning import matches
from tenderscreen.operators.loading import (
    errors,
    ledger,
    load,
    merge,
    metrics,
    searches,
)
from tenderscreen.operators.loading.cleaning import with_typed_values
from tenderscreen.plans import defaults
from tenderscreen.schemas import EXPORT_KEYS, STAGED_FIELDS
from tenderscreen.session import new_checkpoint_path, materialize, run_concurrently
from tenderscreen.sources import exports, folders, registry
from tenderscreen.sources.records import Shape
from tenderscreen.sources.reports import write_csv, write_table
from tenderscreen.sources.warehouse import (
    Append,
    Upsert,
    Warehouse,
    read_table,
    read_tables,
)


def _open_target_warehouse(
    spark: SparkSession, data_dir: str, out: str | None
) -> Warehouse:
    """Open the warehouse at ``out``, seeding it from the tables in ``data_dir`` if it is new."""
    return Warehouse.open(
        spark, out or new_checkpoint_path(spark, "warehouse"), seed=data_dir
    )


def _read_current_exports(
    spark: SparkSession, data_dir: str, input_dir: str | None
) -> DataFrame:
    if input_dir is None:
        versions = exports.filter_export_files(read_table(spark, data_dir, "raw_files"))
        return exports.get_latest_file_versions(versions)
    files = folders.list_files(spark, input_dir, exports.EXPORTS_FOLDER)
    return exports.filter_export_files(files)


def _load_staged_rows(warehouse: Warehouse, staged_rows: DataFrame) -> DataFrame:
    prepared = load.PreparedLoad.prepare(warehouse, staged_rows)
    return metrics.summarize_load(
        prepared.checked, prepared.touched, prepared.publish()
    )


def export_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Merge the staged rows into all five tables and return a load summary per table.

    The tables, the error log and the run log are published together in the warehouse ``out``.
    The load is idempotent: reloading the same rows changes no values and logs no duplicate errors.
    """
    staged_rows = read_table(spark, staging_dir or data_dir, "staged_rows")
    return _load_staged_rows(_open_target_warehouse(spark, data_dir, out), staged_rows)


def export_folder_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Load raw exports end to end and return the source file and record of each changed row.

    Files are read from ``input_dir/exports`` if given, otherwise from the ``raw_files`` table.
    Files already registered in the warehouse ``out`` are skipped.
    """
    files = _read_current_exports(spark, data_dir, input_dir)
    _, provenance = load.load_files(_open_target_warehouse(spark, data_dir, out), files)
    return provenance


def bulk_export_load(
    spark: SparkSession,
    export: str,
    entity: str,
    warehouse_dir: str,
    file_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load one export of any size as a new batch and return a load summary per table.

    Uses Spark's file sources, so disabling ``multi_line`` splits even a single file across tasks.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    batch_id = (
        warehouse.newest_batch([*warehouse.tables, *(t.name for t in merge.TARGETS)])
        + 1
    )
    staged_rows = exports.stage_export(
        spark, export, entity, batch_id, None, file_format, multi_line
    )
    return _load_staged_rows(warehouse, staged_rows)


def audited_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run the load and return the full audit log of overwritten values.

    Each entry holds the old and new values and their sources. The log is the ``overwritten_values``
    table in ``out``. It is published with the five tables, so reruns add no duplicate entries.
    """
    staged_rows = read_table(spark, staging_dir or data_dir, "staged_rows")
    prepared = load.PreparedLoad.prepare(
        _open_target_warehouse(spark, data_dir, out), staged_rows
    )
    return prepared.publish()["overwritten_values"]


def adapted_export_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    input_dir: str | None = None,
    entity: str = "contracts",
    field_map: exports.FieldMap = defaults.REGISTRY_FIELDS,
    paths: str = defaults.REGISTRY_PATHS,
    file_format: str = "json",
    json_path: str = ".".join(registry.SHAPE.json_path),
    xml_path: str = "rows.row",
) -> DataFrame:
    """Load exports with nonstandard field names or nesting using a field map.

    Reads files whose full path matches the regex ``paths``. If ``file_format`` is empty, it is
    inferred from each file's extension. The defaults read saved registry responses. Unmapped
    fields keep their existing values. Returns the entity's table with each row's ``outcome``,
    source file and source record.
    """
    shape = Shape(file_format, tuple(json_path.split(".")), tuple(xml_path.split(".")))
    layout = exports.ExportLayout(entity, field_map, shape)
    file_filter = matches("path", paths) & (
        lit(bool(file_format)) | exports.has_known_format()
    )
    if input_dir is None:
        # Keep the latest delivery of identical content per path to supersede versions in between.
        versions = read_table(spark, data_dir, "raw_files").filter(file_filter)
        files = exports.get_latest_file_versions(versions, sha2("content", 256))
    else:
        files = folders.list_files(spark, input_dir).filter(file_filter)
    warehouse, provenance = load.load_files(
        _open_target_warehouse(spark, data_dir, out), files, layout
    )

    [target] = [target for target in merge.TARGETS if target.name == entity]
    rows = warehouse.get(entity).withColumn("row_key", target.row_key())
    changes = provenance.filter(col("table_name") == entity)
    outcome = coalesce("outcome", lit("untouched")).alias("outcome")
    return rows.join(changes, "row_key", "left").select(
        *target.keys, *target.fields, outcome, "path", "row_no"
    )


def _upsert(
    spark: SparkSession, data_dir: str, out: str | None, target: merge.MergeTarget
) -> DataFrame:
    warehouse = _open_target_warehouse(spark, data_dir, out)
    staged_rows = read_table(spark, data_dir, "staged_rows")
    if target.references:
        source_rows = load.check_rows(staged_rows, warehouse, target.loaded_fields)
    else:
        source_rows = with_typed_values(staged_rows, target.loaded_fields)
    existing_rows = warehouse.near(target.name, target.accepted_keys(source_rows))
    candidates = merge.build_upsert_candidates(
        target, source_rows, existing_rows, datetime.now(UTC)
    )
    upsert = Upsert(materialize(merge.get_changed_rows(candidates)), target.keys)
    return warehouse.publish({target.name: upsert})[target.name].drop(
        "source_row_id", "updated_at"
    )


def upsert_procurements(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest staged row per procurement and return the full table's loaded columns."""
    return _upsert(spark, data_dir, out, merge.PROCUREMENTS).drop(
        "platform", "opened_at", "lots"
    )


def upsert_participants(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert staged firms by tax ID, keeping existing values where the new ones are missing."""
    return _upsert(spark, data_dir, out, merge.PARTICIPANTS)


def upsert_participations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert staged participations that have a valid firm and a known procurement."""
    return _upsert(spark, data_dir, out, merge.PARTICIPATIONS)


def upsert_contracts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert staged contracts, allowing null foreign keys but rejecting unresolved ones."""
    return _upsert(spark, data_dir, out, merge.CONTRACTS).drop("lot_number")


def upsert_bids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert staged bids that have a known procurement and bidder."""
    merged = _upsert(spark, data_dir, out, merge.BIDS)
    return merged.drop("ip", "session_id", "device", "certificate")


def load_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log staged rows' invalid keys, unresolved foreign keys and parse errors, newest first."""
    warehouse = _open_target_warehouse(spark, data_dir, out)
    checked_rows = load.check_rows(
        read_table(spark, data_dir, "staged_rows"), warehouse
    )
    entries = load.build_error_log_entries(warehouse, checked_rows, datetime.now(UTC))
    error_log = warehouse.publish({"load_errors": entries})["load_errors"]
    return errors.build_error_report(error_log).drop(
        "raw_key", "raw_payload", "created_at"
    )


def load_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Record counts of rows and of new, updated and stale keys per batch and table."""
    warehouse = _open_target_warehouse(spark, data_dir, out)
    keys = list(EXPORT_KEYS.values())
    staged_rows = read_table(spark, data_dir, "staged_rows")
    key_rows = staged_rows.select("batch_id", "entity", "supplier_inn", *keys)
    checked_rows = materialize(load.check_rows(key_rows, warehouse, keys))
    now = datetime.now(UTC)
    matched_rows_by_table = {
        target.name: merge.get_matched_target_rows(
            target, checked_rows, warehouse.get(target.name)
        )
        for target in merge.TARGETS
    }
    entries = load.build_run_log_entries(checked_rows, matched_rows_by_table, now)
    run_log = warehouse.publish({"load_metrics": entries})["load_metrics"]
    return run_log.filter(col("run_at") == now).drop("run_at", "job_version")


def overwrite_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log each procurement value that a load would overwrite, with its old and new sources."""
    staged_rows, existing_rows = read_tables(
        spark, data_dir, "staged_rows", "procurements"
    )
    rows = with_typed_values(staged_rows, merge.PROCUREMENTS.loaded_fields)
    candidates = merge.build_upsert_candidates(
        merge.PROCUREMENTS, rows, existing_rows, datetime.now(UTC)
    )
    is_timestamp = col("field_name") == "published_at"
    truncated_values = {
        name: when(is_timestamp, substring_index(name, ".", 1)).otherwise(col(name))
        for name in ("old_value", "new_value")
    }
    conflicts = merge.find_overwritten_values(merge.PROCUREMENTS, candidates).drop(
        "table_name"
    )
    conflicts = conflicts.withColumnRenamed("row_key", "procurement_id").withColumns(
        truncated_values
    )
    log = write_table(
        conflicts, f"{out or new_checkpoint_path(spark, 'report')}/overwrite_log"
    )
    return log.drop("old_document_id", "new_document_id")


def stage_export_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    input_dir: str | None = None,
) -> DataFrame:
    """Stage the current exports as strings, partitioned by entity, and report malformed files."""
    out = out or new_checkpoint_path(spark, "staging")
    parsed = exports.ParsedExports.read(
        _read_current_exports(spark, data_dir, input_dir)
    )
    malformed_files = (
        parsed.files().filter(isnotnull("problem")).select("path", "problem")
    )
    staged_rows, _ = run_concurrently(
        spark,
        lambda: write_table(parsed.staged(), f"{out}/staged", "entity"),
        lambda: write_csv(malformed_files, f"{out}/broken_files.csv"),
    )
    return staged_rows.select("path", "row_no", "entity", *STAGED_FIELDS)


def export_inventory(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """List the current export files with their checksum and size, for the chain of custody."""
    return folders.file_inventory(_read_current_exports(spark, data_dir, input_dir))


def batch_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register each new version of an export file as a batch with checksum and status."""
    warehouse = _open_target_warehouse(spark, data_dir, out)
    files = exports.filter_export_files(read_table(spark, data_dir, "raw_files"))
    existing_batches = warehouse.get("load_batches")
    file_statuses, last_id = run_concurrently(
        spark,
        lambda: materialize(exports.ParsedExports.read(files).with_status()),
        lambda: warehouse.newest_batch(["load_batches", "staged_rows"]),
    )
    batches = ledger.register_batches(
        existing_batches, file_statuses, last_id, datetime.now(UTC)
    )
    published = warehouse.publish({"load_batches": Append(batches)})
    return published["load_batches"].drop("problem", "loaded_at")


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact small files from repeated loads and return before and after file counts per table.

    Row data is unchanged. Like a load, this requires exclusive write access to the warehouse.
    """
    before = Warehouse.open(spark, warehouse_dir)
    if not before.version:
        raise FileNotFoundError(f"No warehouse found: {warehouse_dir}")
    after = before.compact()
    counts = [
        (n, len(t.files), len(after.tables[n].files)) for n, t in before.tables.items()
    ]
    return spark.createDataFrame(
        counts, "table_name string, files_before long, files_after long"
    )


def search_union(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Union and deduplicate independent searches, logging each dropped row with its reason."""
    out = out or new_checkpoint_path(spark, "report")
    rows = materialize(
        searches.union_searches(read_table(spark, data_dir, "staged_rows"))
    )
    outcomes = rows.select(
        "row_id",
        "entity",
        "registry_number",
        "outcome",
        "kept_row_id",
        "copies",
        "searches",
    )
    is_kept = col("outcome") == "kept"
    run_concurrently(
        spark,
        lambda: write_table(
            rows.filter(is_kept).drop("outcome", "kept_row_id"), f"{out}/register"
        ),
        lambda: write_table(outcomes.filter(~is_kept), f"{out}/dropped"),
    )
    return outcomes


def enrich_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported participations and add procurement details and price reductions."""
    tables = read_tables(spark, data_dir, "staged_rows", "procurements")
    return searches.enrich_participations(*tables)
