"""Orchestrate loading staged rows or export files into a single new warehouse version."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tenderscreen import __version__
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.operators.loading import errors, ledger, merge, metrics
from tenderscreen.operators.loading.cleaning import (
    select_staged_columns,
    with_typed_values,
)
from tenderscreen.schemas import MONEY_TYPE, STAGED_FIELDS
from tenderscreen.session import (
    map_concurrently,
    materialize,
    materialize_with_totals,
    run_concurrently,
)
from tenderscreen.sources.exports import ParsedExports, ExportLayout
from tenderscreen.sources.warehouse import (
    Append,
    Change,
    Upsert,
    Warehouse,
    empty_table,
)

TRACE_SCHEMA = f"""
    table_name STRING, row_key STRING, outcome STRING, path STRING, row_no BIGINT, amount {MONEY_TYPE}"""


@dataclass(frozen=True)
class PreparedLoad:
    """Pending changes computed from staged rows against a specific warehouse version."""

    before: Warehouse
    now: datetime
    checked: DataFrame
    candidates: dict[str, DataFrame]
    affected: set[str]

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        staged_df: DataFrame,
        now: datetime | None = None,
        fields: Collection[str] = STAGED_FIELDS,
    ) -> PreparedLoad:
        """Check foreign keys, then build upsert candidates for the target tables concurrently.

        Only ``fields`` are loaded, and only files that may contain an accepted key are read.
        """
        now = now or datetime.now(UTC)
        count_exprs = {
            target.name: count_if(target.accepts()) for target in merge.TARGETS
        }
        checked_df, accepted_counts = materialize_with_totals(
            check_rows(staged_df, warehouse), **count_exprs
        )
        affected_tables = {name for name in count_exprs if accepted_counts[name]}

        def build_candidates(target: merge.MergeTarget) -> tuple[str, DataFrame]:
            source_df = (
                checked_df if target.name in affected_tables else checked_df.limit(0)
            )
            stored_df = warehouse.near(target.name, target.accepted_keys(source_df))
            candidates_df = merge.build_upsert_candidates(
                target.limited_to(fields), source_df, stored_df, now
            )
            return target.name, (
                materialize(candidates_df)
                if target.name in affected_tables
                else candidates_df.limit(0)
            )

        candidates = dict(
            map_concurrently(warehouse.spark, build_candidates, merge.TARGETS)
        )
        return cls(warehouse, now, checked_df, candidates, affected_tables)

    @property
    def touched(self) -> dict[str, DataFrame]:
        """The pre-load rows matching the accepted keys, by table name."""
        return {
            name: df.filter(isnotnull("replaced")).select("replaced.*")
            for name, df in self.candidates.items()
        }

    def publish(self, **extra_changes: Change) -> Warehouse:
        """Atomically publish the target tables, the three audit logs and ``extra_changes``."""
        overwritten_dfs = [
            merge.find_overwritten_values(t, self.candidates[t.name])
            for t in merge.TARGETS
        ]
        upserts = {
            target.name: Upsert(
                merge.get_changed_rows(self.candidates[target.name]), target.keys
            )
            for target in merge.TARGETS
            if target.name in self.affected or target.name not in self.before.tables
        }
        logs = {
            "load_errors": build_error_log_entries(self.before, self.checked, self.now),
            "load_metrics": build_run_log_entries(self.checked, self.touched, self.now),
            "overwritten_values": Append(union_all(overwritten_dfs)),
        }
        return self.before.publish(upserts | logs | extra_changes)


def check_rows(
    staged_df: DataFrame, warehouse: Warehouse, fields: Iterable[str] = STAGED_FIELDS
) -> DataFrame:
    """Parse the staged fields and check foreign keys against the warehouse."""
    typed_df = with_typed_values(
        staged_df, dict.fromkeys([*fields, *merge.REFERENCE_FLAGS])
    )
    return merge.check_references(typed_df, warehouse.near)


def read_target_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five target tables, which are empty in a new warehouse."""
    return {target.name: warehouse.get(target.name) for target in merge.TARGETS}


def read_provenance(warehouse: Warehouse) -> DataFrame:
    """Return the source batch and document of every row in the target tables."""
    return metrics.union_target_tables(
        read_target_tables(warehouse), "source_batch_id", "source_document_id"
    )


def build_error_log_entries(
    warehouse: Warehouse, checked_df: DataFrame, now: datetime
) -> Append:
    """Build an append of the validation errors not yet logged in the warehouse."""
    logged_df = warehouse.near("load_errors", checked_df)
    return Append(
        errors.filter_unlogged_errors(
            errors.build_error_records(checked_df, now), logged_df
        ),
        "batch_id",
    )


def build_run_log_entries(
    checked_df: DataFrame, matched_rows: dict[str, DataFrame], now: datetime
) -> Append:
    """Build an append of per-batch metrics, with the run timestamp and library version."""
    run_metadata = {"run_at": lit(now), "job_version": lit(__version__)}
    return Append(
        metrics.compute_batch_metrics(checked_df, matched_rows).withColumns(
            run_metadata
        )
    )


def load_files(
    warehouse: Warehouse, files_df: DataFrame, layout: ExportLayout = ExportLayout()
) -> tuple[Warehouse, DataFrame]:
    """Register, stage and merge the export files that are not yet in the ledger.

    Their batch ids are higher than those of all stored rows. Returns the updated warehouse and
    the output of :func:`trace_changes`. If no file is new, nothing is published.
    """
    now = datetime.now(UTC)
    ledger_df = warehouse.get("load_batches")
    exports = ParsedExports.read(files_df, layout)
    file_status_df, last_batch_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(exports.with_status()),
        lambda: warehouse.newest_batch(
            ["load_batches", *(t.name for t in merge.TARGETS)]
        ),
    )
    batches_df, (new_file_count,) = materialize_with_totals(
        ledger.register_batches(ledger_df, file_status_df, last_batch_id, now),
        new_files=count("*"),
    )
    if not new_file_count:
        return warehouse, empty_table(warehouse.spark, TRACE_SCHEMA)
    batch_ids_df = batches_df.select(
        "file_id", col("source_file").alias("path"), "batch_id"
    )
    records_df = lookup_join(
        exports.staged(), batch_ids_df, ["file_id", "path"], "inner", match_nulls=True
    )
    staged_df = materialize(
        records_df.withColumnsRenamed({"row_no": "row_id", "path": "source_query"})
    )
    load = PreparedLoad.prepare(
        warehouse, staged_df, now, layout.fields or STAGED_FIELDS
    )
    updated_warehouse = load.publish(
        load_batches=Append(batches_df),
        staged_exports=Append(select_staged_columns(staged_df)),
    )
    return updated_warehouse, trace_changes(load.candidates, batches_df)


def trace_changes(candidates: dict[str, DataFrame], batches_df: DataFrame) -> DataFrame:
    """Return the source file and record number of every inserted or updated row."""
    outcome = when(isnull("replaced"), "inserted").otherwise("updated")
    changed_df = metrics.union_target_tables(
        {name: df.filter("is_current") for name, df in candidates.items()},
        outcome.alias("outcome"),
        col("source_batch_id").alias("batch_id"),
        col("source_row_id").alias("row_no"),
    )
    files_df = batches_df.select("batch_id", col("source_file").alias("path"))
    return lookup_join(changed_df, files_df, "batch_id").select(
        *metrics.ROW_KEY_COLUMNS, "outcome", "path", "row_no", "amount"
    )
