"""Load metrics: count every staged row as rejected or under a new, updated or stale key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tenderscreen.functions.columns import ID_SEPARATOR, is_true, coalesce_zero
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.operators.loading.cleaning import AMOUNT_FIELDS, typed
from tenderscreen.operators.loading.merge import TARGETS, MergeTarget
from tenderscreen.schemas import MONEY_TYPE

ROW_KEY_COLUMNS = ["table_name", "row_key"]


def union_target_tables(
    tables: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union the target tables, selecting ``table_name``, ``row_key``, ``columns`` and ``amount``."""

    def select_common_columns(target: MergeTarget) -> DataFrame:
        amount = next((col(f) for f in target.fields if f in AMOUNT_FIELDS), lit(None))
        return tables[target.name].select(
            lit(target.name).alias("table_name"),
            target.row_key().alias("row_key"),
            *columns,
            amount.cast(MONEY_TYPE).alias("amount"),
        )

    return union_all(map(select_common_columns, TARGETS))


def _count_staged_rows_by_key(checked_df: DataFrame) -> DataFrame:
    """Count staged ``rows`` per table, batch and key. Rejected rows have a null key."""

    def build_destination(target: MergeTarget) -> Column:
        key = when(target.accepts(), concat_ws(ID_SEPARATOR, *map(typed, target.keys)))
        destination = struct(lit(target.name).alias("table_name"), key.alias("row_key"))
        return when(target.is_fed(), destination)

    destinations = inline(array_compact(array(*map(build_destination, TARGETS))))
    routed_df = checked_df.select("batch_id", destinations)
    return routed_df.groupBy(*ROW_KEY_COLUMNS, "batch_id").agg(count("*").alias("rows"))


def _build_key_histories(
    key_counts_df: DataFrame, matched_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each key's staged row count, first and last batch ids, and pre-load state."""
    stored_df = union_target_tables(
        matched_rows,
        col("source_batch_id").alias("stored_batch_id"),
        lit(True).alias("is_stored"),
    )
    return (
        union_all([key_counts_df, stored_df])
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("batch_id").alias("first_batch_id"),
            *[
                F.max(name).alias(name)
                for name in ("batch_id", "stored_batch_id", "is_stored")
            ],
        )
    )


def _count_aggregates(is_new: Column) -> list[Column]:
    is_accepted = isnotnull("row_key")
    is_stale = is_true(col("stored_batch_id") > col("batch_id"))
    return [
        coalesce_zero(F.sum("rows")).alias("rows_staged"),
        coalesce_zero(F.sum(when(~is_accepted, col("rows")))).alias("rows_rejected"),
        count("row_key").alias("rows_clean"),
        count_if(is_accepted & is_new).alias("keys_new"),
        count_if(is_accepted & ~is_new & ~is_stale).alias("keys_updated"),
        count_if(is_stale).alias("keys_stale"),
    ]


def compute_batch_metrics(
    checked_df: DataFrame, matched_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows and keys per batch and table, as if the batches were loaded sequentially.

    ``matched_rows`` maps each table name to its pre-load rows matching the accepted keys.
    """
    key_counts_df = _count_staged_rows_by_key(checked_df)
    histories_df = _build_key_histories(key_counts_df, matched_rows).drop(
        "rows", "batch_id"
    )
    is_new = isnull("is_stored") & (col("batch_id") == col("first_batch_id"))
    batch_groups = lookup_join(key_counts_df, histories_df, ROW_KEY_COLUMNS).groupBy(
        "batch_id", "table_name"
    )
    return batch_groups.agg(*_count_aggregates(is_new))


def summarize_load(
    checked_df: DataFrame,
    matched_rows: Mapping[str, DataFrame],
    tables_after: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per target table with its load totals and post-load row count."""
    table_names = explode(lit([target.name for target in TARGETS])).alias("table_name")
    all_table_names_df = checked_df.sparkSession.range(1, numPartitions=1).select(
        table_names
    )
    published_df = union_target_tables(
        tables_after, lit(True).alias("published")
    ).select("table_name", "published")
    return (
        union_all(
            [
                _build_key_histories(
                    _count_staged_rows_by_key(checked_df), matched_rows
                ),
                published_df,
                all_table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(
            *_count_aggregates(isnull("is_stored")),
            count("published").alias("rows_after"),
        )
        .withColumnRenamed("keys_new", "keys_inserted")
        .drop("rows_clean")
    )
