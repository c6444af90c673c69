"""Deduplicate rows by key. All variants aggregate map-side to avoid shuffling every duplicate."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from tenderscreen.functions.columns import ColumnOrName


def _dedup_by_order(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` with nulls first."""
    return _dedup_by_order(min_by, df, keys, order_by)


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first."""
    return _dedup_by_order(max_by, df, keys, order_by)


def dedup_exact(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``subset`` with their row counts in ``copies``."""
    return df.groupBy(*subset).agg(count("*").alias("copies"))
