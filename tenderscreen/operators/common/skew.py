"""Utilities for detecting hot keys and handling data skew in joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tenderscreen.session import apply_default_setting, materialize, get_task_count

HOT_ROWS_SETTING = "spark.tenderscreen.hotGroupRows"
TILE_ROWS_SETTING = "spark.tenderscreen.tileRows"


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to sort in a single task."""
    return int(spark.conf.get(HOT_ROWS_SETTING, "100000"))


def get_tile_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to compare pairwise or resample in one task."""
    return int(spark.conf.get(TILE_ROWS_SETTING, "1000"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append a null row so that aggregates exist even for empty input.

    The added ``present`` column is false for this row and true for all others.
    """
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("present")
    )
    return union_all([df.withColumn("present", lit(True)), null_row_df])


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and the next step does not rely on the join's partitioning. A join to aggregates on
    the same key meets neither condition. Joining on null-safe equality gives the join its own
    partitioning, so the hot key is always split. Spark still broadcasts a side that it measures
    to be small. Also enables ``forceOptimizeSkewedJoin`` on the session, unless already
    configured, so that skewed partitions are split even at the cost of an extra shuffle.
    """
    apply_default_setting(df.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin")
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        lookup_df = lookup_df.filter(reduce(and_, map(isnotnull, keys)))
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add group aggregates to each row, using map-side aggregation instead of a window."""
    totals_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return lookup_join(df, totals_df, keys, match_nulls=True)


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for a single task. Evaluates to false if there are none.

    The groups are stored in a DataFrame, which Spark broadcasts only if it measures it to be small.
    """

    keys: Sequence[str]
    sizes: DataFrame | None = None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], above: int | None = None
    ) -> HotGroups:
        """Find groups whose row count exceeds the threshold, reading only the key columns."""
        counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
        hot_df = counts_df.filter(
            col("_rows") > (above or get_hot_group_rows(df.sparkSession))
        )
        return cls(keys) if hot_df.isEmpty() else cls(keys, materialize(hot_df))

    @classmethod
    def crowded(cls, df: DataFrame, keys: Sequence[str]) -> HotGroups:
        """Find groups above the tile size, which are too large for superlinear operations."""
        return cls.find(df, keys, get_tile_rows(df.sparkSession))

    def subgroups(self, df: DataFrame, keys: Sequence[str]) -> HotGroups:
        """Find subgroups of the hot groups that still exceed the tile size under finer keys."""
        return self.crowded(self.inside(df), keys) if self else HotGroups(keys)

    def __bool__(self) -> bool:
        return self.sizes is not None

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows in hot groups, with the group size in ``_rows``."""
        return lookup_join(df, self.sizes, self.keys, "inner", match_nulls=True)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not in a hot group."""
        return (
            lookup_join(df, self.sizes, self.keys, "left_anti", match_nulls=True)
            if self
            else df
        )

    def together(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys if no group is hot, so that later steps avoid a shuffle."""
        return (
            df if self else df.repartition(get_task_count(df.sparkSession), *self.keys)
        )

    def with_totals(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Apply :func:`with_totals` on the keys, or a single-pass window if no group is hot."""
        if self:
            return with_totals(df, self.keys, **aggs)
        window = Window.partitionBy(*self.keys)
        return df.withColumns({name: expr.over(window) for name, expr in aggs.items()})

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join on the keys, using :func:`lookup_join` if any group is hot.

        Otherwise use a regular join, which can reuse an existing shuffle.
        """
        if self:
            return lookup_join(df, lookup_df, self.keys, how)
        return df.join(lookup_df, list(self.keys), how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_groups: HotGroups
) -> DataFrame:
    """Perform an inner equi-join on keys that may be skewed on both sides.

    Each hot group is salted into a square grid of tiles. Left records are replicated across one
    grid row and right records across one grid column, so each pair matches in exactly one tile.
    """
    unsalted_df = hot_groups.outside(left).join(hot_groups.outside(right), list(keys))
    if not hot_groups:
        return unsalted_df

    spark = left.sparkSession
    num_tasks = get_task_count(spark)
    # Use up to 16 tiles per task so that hash partitioning balances the load.
    grid_size = 4 * least(
        ceil(col("_rows") / get_tile_rows(spark)), lit(math.isqrt(num_tasks))
    )
    tile_keys = [*keys, "_tile_row", "_tile_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            hot_groups.inside(df)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), grid_size))
            .withColumn(replica_col, explode(sequence(lit(0), grid_size - 1)))
            .drop("_rows")
            .repartition(num_tasks, *tile_keys)
        )

    salted_left = salt_and_replicate(left, "_tile_row", "_tile_column")
    salted_right = salt_and_replicate(right, "_tile_column", "_tile_row")
    return unsalted_df.unionByName(
        salted_left.join(salted_right, tile_keys).drop("_tile_row", "_tile_column")
    )
