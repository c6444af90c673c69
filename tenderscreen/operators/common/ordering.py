"""Skew-tolerant window functions, ranks and exact quantiles.

A Spark window sorts each group in a single task. :func:`with_window_measures` does that for regular
groups only. A hot group is range-partitioned into slices, each slice is windowed independently, and
the contribution of earlier slices is carried over from a small table of per-slice aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    percentile,
    posexplode,
    rank,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tenderscreen.functions.columns import ColumnOrName
from tenderscreen.functions.times import floor_div
from tenderscreen.operators.common.skew import (
    HotGroups,
    get_hot_group_rows,
    lookup_join,
)
from tenderscreen.session import materialize, get_task_count

QUARTILES = {"q1_pct": 0.25, "median_pct": 0.5, "q3_pct": 0.75}

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can also be evaluated across the slices of a group."""

    over: Callable[[WindowSpec], Column]
    """Evaluate the function over a single ordered window."""
    summary: Callable[[Column], Column]
    """Build the partial aggregate of a slice, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the partial aggregates of the other slices."""
    resume: Callable[[WindowSpec, Column], Column]
    """Evaluate the function within a slice, given its carry-over value."""


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


def _cumulative_measure(
    aggregate: Callable, combine: Callable, column: ColumnOrName
) -> WindowMeasure:
    def over(window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(_START, 0))

    return WindowMeasure(
        over,
        summary=lambda _: aggregate(column),
        carry=lambda summary, slice_window: aggregate(summary).over(
            slice_window.rowsBetween(_START, -1)
        ),
        resume=lambda window, carry: combine(over(window), carry),
    )


def running_sum(column: ColumnOrName) -> WindowMeasure:
    """Return the cumulative sum, including the current row."""
    return _cumulative_measure(F.sum, _null_safe_add, column)


def running_min(column: ColumnOrName) -> WindowMeasure:
    """Return the cumulative minimum, including the current row."""
    return _cumulative_measure(F.min, least, column)


def running_max(column: ColumnOrName) -> WindowMeasure:
    """Return the cumulative maximum, including the current row."""
    return _cumulative_measure(F.max, greatest, column)


def running_row_number() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def _whole_group_measure(aggregate: Callable, column: ColumnOrName) -> WindowMeasure:
    def aggregate_group(values: ColumnOrName, window: WindowSpec) -> Column:
        return aggregate(values).over(window.rowsBetween(_START, _END))

    return WindowMeasure(
        over=lambda window: aggregate_group(column, window),
        summary=lambda _: aggregate(column),
        carry=aggregate_group,
        resume=lambda _, carry: carry,
    )


def group_sum(column: ColumnOrName) -> WindowMeasure:
    """Return the sum over the whole group."""
    return _whole_group_measure(F.sum, column)


def group_max(column: ColumnOrName) -> WindowMeasure:
    """Return the maximum over the whole group."""
    return _whole_group_measure(F.max, column)


def group_size() -> WindowMeasure:
    """Return the row count of the whole group."""
    return group_sum(lit(1))


def _offset_measure(
    shift: Callable, boundary_agg: Callable, column: ColumnOrName
) -> WindowMeasure:
    def resume(window: WindowSpec, carry: Column) -> Column:
        return coalesce(shift(array(column)).over(window), array(carry))[0]

    return WindowMeasure(
        over=lambda window: shift(column).over(window),
        summary=lambda sort_key: boundary_agg(column, sort_key),
        carry=lambda summary, slice_window: shift(summary).over(slice_window),
        resume=resume,
    )


def lag_value(column: ColumnOrName) -> WindowMeasure:
    """Return the previous row's value, or null for the first row."""
    return _offset_measure(lag, max_by, column)


def lead_value(column: ColumnOrName) -> WindowMeasure:
    """Return the next row's value, or null for the last row."""
    return _offset_measure(lead, min_by, column)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_groups: HotGroups | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    With no keys, the whole table is one group. Detecting hot groups evaluates ``df``; to avoid
    that, pass ``hot_groups`` from a cheaper table, keyed by all or some of ``keys``.
    """
    if not keys:
        single_group_df = df.withColumn("_group", lit(0))
        return with_sliced_window_measures(
            single_group_df, ["_group"], order_by, **measures
        ).drop("_group")
    hot_groups = HotGroups.find(df, keys) if hot_groups is None else hot_groups
    window = Window.partitionBy(*keys).orderBy(*order_by)
    regular_df = hot_groups.outside(df).withColumns(
        {name: m.over(window) for name, m in measures.items()}
    )
    if not hot_groups:
        return regular_df
    hot_df = with_sliced_window_measures(
        hot_groups.inside(df).drop("_rows"), keys, order_by, **measures
    )
    return regular_df.unionByName(hot_df)


def with_sliced_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like :func:`with_window_measures`, for a table whose groups are all expected to be large."""
    # Range boundaries are sampled, so materialize the slice ids to keep them stable across reads.
    num_partitions = get_task_count(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    carry_measures = {f"_carry_{name}": measure for name, measure in measures.items()}

    # Only groups spanning several slices need a carry, so at most two rows per slice are broadcast.
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(
            *[
                m.summary(struct(*order_by)).alias(name)
                for name, m in carry_measures.items()
            ]
        )
        .withColumns(
            {
                name: m.carry(col(name), slice_window)
                for name, m in carry_measures.items()
            }
        )
        .withColumn("_slices", group_size().over(slice_window))
        .filter(col("_slices") > 1)
    )

    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    is_single_slice = col("_slices").isNull()
    measure_columns = {
        name: when(is_single_slice, m.over(window)).otherwise(
            m.resume(window, col(f"_carry_{name}"))
        )
        for name, m in measures.items()
    }
    joined = lookup_join(sliced, broadcast(carry_df), slice_keys, match_nulls=True)
    windowed = joined.repartitionById(num_partitions, "_slice").withColumns(
        measure_columns
    )
    return windowed.drop("_slice", "_slices", *carry_measures)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    hot_groups: HotGroups,
    lowest: str,
    highest: str,
) -> DataFrame:
    """Add each value's minimum and maximum rank in its group as ``lowest`` and ``highest``.

    Hot groups are ranked by their distinct values, so large numbers of ties do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    regular_df = hot_groups.outside(df).withColumns(
        {lowest: rank().over(window).cast("long"), highest: count("*").over(window)}
    )
    if not hot_groups:
        return regular_df
    hot_df = materialize(hot_groups.inside(df).drop("_rows"))
    value_counts = hot_df.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    ranks = with_sliced_window_measures(
        value_counts, keys, [value_col], **{highest: running_sum("_ties")}
    )
    ranks = ranks.withColumn(lowest, col(highest) - col("_ties") + 1).drop("_ties")
    return regular_df.unionByName(
        lookup_join(hot_df, ranks, [*keys, value_col], match_nulls=True)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, skipping nulls and all-null groups.

    Spark's ``percentile`` buffers a group's values in a single task, so hot groups instead use
    cumulative counts to select only the values on either side of each quantile.
    """
    values = df.select(*keys, value_col).filter(isnotnull(value_col))
    hot_groups = HotGroups.find(values, keys) if hot_groups is None else hot_groups
    percentiles = percentile(value_col, list(quantiles.values()))
    regular_df = (
        hot_groups.outside(values)
        .groupBy(*keys)
        .agg(*[percentiles[index].alias(name) for index, name in enumerate(quantiles)])
    )
    if not hot_groups:
        return regular_df

    value_counts = (
        hot_groups.inside(values)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_ties"))
    )
    cumulative_counts = with_sliced_window_measures(
        value_counts,
        keys,
        [value_col],
        _seen=running_sum("_ties"),
        _size=group_sum("_ties"),
    )
    quantile_aggs = [
        quantile_from_cumulative_counts(value_col, "_seen", "_size", q).alias(n)
        for n, q in quantiles.items()
    ]
    return regular_df.unionByName(cumulative_counts.groupBy(*keys).agg(*quantile_aggs))


def quantile_from_cumulative_counts(
    value_col: str, cumulative_col: str, total_col: str, quantile: float
) -> Column:
    """Build an aggregate that interpolates a quantile from cumulative and total value counts."""
    position = (col(total_col) - 1) * quantile
    lower = F.min(
        when(col(cumulative_col) > greatest(floor(position), lit(0)), col(value_col))
    )
    upper = F.min(when(col(cumulative_col) > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    bounds: tuple[Column, Column, Column],
    **values: Column,
) -> DataFrame:
    """Add to each row the sums of ``values`` over the other rows of its group within its range.

    ``bounds`` holds the row's lower bound, own position and upper bound; both bounds are inclusive.
    Avoids a self-join by taking the difference of a running sum at the two bounds.
    """
    is_lower, is_current, is_upper = (
        col("_mark") == event_type for event_type in range(3)
    )
    events = df.select("*", posexplode(array(*bounds)).alias("_mark", "_place"))
    running_sums = {
        name: running_sum(when(is_current, value).otherwise(0))
        for name, value in values.items()
    }
    windowed = with_window_measures(
        events,
        keys,
        ["_place", "_mark", row_id],
        HotGroups.find(df, keys),
        **running_sums,
    )
    range_sums = [
        F.sum(
            when(is_upper, col(name)).when(is_lower, -col(name)).otherwise(-value)
        ).alias(name)
        for name, value in values.items()
    ]
    return windowed.groupBy(*df.columns).agg(*range_sums)


def collect_sorted(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Collect the values of a group of bounded size into an array sorted by ``order_by``."""
    pairs = named_struct(lit("order"), order_by, lit("value"), value)
    return sort_array(collect_list(pairs))["value"]


def concat_ordered_text(
    df: DataFrame, keys: Sequence[str], position_col: str, text_col: str, separator: str
) -> DataFrame:
    """Concatenate each group's strings into ``text`` and return their count as ``parts``.

    Strings are ordered by ``position_col``, a number that must be unique within the group. Bounded
    chunks are concatenated in parallel first, so the final aggregation only merges whole chunks.
    """
    chunk_id = floor_div(position_col, get_hot_group_rows(df.sparkSession)).alias(
        "stretch"
    )
    chunks = df.groupBy(*keys, chunk_id).agg(
        array_join(collect_sorted(text_col, position_col), separator).alias("text"),
        count("*").alias("parts"),
    )
    return chunks.groupBy(*keys).agg(
        array_join(collect_sorted("text", "stretch"), separator).alias("text"),
        F.sum("parts").alias("parts"),
    )
