"""Column helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

ColumnOrName = Column | str

ID_SEPARATOR = "__"


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given a column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count from an outer join with zero. Never use this on amounts."""
    return coalesce(count, lit(0))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the literal or column for the key in ``mapping``; null for unknown keys."""
    return coalesce(
        *[when(as_column(key) == name, value) for name, value in mapping.items()]
    )


def sorted_set(column: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into an array in code point order."""
    return sort_array(collect_set(column))


def pair_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Build an order-independent key for a pair of ids; null if either id is null."""
    key = concat_ws(ID_SEPARATOR, least(first, second), greatest(first, second))
    return when(isnotnull(first) & isnotnull(second), key)


def ordered_pair(first: ColumnOrName, second: ColumnOrName) -> list[Column]:
    """Return two tax ids as the columns ``inn_a`` and ``inn_b``, in ascending order."""
    return [least(first, second).alias("inn_a"), greatest(first, second).alias("inn_b")]


def explode_parties(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Explode two ids to one row per distinct non-null id, turning an OR join into an equi-join."""
    return explode(array_distinct(array_compact(array(first, second))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``; empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
