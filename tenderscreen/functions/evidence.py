"""Evidence levels of sources and review statuses of indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, unix_date, when

from tenderscreen.functions.columns import ColumnOrName, as_column, is_true

# Official primary, official secondary, aggregator, unverified.
LEVELS = ("A", "B", "C", "D")
OFFICIAL_LEVELS = ("A", "B")

# The five statuses that an indicator or a link can have.
OBSERVED = "наблюдается"
NEEDS_REVIEW = "требует проверки"
REFUTED = "опровергнуто"
CONFIRMED = "подтверждено документом"
NOT_ASSESSED = "не оценено"
STATUSES = (OBSERVED, NEEDS_REVIEW, REFUTED, CONFIRMED, NOT_ASSESSED)


def validate_level(level: ColumnOrName = "evidence_level") -> Column:
    """Return the level if it is one of A to D, otherwise null."""
    level = as_column(level)
    return when(level.isin(*LEVELS), level)


def level_rank(level: ColumnOrName = "evidence_level") -> Column:
    """Return a sort key that puts the strongest evidence first and unknown levels last."""
    return coalesce(array_position(lit(list(LEVELS)), validate_level(level)), lit(5))


def is_official(level: ColumnOrName = "evidence_level") -> Column:
    """Check whether the source is official; never null."""
    return is_true(as_column(level).isin(*OFFICIAL_LEVELS))


def not_refuted(status: ColumnOrName = "status") -> Column:
    """Check that a link or indicator has not been refuted; true for a null status."""
    return ~is_true(as_column(status) == REFUTED)


def latest_first_key(date: ColumnOrName) -> Column:
    """Return an ascending sort key that puts the latest date first and nulls last."""
    return coalesce(-unix_date(date).cast("long"), lit(2**32))
