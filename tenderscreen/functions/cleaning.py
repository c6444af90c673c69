"""Parse exported strings into typed values. Invalid input becomes null, never zero or a guess."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

from tenderscreen.functions.columns import ColumnOrName, as_column, is_true
from tenderscreen.schemas import MONEY_TYPE

# Boolean literals used in the source exports.
TRUE_VALUES = ("true", "да", "1")
FALSE_VALUES = ("false", "нет", "0")

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def matches(column: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")


def to_text(column: ColumnOrName) -> Column:
    """Trim spaces (not tabs) and convert empty strings to null."""
    return nullif(trim(column), lit(""))


def is_blank(column: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return ~is_true(trim(column) != "")


def to_digits(column: ColumnOrName) -> Column:
    """Extract the ASCII digits of a tax id or registration number, preserving leading zeros."""
    return nullif(regexp_replace(column, "[^0-9]+", ""), lit(""))


def is_inn(column: ColumnOrName) -> Column:
    """Check whether the string is a tax id (INN): 10 digits for a company, 12 for a person."""
    return is_true(matches(column, "[0-9]{10}|[0-9]{12}"))


def to_amount(column: ColumnOrName) -> Column:
    """Parse an unsigned amount, rounded to cents. Allows spaces and a decimal comma or point."""
    text = translate(column, ", ", ".")
    return when(matches(text, r"[0-9]+(?:\.[0-9]+)?"), text.try_cast(MONEY_TYPE))


def to_flag(column: ColumnOrName) -> Column:
    """Parse a boolean from one of the known literals, ignoring case."""
    text = lower(trim(column))
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def to_count(column: ColumnOrName) -> Column:
    """Parse an integer from a digits-only string."""
    text = trim(column)
    return when(matches(text, "[0-9]+"), text.try_cast("int"))


def _normalize_date_format(column: ColumnOrName) -> Column:
    return regexp_replace(
        trim(column), r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1"
    )


def to_day(column: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format."""
    return regexp_extract(_normalize_date_format(column), rf"\A{_DATE}\z", 0).try_cast(
        "date"
    )


def to_instant(column: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse a timestamp: a date as in :func:`to_day` with an optional time, fraction and offset.

    Values without an offset are interpreted in ``zone``, regardless of the session time zone.
    """
    text = regexp_extract(
        _normalize_date_format(column), rf"\A{_DATE}(?:{_TIME}{_OFFSET}?)?\z", 0
    )
    text = regexp_replace(text, rf"\A{_DATE}\z", "$0 00:00:00")
    return regexp_replace(text, rf"\A{_DATE}{_TIME}\z", f"$0 {zone}").try_cast(
        "timestamp"
    )
