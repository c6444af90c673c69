"""Price arithmetic. Nothing is clamped or silently rounded, and division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tenderscreen.functions.columns import ColumnOrName, as_column


def ratio(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` as a double."""
    return try_divide(as_column(part).cast("double"), as_column(total).cast("double"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(as_column(part) * 100, total)


def reduction_pct(start_price: ColumnOrName, final_price: ColumnOrName) -> Column:
    """Return the reduction as a percentage of the starting price; negative for an increase."""
    return percent(as_column(start_price) - as_column(final_price), start_price)


def rounded_reduction_pct(
    start_price: ColumnOrName, final_price: ColumnOrName
) -> Column:
    """Return :func:`reduction_pct` to two decimal places, rounding half away from zero.

    Expects a positive starting price. Rounding uses decimal arithmetic so that ties are exact.
    """
    start_price = as_column(start_price)
    reduction = start_price - as_column(final_price)
    numerator = F.abs(reduction) * 20_000 + start_price
    basis_points = (numerator - numerator % (start_price * 2)) / (start_price * 2)
    return (
        when(reduction < 0, -basis_points).otherwise(basis_points).cast("double") / 100
    )
