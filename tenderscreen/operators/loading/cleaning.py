"""DataFrame cleaning: parse string columns into typed ones, with null for unparseable values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenderscreen.functions.cleaning import (
    to_amount,
    to_count,
    to_day,
    to_digits,
    to_flag,
    to_instant,
    to_text,
)
from tenderscreen.functions.text import collapse_spaces
from tenderscreen.schemas import STAGED_FIELDS
from tenderscreen.sources.flat_files import require_columns

FieldParser = Callable[[str], Column]

AMOUNT_FIELDS = ("nmck", "final_price", "contract_price", "price")
DATE_FIELDS = {
    "published_at": to_instant,
    "submitted_at": to_instant,
    "contract_date": to_day,
}

# Parser for each export field. Unlisted fields are parsed as plain text.
FIELD_PARSERS: dict[str, FieldParser] = {
    **dict.fromkeys(
        ("customer_inn", "participant_inn", "supplier_inn", "ogrn"), to_digits
    ),
    **dict.fromkeys(AMOUNT_FIELDS, to_amount),
    **dict.fromkeys(("rank", "step_number"), to_count),
    **DATE_FIELDS,
    "admitted": to_flag,
}


@cache
def _read(field: str) -> Column:
    return FIELD_PARSERS.get(field, to_text)(field)


def with_typed_values(
    staged_df: DataFrame, fields: Iterable[str] = STAGED_FIELDS
) -> DataFrame:
    """Parse the fields once into the columns referenced by :func:`typed`, keeping the raw ones."""
    return staged_df.withColumns({f"typed_{field}": _read(field) for field in fields})


@cache
def typed(field: str) -> Column:
    """Return the column holding the parsed value of a staged field."""
    return col(f"typed_{field}")


def select_staged_columns(df: DataFrame) -> DataFrame:
    """Select the original staging columns, dropping those added by parsing and validation."""
    return df.select(
        "row_id", "batch_id", "entity", "source_query", *STAGED_FIELDS, "raw_payload"
    )


def clean_fields(
    df: DataFrame,
    fields: Iterable[str],
    parsers: Mapping[str, FieldParser] = FIELD_PARSERS,
) -> DataFrame:
    """Replace string columns with parsed ids, amounts, flags, counts, times or trimmed text.

    Pass ``parsers`` for a table whose column names differ from the export field names.
    """
    return df.withColumns(
        {field: parsers.get(field, to_text)(field) for field in fields}
    )


def clean_names(df: DataFrame, *names: str) -> DataFrame:
    """Add a whitespace-normalized ``clean_<name>`` for each column, keeping the original."""
    return df.withColumns({f"clean_{name}": collapse_spaces(name) for name in names})


def filter_complete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Raise ``ValueError`` if no rows remain."""
    complete_df = require_columns(df, required_columns).dropna(
        subset=list(required_columns)
    )
    if complete_df.isEmpty():
        raise ValueError(
            f"No row has a readable value in each of: {', '.join(required_columns)}"
        )
    return complete_df
