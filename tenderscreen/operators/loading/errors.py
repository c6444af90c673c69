"""Load error logging: record rejected rows and unparseable amounts and dates."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tenderscreen.functions.cleaning import is_blank
from tenderscreen.functions.columns import map_lookup
from tenderscreen.operators.loading.cleaning import AMOUNT_FIELDS, DATE_FIELDS, typed
from tenderscreen.operators.loading.merge import TARGETS, has_valid_key
from tenderscreen.schemas import EXPORT_KEYS

ERROR_KEY = ["batch_id", "row_id", "field_name"]
ERROR_MESSAGES = {
    "BAD_KEY": "is blank, so the row cannot be identified",
    "BAD_INN": "does not have the 10 or 12 digits of a tax id",
    "ORPHAN": "refers to nothing that was loaded when the row arrived",
    "BAD_AMOUNT": "cannot be read as an amount",
    "BAD_DATE": "cannot be read as a date",
}


def _validation_rules() -> Iterator[tuple[str, str, Column]]:
    """Yield the field name, error code and failure condition of each validation rule."""
    for entity, key in EXPORT_KEYS.items():
        code = "BAD_INN" if entity == "participants" else "BAD_KEY"
        yield key, code, (col("entity") == entity) & ~has_valid_key(entity)
    for target in TARGETS:
        for field in target.references:
            yield field, "ORPHAN", target.is_fed() & target.is_orphan(field)
        for field in target.fields:
            if field in AMOUNT_FIELDS or field in DATE_FIELDS:
                code = "BAD_AMOUNT" if field in AMOUNT_FIELDS else "BAD_DATE"
                yield field, code, target.is_fed() & ~is_blank(field) & typed(
                    field
                ).isNull()


def build_error_records(checked_df: DataFrame, now: datetime) -> DataFrame:
    """Return one classified error per staged row and invalid field, with the raw payload."""
    error_structs = [
        when(
            is_invalid,
            struct(
                lit(field).alias("field_name"),
                lit(code).alias("error_code"),
                col(field).alias("raw_value"),
            ),
        )
        for field, code, is_invalid in _validation_rules()
    ]
    raw_key = map_lookup(
        "entity", {entity: col(key) for entity, key in EXPORT_KEYS.items()}
    )
    problem_class = (
        when(is_blank("raw_value"), "missing_value")
        .when(col("error_code") == "ORPHAN", "missing_document")
        .otherwise("bad_format")
    )
    return checked_df.select("*", inline(array_compact(array(*error_structs)))).select(
        "row_id",
        "field_name",
        "batch_id",
        "entity",
        "error_code",
        problem_class.alias("problem_class"),
        "raw_value",
        concat_ws(" ", "field_name", map_lookup("error_code", ERROR_MESSAGES)).alias(
            "error_message"
        ),
        raw_key.alias("raw_key"),
        "raw_payload",
        lit(now).alias("created_at"),
    )


def filter_unlogged_errors(errors_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return only the errors not yet logged, so that reruns are idempotent."""
    return errors_df.join(log_df, ERROR_KEY, "left_anti").select(*errors_df.columns)


def build_error_report(log_df: DataFrame) -> DataFrame:
    """Return the logged errors, newest first."""
    return log_df.orderBy(
        desc("created_at"), desc("batch_id"), desc("row_id"), "field_name"
    )
