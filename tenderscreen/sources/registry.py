"""Read saved API responses from the contract registry.

Responses are stored at ``api/<supplier INN>/<law>/<download>/<page>`` and contain either a plain
list of records or an envelope with a status, the totals reported by the registry, and the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tenderscreen.functions.columns import is_true
from tenderscreen.schemas import MONEY_TYPE
from tenderscreen.session import materialize, get_task_count

RESPONSES_FOLDER = "api"
PAGE_NAME_DIGITS = 20
REGISTRY_NUMBER_COLUMN = "contract_registry_number"

# Maps each flat column to its source field in the nested record.
SCALAR_FIELDS = {
    REGISTRY_NUMBER_COLUMN: "РегНомер",
    "eis_url": "СтрЕИС",
    "date_signed": "Дата",
    "execution_date": "ДатаИсп",
    "price_rub": "Цена",
    "region_code": "РегионКод",
}
CUSTOMER_JSON_KEY = "Заказ"
CUSTOMER_FIELDS = {
    "customer_inn": "ИНН",
    "customer_kpp": "КПП",
    "customer_short_name": "НаимСокр",
    "customer_full_name": "НаимПолн",
}
# Array fields of a record, each with its candidate item name fields in priority order.
LIST_FIELDS = {
    "suppliers": ("Постав", ["НаимПолн", "НаимСокр", "ФИО"]),
    "objects": ("Объекты", ["Наим"]),
}
FLAT_COLUMNS = [*SCALAR_FIELDS, *CUSTOMER_FIELDS, *LIST_FIELDS]


def _string_fields_ddl(names: list[str]) -> str:
    return ", ".join(f"`{name}` STRING" for name in names)


RECORD_SCHEMA = f"""STRUCT<
    {_string_fields_ddl([*SCALAR_FIELDS.values(), *FLAT_COLUMNS])},
    `{CUSTOMER_JSON_KEY}` STRUCT<{_string_fields_ddl([*CUSTOMER_FIELDS.values()])}>,
    {", ".join(f"`{n}` ARRAY<STRUCT<{_string_fields_ddl(names)}>>" for n, names in LIST_FIELDS.values())}
>"""
ENVELOPE_SCHEMA = """STRUCT<
    meta STRUCT<status STRING, message STRING>,
    data STRUCT<`СтрВсего` STRING, `ЗапВсего` STRING>
>"""


def _first_non_empty(*cols: Column) -> Column:
    return coalesce(*[when(col != "", col) for col in cols], lit(""))


def _concat_item_names(items: Column, name_fields: list[str]) -> Column:
    return array_join(
        transform(
            items, lambda item: _first_non_empty(*[item[f] for f in name_fields])
        ),
        "; ",
    )


def flatten_contract(record: Column) -> Column:
    """Flatten a nested record into a struct. Records that are already flat are passed through.

    Missing strings and unnamed array items become empty strings; a missing price is null.
    """
    nested = {name: record[field] for name, field in SCALAR_FIELDS.items()}
    nested |= {
        name: record[CUSTOMER_JSON_KEY][field]
        for name, field in CUSTOMER_FIELDS.items()
    }
    nested |= {
        name: _concat_item_names(record[f], names)
        for name, (f, names) in LIST_FIELDS.items()
    }
    is_flat = ~is_true(nested[REGISTRY_NUMBER_COLUMN] != "") & is_true(
        record[REGISTRY_NUMBER_COLUMN] != ""
    )

    def build_column(name: str) -> Column:
        value = when(is_flat, record[name]).otherwise(nested[name])
        return (
            value.try_cast(MONEY_TYPE)
            if name == "price_rub"
            else coalesce(value, lit(""))
        )

    return struct(*[build_column(name).alias(name) for name in FLAT_COLUMNS])


def read_saved_contract_pages(contracts_df: DataFrame, pages_dir: str) -> DataFrame:
    """Read the contracts' saved HTML pages from a directory, using ``source_documents`` columns.

    Each file name is a prefix of the hex SHA-256 of the page URL, followed by ``.html``.
    """
    reader = contracts_df.sparkSession.read.format("binaryFile").option(
        "pathGlobFilter", "*.html"
    )
    pages_df = reader.load(pages_dir).select(
        substring_index("path", "/", -1).alias("document_id"),
        F.col("modificationTime").alias("downloaded_at"),
        make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    file_name = concat(
        substring(sha2("eis_url", 256), 1, PAGE_NAME_DIGITS), lit(".html")
    )
    urls_df = contracts_df.select(
        F.col("eis_url").alias("url"), file_name.alias("document_id")
    )
    return pages_df.join(urls_df.distinct(), "document_id")


def download_folder() -> Column:
    """Return the parent directory of a response's ``path``, which holds one download's pages."""
    return regexp_replace("path", r"/[^/]*\z", "")


def is_download_page() -> Column:
    """Check whether ``path`` has the five segments expected of a download page."""
    return size(split("path", "/")) == 5
