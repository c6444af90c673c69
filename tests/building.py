"""Helpers for building test data and reading results. All test names and ids are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderscreen.schemas import SCHEMAS

AUCTION_START = datetime(2020, 4, 1, 7, tzinfo=UTC)


def _to_arrow_table(schema: str, rows: list[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Create a DataFrame from a schema name or DDL string. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def save_rows(path: Path, schema: str, rows: list[dict | tuple]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def save_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the directory path."""
    for name, rows in tables.items():
        save_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def save_files(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write each file at its relative path under ``folder`` and return the directory path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_auction_bids(
    procurement_id: str, bidders: str, offsets: list[float], prices: list | None = None
) -> list:
    """Build one bid per character of ``bidders``, placed ``offsets`` seconds into the auction."""
    return [
        {
            "bid_id": f"{procurement_id}-{index:05d}",
            "procurement_id": procurement_id,
            "participant_inn": bidder,
            "submitted_at": (
                None if offset is None else AUCTION_START + timedelta(seconds=offset)
            ),
            "price": Decimal(prices[index]) if prices else None,
        }
        for index, (bidder, offset) in enumerate(zip(bidders, offsets, strict=True))
    ]


def field(procurement: str, firms: Sequence[str], **columns: object) -> list:
    """Build the participation rows for one procurement, ranked in the order of ``firms``."""
    return [
        {"procurement_id": procurement, "participant_inn": inn, "rank": rank, **columns}
        for rank, inn in enumerate(firms, start=1)
    ]


def make_application(
    document: str, procurement: str, inn: str, body: str, **columns: object
) -> dict:
    """Build a ``source_documents`` row for a bidder's application."""
    entity_fields = {
        "entity_type": "procurement",
        "entity_id": procurement,
        "participant_inn": inn,
    }
    return (
        {"document_id": document, "document_type": "application", "body": body}
        | entity_fields
        | columns
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect the rows into a dictionary indexed by ``keys``, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()), key=str
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_report(report_dir: Path) -> list[dict]:
    """Read the rows of a CSV report in part-file order."""
    rows = []
    for part in sorted(report_dir.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_text_report(report_dir: Path) -> str:
    """Read a report as text, concatenating its part files in order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(report_dir.glob("part-*"))
    )


def read_json_report(report_dir: Path) -> list[dict]:
    """Read the rows of a JSON Lines report."""
    return [json.loads(line) for line in read_text_report(report_dir).splitlines()]
