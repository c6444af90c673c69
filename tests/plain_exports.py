"""Read exports with the standard library, as a reference implementation for the Spark readers."""

from __future__ import annotations

import csv
import io
import json
from xml.etree import ElementTree

from tenderscreen.schemas import EXPORT_KEYS
from tests.building import read_table_rows


def read_export_versions(data_dir: str) -> list[dict]:
    """Return all versions of all export files, in ingestion order."""
    files = sorted(
        read_table_rows(data_dir, "raw_files"), key=lambda file: file["file_id"]
    )
    suffixes = (".csv", ".json", ".xml")
    return [
        f
        for f in files
        if f["path"].startswith("exports/") and f["path"].lower().endswith(suffixes)
    ]


def get_latest_exports(versions: list[dict]) -> dict[str, dict]:
    """Return the latest version of each export, keyed by path."""
    return {file["path"]: file for file in versions}


def parse_export_records(file: dict) -> list[dict] | None:
    """Parse an export into records, or return None if it is unrecognized, empty or malformed."""
    key_column = EXPORT_KEYS.get(file["path"].split("/")[1])
    text = file["content"].removeprefix("\ufeff")
    if not key_column or not text:
        return None
    try:
        if file["path"].lower().endswith(".json"):
            return json.loads(text)
        if file["path"].lower().endswith(".xml"):
            return [
                {field.tag: field.text for field in row}
                for row in ElementTree.fromstring(text)
            ]
        reader = csv.DictReader(io.StringIO(text, newline=""), strict=True)
        return list(reader) if key_column in reader.fieldnames else None
    except (ValueError, ElementTree.ParseError, csv.Error):
        return None
