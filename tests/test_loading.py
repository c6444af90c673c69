"""End-to-end load tests: merge rules, idempotency, logging and the data quality gate."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from tenderscreen.plans import expand_includes, loading, quality
from tenderscreen.schemas import STAGED_FIELDS
from tenderscreen.sources.warehouse import Warehouse
from tests.building import (
    collect_by_key,
    save_files,
    save_tables,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql
from tests.plain_exports import (
    get_latest_exports,
    read_export_versions,
    parse_export_records,
)

FIRM, NEW_FIRM = "0000000001", "000000000002"
OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)
TABLES = ("procurements", "participants", "participations", "contracts", "bids")

STAGED_RECORDS = [
    (
        6,
        "procurements",
        {"procurement_id": " p1 ", "subject": " ", "nmck": "1 234,505"},
    ),
    (4, "procurements", {"procurement_id": "p2", "subject": "too late"}),
    (7, "procurements", {"procurement_id": "p3", "subject": "first"}),
    (
        7,
        "procurements",
        {"procurement_id": "p3", "subject": "second", "published_at": "31.02.2021"},
    ),
    (6, "procurements", {"procurement_id": "p3", "subject": "older batch"}),
    (
        6,
        "participants",
        {"participant_inn": "00-0000 0001", "ogrn": "№ 05", "procurement_id": "p3"},
    ),
    (6, "participants", {"participant_inn": NEW_FIRM, "procurement_id": "nowhere"}),
    (6, "participants", {"participant_inn": "123", "procurement_id": "p1"}),
    (6, "contracts", {"contract_id": "absent"}),
    (6, "contracts", {"contract_id": "blank", "procurement_id": " "}),
    (
        6,
        "bids",
        {
            "bid_id": "b",
            "procurement_id": "p3",
            "participant_inn": NEW_FIRM,
            "price": "-5",
        },
    ),
    (7, "bids", {"bid_id": "b", "procurement_id": "nowhere", "participant_inn": FIRM}),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load the same rows twice and return the warehouse snapshot after each run."""
    base_dir = tmp_path_factory.mktemp("load")
    old_metadata = {
        "source_batch_id": 5,
        "updated_at": OLD_TIMESTAMP,
        "source_document_id": "old",
    }
    data_dir = save_tables(
        base_dir / "data",
        procurements=[
            {
                "procurement_id": key,
                "subject": "stored",
                "platform": "A",
                **old_metadata,
            }
            for key in ("p1", "p2")
        ],
        participants=[
            {"participant_inn": FIRM, "participant_name": "ООО Пример", **old_metadata}
        ],
        staged_rows=[
            {
                "row_id": row_id,
                "batch_id": batch_id,
                "entity": entity,
                "raw_payload": "{}",
                **fields,
            }
            for row_id, (batch_id, entity, fields) in enumerate(STAGED_RECORDS)
        ],
    )
    snapshots = []
    for _ in range(2):
        loading.export_load(spark, data_dir, str(base_dir / "out"))
        snapshots.append(Warehouse.open(spark, str(base_dir / "out")))
    return snapshots


def test_upsert_applies_latest_row_and_preserves_unmapped_columns(loaded):
    rows = collect_by_key(loaded[0]["procurements"], "procurement_id")
    assert {key: row["subject"] for key, row in rows.items()} == {
        "p1": None,
        "p2": "stored",
        "p3": "second",
    }
    assert (rows["p1"]["nmck"], rows["p1"]["platform"]) == (Decimal("1234.51"), "A")
    assert rows["p1"]["updated_at"] > rows["p2"]["updated_at"] == OLD_TIMESTAMP


def test_participant_upsert_does_not_overwrite_attributes_with_nulls(loaded):
    columns = ("participant_inn", "participant_name", "ogrn", "source_document_id")
    expected = [(NEW_FIRM, None, None, None), (FIRM, "ООО Пример", "05", None)]
    assert collect_sorted_tuples(loaded[0]["participants"], *columns) == expected


def test_load_enforces_referential_integrity(loaded):
    assert collect_sorted_tuples(
        loaded[0]["participations"], "procurement_id", "participant_inn"
    ) == [("p3", FIRM)]
    assert collect_sorted_tuples(loaded[0]["contracts"], "contract_id") == [("absent",)]
    assert collect_sorted_tuples(
        loaded[0]["bids"], "procurement_id", "price", "source_batch_id"
    ) == [("p3", None, 6)]


def test_each_error_is_logged_once_with_raw_payload(loaded):
    expected = [
        ("123", "BAD_INN", "bad_format", "{}"),
        (NEW_FIRM, "ORPHAN", "missing_document", "{}"),
        ("b", "BAD_AMOUNT", "bad_format", "{}"),
        ("b", "ORPHAN", "missing_document", "{}"),
        ("blank", "ORPHAN", "missing_value", "{}"),
        ("p3", "BAD_DATE", "bad_format", "{}"),
    ]
    for snapshot in loaded:
        errors = collect_sorted_tuples(
            snapshot["load_errors"],
            "raw_key",
            "error_code",
            "problem_class",
            "raw_payload",
        )
        assert errors == sorted(expected, key=str)


def test_rerun_is_idempotent_and_recorded_in_load_metrics(loaded):
    first, second = loaded
    for name in TABLES:
        assert collect_sorted_tuples(
            second[name].drop("updated_at")
        ) == collect_sorted_tuples(first[name].drop("updated_at"))
    assert (
        second["load_metrics"].select("run_at", "job_version").distinct().count() == 2
    )


def test_folder_load_matches_load_of_staged_records(spark, medium_dir, tmp_path):
    batch_id_offset = 10**9  # Makes the staged batches newer than any existing batch.
    staged_rows = [
        {field: record.get(field) or None for field in STAGED_FIELDS}
        | {"batch_id": batch_id_offset + file["file_id"], "row_id": row_id}
        | {"entity": path.split("/")[1], "source_query": path}
        for path, file in get_latest_exports(read_export_versions(medium_dir)).items()
        for row_id, record in enumerate(parse_export_records(file) or [], start=1)
    ]
    existing_tables = {name: read_table_rows(medium_dir, name) for name in TABLES}
    expected_sql = """WITH
-- include shared/typed_rows
        SELECT table_name, row_key, if(is_stored, 'updated', 'inserted') AS outcome,
               source_query AS path, row_id AS row_no,
               if(table_name = 'participants', NULL, amount) AS amount
        FROM winners"""
    output_dir = str(tmp_path / "out")
    staged_dir = save_tables(tmp_path, staged_rows=staged_rows, **existing_tables)
    lineage_df = loading.export_folder_load(spark, medium_dir, output_dir)
    assert assert_matches_sql(lineage_df, expand_includes(expected_sql), staged_dir) > 0
    assert Warehouse.open(spark, output_dir)["staged_exports"].count() == len(
        staged_rows
    )
    rerun_df = loading.export_folder_load(spark, medium_dir, output_dir)
    assert (
        rerun_df.dtypes,
        rerun_df.count(),
        Warehouse.open(spark, output_dir).version,
    ) == (lineage_df.dtypes, 0, 1)


def test_loads_files_from_disk_into_empty_warehouse(spark, tmp_path):
    files = {
        "exports/procurements/день 1/_a.csv": "procurement_id,nmck\np1,10\n",
        "exports/lots/a.json": "[]",
        "exports/bids/old.csv": "bid_id,stage\n1,финал\n".encode("cp1251"),
    }
    output_dir = str(tmp_path / "out")
    landing_dir = save_files(tmp_path / "входящие файлы", files)
    lineage_df = loading.export_folder_load(spark, output_dir, output_dir, landing_dir)
    assert collect_sorted_tuples(lineage_df) == [
        ("procurements", "p1", "inserted", next(iter(files)), 1, 10)
    ]
    assert collect_sorted_tuples(
        Warehouse.open(spark, output_dir)["load_batches"],
        "batch_id",
        "status",
        "problem",
    ) == [
        (1, "failed", "not UTF-8 text"),
        (2, "failed", "unknown entity"),
        (3, "validated", None),
    ]
