"""Tests for the side outputs that jobs write and the parameters that control the jobs."""

from datetime import date
from decimal import Decimal

import pytest

from tenderscreen.plans import affiliation, loading
from tenderscreen.sources.warehouse import read_table
from tests.awkward import REQUIRED_COLUMNS
from tests.building import save_tables, collect_sorted_tuples

FIRM_INN = "0000000001"


def tables(base_dir, **overrides):
    return save_tables(
        base_dir / "data", **dict.fromkeys(REQUIRED_COLUMNS, []) | overrides
    )


def staged(*rows):
    defaults = {"batch_id": 2, "entity": "procurements"}
    return [defaults | {"row_id": row_id} | row for row_id, row in enumerate(rows)]


def test_upsert_bids_preserves_platform_metadata_and_is_idempotent(spark, tmp_path):
    bid = {"bid_id": "b", "procurement_id": "p", "participant_inn": FIRM_INN}
    data_dir = tables(
        tmp_path,
        procurements=[{"procurement_id": "p"}],
        participants=[{"participant_inn": FIRM_INN}],
        bids=[bid | {"ip": "10.0.0.1", "stage": "main"}],
        staged_rows=staged(bid | {"entity": "bids", "price": "5"}),
    )
    for _ in range(2):
        loading.upsert_bids(spark, data_dir, str(tmp_path))
        bids_df = read_table(spark, str(tmp_path), "bids")
        assert collect_sorted_tuples(bids_df, "price", "stage", "ip") == [
            (5, None, "10.0.0.1")
        ]


def test_overwrite_log_records_old_and_new_source_documents(spark, tmp_path):
    existing_row = {
        "procurement_id": "p",
        "nmck": Decimal(1000),
        "law": "44",
        "source_document_id": "old",
    }
    incoming_row = {
        "procurement_id": "p",
        "nmck": "1 000,0",
        "source_document_id": "new",
    }
    data_dir = tables(
        tmp_path, procurements=[existing_row], staged_rows=staged(incoming_row)
    )
    loading.overwrite_log(spark, data_dir, str(tmp_path))
    log_df = spark.read.parquet(str(tmp_path / "overwrite_log"))
    assert collect_sorted_tuples(log_df) == [
        ("p", "law", "44", None, "erased", None, 2, "old", "new")
    ]


def test_search_union_writes_deduplicated_register_and_dropped_rows(spark, tmp_path):
    search_results = staged(
        {"procurement_id": "p ", "subject": "first", "source_query": "a"},
        {"procurement_id": "p", "source_query": "a"},
        {"procurement_id": "p"},
        {"subject": "first"},
    )
    loading.search_union(
        spark, tables(tmp_path, staged_rows=search_results), str(tmp_path)
    )
    register_df, dropped_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("register", "dropped")
    )
    assert collect_sorted_tuples(
        register_df, "registry_number", "subject", "copies"
    ) == [("p", "first", 3)]
    expected_reasons = [(1, "same_search"), (2, "other_search"), (3, "no_number")]
    assert collect_sorted_tuples(dropped_df, "row_id", "outcome") == expected_reasons


def test_source_conflicts_prefers_official_source_over_majority_and_logs_all(
    spark, tmp_path
):
    source_values = [
        ("register", "B", "Пётр"),
        ("site 1", "C", " ИВАН"),
        ("site 2", "a", "иван"),
    ]
    records = [
        {"inn": FIRM_INN, "attribute_type": "director"}
        | {"source": source, "evidence_level": level, "value": value}
        for source, level, value in source_values
    ]
    data_dir = tables(tmp_path, firm_records=records * 2)
    conflicts_df = affiliation.source_conflicts(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        conflicts_df, "chosen_value", "rejected_values", "sources"
    ) == [("пётр", ["иван"], 3)]
    log_df = spark.read.parquet(str(tmp_path / "conflict_log"))
    assert dict(collect_sorted_tuples(log_df, "source", "chosen")) == {
        "register": True,
        "site 1": False,
        "site 2": False,
    }
