"""Tests for field-mapped loads, audit history and the downstream view, using synthetic files."""

import json
from datetime import date
from decimal import Decimal

import pytest
from tenderscreen.plans import loading
from tenderscreen.sources.exports import ExportLayout
from tenderscreen.sources.warehouse import Warehouse
from tests.awkward import REQUIRED_COLUMNS
from tests.building import field, save_files, save_tables, collect_sorted_tuples

FIRM_INN = "0000000001"
STORED_TABLES = {
    **dict.fromkeys(REQUIRED_COLUMNS, []),
    "procurements": [{"procurement_id": "p", "nmck": Decimal(100), "subject": "desks"}],
    "participants": [(FIRM_INN, "Old name")],
    "participations": [("p", FIRM_INN, None, True, 1, Decimal(80))],
}


def test_registry_responses_update_only_the_mapped_fields(spark, tmp_path):
    repeated_payload = json.dumps(
        [None, {"РегНомер": "", "contract_registry_number": 1, "Цена": 1.005}]
    )
    newer_records = [
        {"РегНомер": "1", "Цена": 7},
        {"РегНомер": "2", "Дата": "02.01.2020", "Заказ": {"ИНН": 5}},
    ]
    error_response = {"meta": {"status": "error"}, "data": {"Записи": newer_records}}
    pages = [
        (FIRM_INN, "a", repeated_payload),
        (FIRM_INN, "b", json.dumps({"data": {"Записи": newer_records}})),
    ]
    pages += [
        (FIRM_INN, "a", repeated_payload),
        (FIRM_INN, "c", json.dumps(error_response)),
    ]
    pages += [("", "d", repeated_payload), ("9", "e", repeated_payload)]
    files = [
        (n, f"api/{inn}/44/x/{name}", None, text)
        for n, (inn, name, text) in enumerate(pages)
    ]
    existing_contracts = [("1", "p", "K", None, date(2019, 1, 1), None, "open"), ("3",)]
    data_dir = save_tables(
        tmp_path,
        **STORED_TABLES | {"raw_files": files, "contracts": existing_contracts},
    )

    output_dir = str(tmp_path / "out")
    assert collect_sorted_tuples(
        loading.adapted_export_load(spark, data_dir, output_dir).drop(
            "execution_address"
        )
    ) == [
        (
            "1",
            "p",
            None,
            FIRM_INN,
            None,
            Decimal("1.01"),
            "open",
            "updated",
            files[0][1],
            2,
        ),
        (
            "2",
            None,
            "5",
            FIRM_INN,
            date(2020, 1, 2),
            None,
            None,
            "inserted",
            files[1][1],
            2,
        ),
        ("3", None, None, None, None, None, None, "untouched", None, None),
    ]
    loading.adapted_export_load(spark, data_dir, output_dir)
    warehouse = Warehouse.open(spark, output_dir)
    assert warehouse.version == 1
    assert collect_sorted_tuples(
        warehouse["load_batches"].filter("status = 'failed'"), "file_id"
    ) == [(3,)]
    assert warehouse["load_errors"].filter("error_code = 'ORPHAN'").count() == 4


def test_same_field_map_supports_csv_json_and_xml(spark, tmp_path):
    files = {
        "a.csv": "no,price.max\np,5\n",
        "b.json": '[{"no": "q", "price": {"max": 6}}]',
        "c.xml": '<x><list><lot no="r"><price><max>7</max></price></lot></list></x>',
        "d.csv": "procurement_id\ns\n",
        "notes.txt": "no",
    }
    loaded_df = loading.adapted_export_load(
        spark,
        save_tables(tmp_path, **STORED_TABLES),
        input_dir=save_files(tmp_path / "in", files),
        entity="procurements",
        field_map={"procurement_id": ["no", "@no"], "nmck": "price.max"},
        paths=".*",
        file_format="",
        xml_path="x.list.lot",
    )
    actual = collect_sorted_tuples(loaded_df, "procurement_id", "nmck", "subject")
    assert actual == [("p", 5, "desks"), ("q", 6, None), ("r", 7, None)]


@pytest.mark.parametrize(
    "field_map", [{"price": "cost"}, {"bid_id": "no", "colour": "hue"}]
)
def test_field_map_rejects_missing_key_or_unknown_fields(field_map):
    with pytest.raises(ValueError, match="field map"):
        ExportLayout("bids", field_map)


def test_audit_log_appends_changes_and_is_idempotent_on_rerun(spark, tmp_path):
    def load_batch(batch_id, **fields):
        row = {
            "row_id": batch_id,
            "batch_id": batch_id,
            "entity": "participants",
            **fields,
        }
        staged_rows = [row | {"procurement_id": "p", "participant_inn": FIRM_INN}]
        staging_dir = save_tables(tmp_path / str(batch_id), staged_rows=staged_rows)
        audit_df = loading.audited_load(
            spark, data_dir, str(tmp_path / "out"), staging_dir
        )
        return collect_sorted_tuples(
            audit_df,
            "new_batch_id",
            "field_name",
            "old_value",
            "new_value",
            "change_kind",
        )

    data_dir = save_tables(tmp_path, **STORED_TABLES)
    first_changes = [
        (1, "admitted", "true", "false", "changed"),
        (1, "rank", "1", None, "erased"),
    ]
    for _ in range(2):
        assert load_batch(1, admitted="Нет", final_price="80,0") == first_changes
    all_changes = load_batch(2, admitted="0", final_price="80", ogrn="7")
    assert all_changes == [*first_changes, (2, "ogrn", None, "7", "filled")]
