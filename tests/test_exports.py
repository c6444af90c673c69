"""Tests for export file parsing and batch registration. The malformed files are synthetic."""

import hashlib
import json

import pytest

from tenderscreen.plans import loading
from tenderscreen.schemas import EXPORT_KEYS, STAGED_FIELDS
from tenderscreen.sources import exports
from tenderscreen.sources.warehouse import read_table
from tests.building import (
    collect_by_key,
    save_files,
    save_tables,
    read_table_rows,
    make_df,
    collect_sorted_tuples,
    read_csv_report,
)
from tests.plain_exports import (
    get_latest_exports,
    read_export_versions,
    parse_export_records,
)

EQUIVALENT_BID_FILES = {
    "a.CSV": '\ufeffnote,price,bid_id,stage\r\nx,"1,5", 007\t,"say ""hi""\n& go"\r\n\r\n,,8,  \r\n',
    "a.json": json.dumps(
        [
            {
                "bid_id": " 007\t",
                "price": "1,5",
                "stage": 'say "hi"\n& go',
                "note": "x",
            },
            {"bid_id": "8", "price": None, "stage": "  "},
        ]
    ),
    "a.xml": (
        '<?xml version="1.0"?>\n<rows>\n<row><bid_id> 007\t</bid_id><price>1,5</price>'
        "<stage>say &quot;hi&quot;\n&amp; go</stage><note>x</note></row>\n"
        "<row><bid_id>8</bid_id><price/><stage>  </stage></row></rows>\n"
    ),
}
EXPECTED_BID_VALUES = [(" 007\t", "1,5", 'say "hi"\n& go'), ("8", None, "  ")]


def parse_exports(spark, files):
    rows = [
        {"path": f"exports/bids/{name}", "content": text}
        for name, text in files.items()
    ]
    return exports.ParsedExports.read(make_df(spark, "raw_files", rows))


@pytest.mark.parametrize("name", EQUIVALENT_BID_FILES)
def test_all_formats_preserve_raw_values(spark, name):
    staged_df = parse_exports(spark, {name: EQUIVALENT_BID_FILES[name]}).staged()
    assert (
        collect_sorted_tuples(staged_df, "bid_id", "price", "stage")
        == EXPECTED_BID_VALUES
    )
    assert (
        json.loads(collect_by_key(staged_df, "row_no")[1]["raw_payload"])["note"] == "x"
    )


@pytest.mark.parametrize("name", EQUIVALENT_BID_FILES)
def test_bulk_readers_return_same_values_across_formats(spark, tmp_path, name):
    save_files(tmp_path, {name: EQUIVALENT_BID_FILES[name].replace("price", "cost")})
    staged_df = exports.stage_export(
        spark, str(tmp_path / name), "bids", 5, {"price": "cost"}
    )
    assert (
        collect_sorted_tuples(staged_df, "bid_id", "price", "stage")
        == EXPECTED_BID_VALUES
    )
    assert collect_sorted_tuples(staged_df, "batch_id", "entity") == [(5, "bids")] * 2


def test_bulk_reader_rejects_part_files_with_mismatched_column_order(spark, tmp_path):
    parts_dir = save_files(
        tmp_path, {"1.csv": "bid_id,price\n1,5\n", "2.csv": "price,bid_id\n5,2\n"}
    )
    with pytest.raises(Exception, match="header does not conform"):
        exports.stage_export(spark, parts_dir, "bids", 5, file_format="csv")


def test_malformed_files_report_error_and_stage_no_rows(spark):
    malformed = {
        "csv": ['bid_id\n1\n"2', 'bid_id\n"1"x', "bid_id,price\n1,2\n3", "bid_id\n1,2"],
        "json": [
            '[{"bid_id": "1"}',
            '{"bid_id": "1"}',
            '[{"bid_id": {}}]',
            "[null]",
            "[] x",
            " ",
        ],
        "xml": [
            "<rows><row>",
            "<other/>",
            "<rows/><rows/>",
            "<rows></rows>x",
            "<rows>&x;</rows>",
        ],
    }
    cases = {
        f"{i}.{file_format}": (text, f"not well-formed {file_format}")
        for file_format, texts in malformed.items()
        for i, text in enumerate(texts)
    }
    cases |= {"e.csv": ("", "empty file"), "k.csv": ("price\n1", "no key column")}
    cases |= {
        "h.csv": ("bid_id,,\n", None),
        "h.json": ("[]", None),
        "h.xml": ("<rows/>", None),
    }
    parsed = parse_exports(spark, {name: text for name, (text, _) in cases.items()})
    file_results = collect_sorted_tuples(parsed.files(), "path", "problem", "row_count")
    actual = {
        path.split("/")[-1]: (error, count) for path, error, count in file_results
    }
    assert actual == {
        name: (error, None if error else 0) for name, (_, error) in cases.items()
    }
    assert parsed.staged().isEmpty()


def test_parser_accepts_doctypes_duplicate_keys_and_numeric_values(spark, tmp_path):
    xxe_doctype = f'<!DOCTYPE rows [<!ENTITY e SYSTEM "file://{save_files(tmp_path, {"e": "9"})}/e">]>'
    files = {
        "a.xml": '<?xml version="1.0"?><!DOCTYPE rows><rows><row><bid_id>1</bid_id></row></rows>',
        "b.json": '[{"bid_id": "0", "bid_id": "2", "page": 1, "x": [{}], "price": 1.50e1}]',
        "c.xml": f"{xxe_doctype}<rows><row><bid_id>&e;</bid_id></row></rows>",
    }
    assert collect_sorted_tuples(
        parse_exports(spark, files).staged(), "bid_id", "price"
    ) == [("1", None), ("2", "15.0")]


def test_large_files_and_fields_are_not_truncated(spark):
    long_value = 'ab"\n' * 50_000
    lines = [
        "bid_id,stage",
        *(f"{i},x" for i in range(20_000)),
        'last,"' + long_value.replace('"', '""') + '"',
    ]
    staged_df = parse_exports(spark, {"big.csv": "\n".join(lines)}).staged()
    assert collect_sorted_tuples(
        staged_df.filter("bid_id = 'last'"), "row_no", "stage"
    ) == [(20_001, long_value)]


def test_staging_matches_stdlib_parsers(spark, medium_dir, tmp_path):
    files = get_latest_exports(read_export_versions(medium_dir))
    expected = [
        (
            path,
            row_no,
            path.split("/")[1],
            *[record.get(field) or None for field in STAGED_FIELDS],
        )
        for path, file in files.items()
        for row_no, record in enumerate(parse_export_records(file) or [], start=1)
    ]
    staged_df = loading.stage_export_files(spark, medium_dir, str(tmp_path))
    assert collect_sorted_tuples(staged_df) == sorted(expected, key=str)
    malformed_paths = {
        row["path"] for row in read_csv_report(tmp_path / "broken_files.csv")
    }
    assert (
        malformed_paths
        == {path for path, file in files.items() if parse_export_records(file) is None}
        != set()
    )
    assert (tmp_path / "staged" / "entity=bids").is_dir()


def test_batch_ledger_assigns_one_id_per_new_file_version(
    any_spark, medium_dir, tmp_path
):
    max_batch_id = max(
        row["batch_id"] for row in read_table_rows(medium_dir, "staged_rows")
    )
    content_by_path, expected = {}, []
    for file in read_export_versions(medium_dir):
        path, records = file["path"], parse_export_records(file)
        if content_by_path.get(path) == file["content"]:
            continue
        content_by_path[path] = file["content"]
        outcome = (None, "failed")
        if records is not None:
            keys = [
                record.get(EXPORT_KEYS[path.split("/")[1]]) or "" for record in records
            ]
            outcome = (
                len(records),
                "validated" if all(k.strip(" ") for k in keys) else "loaded",
            )
        checksum = hashlib.sha256(file["content"].encode()).hexdigest()
        expected.append(
            (
                file["file_id"],
                max_batch_id + len(expected) + 1,
                path,
                checksum,
                *outcome,
            )
        )
    for _ in range(2):
        ledger_df = loading.batch_ledger(any_spark, medium_dir, str(tmp_path))
        assert collect_sorted_tuples(ledger_df) == sorted(expected, key=str)


def test_batch_ledger_registers_reverted_and_renamed_files_but_skips_redeliveries(
    spark, tmp_path
):
    valid_csv = "bid_id\n1\n"
    blank_key_csv = 'bid_id\n" "\n1\n'
    deliveries = [
        ("a", valid_csv),
        ("a", valid_csv),
        ("a", blank_key_csv),
        ("a", valid_csv),
        ("b", valid_csv),
        ("b", ""),
    ]
    files = [
        {"file_id": file_id, "path": f"exports/bids/{name}.csv", "content": content}
        for file_id, (name, content) in enumerate(deliveries)
    ]
    ledger_df = loading.batch_ledger(
        spark, save_tables(tmp_path, raw_files=files, staged_rows=[])
    )
    assert collect_sorted_tuples(
        ledger_df, "file_id", "batch_id", "row_count", "status"
    ) == [
        (0, 1, 1, "validated"),
        (2, 2, 2, "loaded"),
        (3, 3, 1, "validated"),
        (4, 4, 1, "validated"),
        (5, 5, None, "failed"),
    ]
