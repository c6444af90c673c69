"""The watcher loads each file exactly once per checksum, even after a crash."""

import hashlib

import pytest

from tenderscreen.operators.loading import ledger, merge
from tenderscreen.plans import monitoring
from tenderscreen.sources.warehouse import Warehouse
from tenderscreen.streaming import watcher
from tests.building import collect_by_key, save_files, make_df, collect_sorted_tuples

FIRST = "exports/procurements/d1/_a.csv"
COPY = "exports/procurements/d2/a copy.CSV"
MALFORMED_EXPORT_PATH = "exports/procurements/d1/empty.xml"
ORIGINAL = "procurement_id,nmck\np1,10\n"
CORRECTED = "procurement_id,nmck\np1,20\np2,5\n"


@pytest.fixture
def places(tmp_path):
    save_files(
        tmp_path / "in",
        {FIRST: ORIGINAL, MALFORMED_EXPORT_PATH: "", "exports/bids/notes.txt": "x"},
    )
    return str(tmp_path / "in"), str(tmp_path / "manifest"), str(tmp_path / "out")


def test_new_changed_and_copied_files_are_loaded_once(spark, tmp_path, places):
    inbox_dir, manifest_dir, output_dir = places
    pending_df = monitoring.pending_exports(spark, inbox_dir, manifest_dir)
    assert collect_sorted_tuples(pending_df, "path", "reason", "size_bytes") == [
        (FIRST, "new", 26),
        (MALFORMED_EXPORT_PATH, "new", 0),
    ]
    assert not (tmp_path / "manifest").exists()
    assert collect_sorted_tuples(
        monitoring.export_watcher(spark, *places), "path", "loads"
    ) == [(FIRST, 1)]

    save_files(tmp_path / "in", {FIRST: CORRECTED, COPY: CORRECTED})
    for _ in range(2):
        manifest_df = monitoring.export_watcher(spark, *places)
        entries = collect_sorted_tuples(
            manifest_df, "path", "row_count", "loads", "last_poll"
        )
        assert entries == [(FIRST, 2, 2, 2), (COPY, 2, 1, 2)]
    assert (
        collect_by_key(manifest_df, "path")[FIRST]["sha256"]
        == hashlib.sha256(CORRECTED.encode()).hexdigest()
    )
    warehouse = Warehouse.open(spark, output_dir)
    assert warehouse.version == 2
    rewritten_tables = {
        table_dir.name for table_dir in tmp_path.glob("out/data/000000002-*/*")
    }
    assert rewritten_tables & {target.name for target in merge.TARGETS} == {
        "procurements"
    }
    assert collect_sorted_tuples(
        warehouse["procurements"], "procurement_id", "nmck"
    ) == [("p1", 20), ("p2", 5)]
    assert collect_sorted_tuples(
        warehouse["load_batches"].filter("status = 'failed'"), "source_file"
    ) == [(MALFORMED_EXPORT_PATH,)]
    assert (tmp_path / "in" / FIRST).read_text() == CORRECTED


@pytest.mark.parametrize(
    "module, step", [(watcher, "load_files"), (ledger, "advance_manifest")]
)
def test_poll_after_crash_adds_no_duplicates(spark, places, monkeypatch, module, step):
    def crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(module, step, crash)
        monitoring.export_watcher(spark, *places)
    assert Warehouse.open(spark, places[1]).version == 0
    assert collect_sorted_tuples(
        monitoring.export_watcher(spark, *places), "path", "loads"
    ) == [(FIRST, 1)]
    warehouse = Warehouse.open(spark, places[2])
    assert (warehouse["load_batches"].count(), warehouse["staged_exports"].count()) == (
        2,
        1,
    )


def test_unfinished_and_changed_files_are_pending(spark):
    inventory_df = make_df(
        spark,
        "path string, sha256 string, size_bytes long",
        [(path, "1", 1) for path in "abc"],
    )
    entries = [
        ("a", "1", "processed"),
        ("b", "1", "failed"),
        ("c", "0", "processed"),
        ("gone", "1", None),
    ]
    pending_df = ledger.find_pending_files(
        inventory_df, make_df(spark, "manifest", entries)
    )
    assert collect_sorted_tuples(pending_df, "path", "reason") == [
        ("b", "unfinished"),
        ("c", "changed"),
    ]


def test_rejects_malformed_manifest_or_missing_inbox(spark, tmp_path, places):
    # Simulate corruption: a file in place of the manifest directory, and a truncated version file.
    save_files(
        tmp_path, {"stray.json": "[]", "cut/versions/000000001.json": '{"version"'}
    )
    for manifest_dir in ("stray.json", "cut"):
        with pytest.raises(ValueError):
            monitoring.pending_exports(spark, places[0], str(tmp_path / manifest_dir))
    with pytest.raises(FileNotFoundError):
        monitoring.pending_exports(spark, str(tmp_path / "nowhere"), places[1])
