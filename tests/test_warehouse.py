"""Publishing is atomic across tables and never overwrites existing files."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tenderscreen.plans.loading import compact_warehouse
from tenderscreen.sources import reports, warehouse
from tenderscreen.sources.flat_files import read_csv
from tenderscreen.sources.warehouse import Append, Replace, Upsert, Warehouse
from tests.building import (
    save_tables,
    make_df,
    collect_sorted_tuples,
    read_json_report,
    read_text_report,
)


def numbers(spark, *rows):
    return make_df(spark, "key int, value int", list(rows))


def test_upsert_rewrites_only_files_containing_updated_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(warehouse.FILE_ROWS_SETTING, 20)
    store = Warehouse.open(session, str(tmp_path))
    expected = {}
    files = set()
    key_batches = [
        range(0, 1200, 10),
        range(5, 1200, 30),
        range(2000, 2100),
        [0, 10, 7, 9999],
        [35, 2050],
    ]
    for batch_id, (keys, expected_rewrites) in enumerate(
        zip(key_batches, [0, 0, 0, 1, 2])
    ):
        changes = dict.fromkeys(keys, batch_id)
        store = store.publish(
            {"t": Upsert(numbers(session, *changes.items()), ["key"])}
        )
        previous_files = files
        files = set(store["t"].inputFiles())
        expected = expected | changes
        assert len(previous_files - files) == expected_rewrites
        assert (
            store["t"]
            .groupBy("_metadata.file_name")
            .count()
            .filter("count > 20")
            .isEmpty()
        )
    assert (
        dict(collect_sorted_tuples(Warehouse.open(session, str(tmp_path))["t"]))
        == expected
    )
    pruned_df = store.near("t", numbers(session, (9999, 0)))
    assert len(pruned_df.inputFiles()) == 1 and (9999, 3) in collect_sorted_tuples(
        pruned_df
    )


def test_compaction_merges_only_small_files_and_preserves_rows(spark, tmp_path):
    session, root = spark.newSession(), str(tmp_path)
    session.conf.set(warehouse.FILE_ROWS_SETTING, 20)
    with pytest.raises(FileNotFoundError):
        compact_warehouse(session, root)
    initial_df = numbers(session, *((key, 0) for key in range(100, 145)))
    store = Warehouse.open(session, root).publish({"t": Upsert(initial_df, ["key"])})
    large_files = {
        path
        for path in store["t"].inputFiles()
        if pq.read_metadata(path).num_rows >= 10
    }
    assert large_files
    for batch_id in range(3):
        batch_df = numbers(session, (batch_id, 1), (10 + batch_id, 1))
        log_append = Append(numbers(session, (None, 7), (None, 7)))
        store = store.with_progress("s", batch_id).publish(
            {"t": Upsert(batch_df, ["key"]), "log": log_append}
        )

    report_df = compact_warehouse(session, root)
    assert collect_sorted_tuples(report_df, "table_name", "files_after") == [
        ("log", 1),
        ("t", len(large_files) + 1),
    ]
    compacted = Warehouse.open(session, root)
    assert large_files < set(compacted["t"].inputFiles()) and compacted.progress == {
        "s": 2
    }
    assert all(
        collect_sorted_tuples(compacted[name]) == collect_sorted_tuples(store[name])
        for name in ("t", "log")
    )
    assert compacted.compact().version == compacted.version
    updated_df = compacted.publish({"t": Upsert(numbers(session, (11, 9)), ["key"])})[
        "t"
    ]
    assert (
        collect_sorted_tuples(updated_df.filter("key = 11")) == [(11, 9)]
        and updated_df.count() == 51
    )


def test_upsert_merges_correctly_above_max_listed_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_LISTED_KEYS", 1)
    store = Warehouse.open(spark, str(tmp_path))
    for rows in ([(1, 0)], [(2, 0)], [(3, 0)], [(1, 1), (2, 1), (3, 1), (4, 1)]):
        store = store.publish({"t": Upsert(numbers(spark, *rows), ["key"])})
    assert collect_sorted_tuples(store["t"]) == rows


def test_deleting_all_rows_leaves_empty_table(spark, tmp_path):
    df = numbers(spark, (1, 1), (9000, 2))
    store = Warehouse.open(spark, str(tmp_path)).publish({"t": Upsert(df, ["key"])})
    result = store.publish({"t": Upsert(numbers(spark), ["key"], removed=df)})["t"]
    assert (result.columns, result.count()) == (["key", "value"], 0)


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    before = Warehouse.open(spark, str(tmp_path)).publish(
        {"log": Append(numbers(spark, (1, 1)))}
    )
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("key")
    )
    with pytest.raises(Exception, match="disk full"):
        before.publish(
            {"log": Append(numbers(spark, (2, 2))), "other": Replace(failing_df)}
        )
    after = Warehouse.open(spark, str(tmp_path))
    assert (after.version, collect_sorted_tuples(after["log"]), "other" in after) == (
        1,
        [(1, 1)],
        False,
    )


def test_rejects_publish_from_stale_version(spark, tmp_path):
    stale_store = Warehouse.open(spark, str(tmp_path))
    stale_store.publish({"t": Replace(numbers(spark, (1, 1)))})
    with pytest.raises(FileExistsError):
        stale_store.publish({"t": Replace(numbers(spark, (2, 2)))})
    assert collect_sorted_tuples(Warehouse.open(spark, str(tmp_path))["t"]) == [(1, 1)]


def test_unpublished_tables_fall_back_to_seed_data(spark, tmp_path):
    seed_dir = save_tables(tmp_path / "seed", corporate_links=[{"link_id": 7}])
    Warehouse.open(spark, str(tmp_path / "out"), seed_dir).publish(
        {"t": Replace(numbers(spark))}
    )
    reopened = Warehouse.open(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(reopened["corporate_links"], "link_id") == [(7,)]
    assert reopened.get("bids").isEmpty()


def test_reports_round_trip_and_refuse_to_overwrite(spark, tmp_path):
    df = make_df(
        spark,
        "id string, text string, tags array<string>",
        [("007", ' "да",\nнет ', ["ё"])],
    )
    reports.write_csv(df, str(tmp_path / "a.csv"))
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path / "a.csv"))) == [
        ("007", ' "да",\nнет ', '["ё"]')
    ]
    reports.write_csv(df.limit(0), str(tmp_path / "empty.csv"))
    assert read_text_report(tmp_path / "empty.csv") == "id,text,tags\n"
    reports.write_json(df, str(tmp_path / "a.json"), note="проверить")
    assert read_json_report(tmp_path / "a.json")[0]["tags"] == ["ё"]
    assert "проверить" in read_text_report(tmp_path / "a.json")
    with pytest.raises(AnalysisException, match="already exists"):
        reports.write_csv(df, str(tmp_path / "a.csv"))
