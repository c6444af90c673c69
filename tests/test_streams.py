"""Streaming jobs count each row exactly once, despite out-of-order arrival and restarts."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tenderscreen.operators.competition.entries import entries
from tenderscreen.plans import monitoring
from tenderscreen.sources.warehouse import FILE_ROWS_SETTING, Warehouse
from tenderscreen.streaming import monitors
from tenderscreen.streaming.deliveries import read_deliveries
from tests.building import (
    make_auction_bids,
    save_rows,
    save_tables,
    make_df,
    collect_sorted_tuples,
)

FIRM_INN = "0000000001"


def run_job_per_batch(spark, base_dir, job, table, batches, seed_dir=None):
    """Write each batch to the inbox, restart the job after each, and return the last result."""
    for rows in batches:
        file_index = len(list(base_dir.glob("inbox/*")))
        save_rows(base_dir / "inbox" / f"{file_index}.parquet", table, rows)
        result = job(spark, str(base_dir / "inbox"), str(base_dir / "out"), seed_dir)
    return result


def test_defers_orphan_rows_and_ignores_stale_updates(spark, tmp_path):
    def make_staged_row(row_id, entity, **fields):
        return {
            "row_id": row_id,
            "batch_id": 1,
            "entity": entity,
            "procurement_id": "p",
            **fields,
        }

    batches = [
        [
            make_staged_row(1, "bids", bid_id="b", participant_inn=FIRM_INN, price="9"),
            make_staged_row(2, "bids", bid_id="hopeless", participant_inn=" "),
            make_staged_row(3, "contracts", contract_id="c", procurement_id="never"),
            make_staged_row(9, "procurements", nmck="10"),
        ],
        [
            make_staged_row(4, "procurements", nmck="99"),
            make_staged_row(5, "participants", participant_inn=FIRM_INN),
        ],
    ]
    result = run_job_per_batch(
        spark, tmp_path, monitoring.stream_export_load, "staged_rows", batches
    )
    assert collect_sorted_tuples(result, "table_name", "row_key", "amount") == [
        ("bids", "b", 9),
        ("participants", FIRM_INN, None),
        ("participations", f"p__{FIRM_INN}", None),
        ("procurements", "p", 10),
    ]
    monitoring.stream_export_load(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    warehouse = Warehouse.open(spark, str(tmp_path / "out"))
    assert warehouse.version == 2
    assert collect_sorted_tuples(warehouse["waiting_rows"], "row_id") == [(3,)]
    assert collect_sorted_tuples(warehouse["load_errors"], "row_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_near_bids_match_across_batches_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    bids = make_auction_bids("p", "ABABBAC", [18, 23, 23, 28.000001, 18, 100, None])
    original_publish = Warehouse.publish

    def publish_then_crash(self, changes):
        original_publish(self, changes)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", publish_then_crash)
        run_job_per_batch(
            spark, tmp_path, monitoring.stream_near_bids, "bids", [bids[1:4]]
        )
    result = run_job_per_batch(
        spark, tmp_path, monitoring.stream_near_bids, "bids", [bids[:1] + bids[4:]]
    )
    assert collect_sorted_tuples(
        result, "inn_a", "inn_b", "near_pairs", "min_gap_seconds"
    ) == [("A", "B", 4, 0.0)]


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    for file_index, bid in enumerate(make_auction_bids("p", "ABB", [0, 1, 2])):
        save_rows(inbox_dir / f"{file_index}.parquet", "bids", [bid])
    bids_df = read_deliveries(spark, str(inbox_dir), "bids", max_files=1)
    query = monitors.watch_near_bids(
        bids_df, Warehouse.open(spark, output_dir), every="1 second"
    )
    try:
        query.processAllAvailable()
        warehouse = Warehouse.open(spark, output_dir)
        assert (query.isActive, warehouse.version) == (True, 3)
        assert collect_sorted_tuples(warehouse["near_bids"], "near_pairs") == [(2,)]
    finally:
        query.stop()


def test_reports_pair_once_both_rows_of_third_shared_procurement_arrive(
    any_spark, tmp_path
):
    def make_participation(procurement_id, inn, rank=None):
        ids = {"procurement_id": procurement_id, "participant_inn": inn}
        return ids | {
            "rank": rank,
            "final_price": Decimal(5) if procurement_id == "1" else None,
        }

    initial_rows = [make_participation(p, "A", 1) for p in "123"] + [
        make_participation("1", inn, 1) for inn in "BCDEF"
    ]
    job = monitoring.stream_pair_repeats
    assert run_job_per_batch(
        any_spark,
        tmp_path,
        job,
        "participations",
        [initial_rows + [make_participation("2", "B")]],
    ).isEmpty()
    result = run_job_per_batch(
        any_spark,
        tmp_path,
        job,
        "participations",
        [[make_participation("3", "B"), initial_rows[0]]],
    )
    assert collect_sorted_tuples(result) == [("A", "B", 3, 3, 1, 1)]


def test_small_batch_skips_unrelated_history_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(FILE_ROWS_SETTING, 4)

    def add_batch(warehouse, *rows):
        batch_df = entries(
            make_df(session, "participations", list(rows)), "final_price"
        )
        return monitors.add_entries(warehouse, batch_df, 3)

    history = [(f"{index}000", inn) for index in range(20) for inn in "AB"]
    warehouse = add_batch(Warehouse.open(session, str(tmp_path)), *history[:-1])
    pruned_df = warehouse.near(
        "entries_paired", make_df(session, "participations", history[-1:])
    )
    # Corrupt all other history files so that reading any of them fails the test.
    unrelated_files = set(warehouse["entries_paired"].inputFiles()) - set(
        pruned_df.inputFiles()
    )
    for file_uri in unrelated_files:
        Path(urlparse(file_uri).path).write_bytes(b"unreadable")
    assert unrelated_files
    assert collect_sorted_tuples(
        add_batch(warehouse, history[-1])["recurring_pairs"], "meetings"
    ) == [(20,)]


def test_deduplicates_events_across_batches(spark, tmp_path):
    seed_dir = save_tables(
        tmp_path / "seed", contracts=[{"contract_id": "c", "supplier_inn": FIRM_INN}]
    )
    event_date = date(2020, 5, 1)
    penalty = (1, "c", event_date, "penalty", Decimal(7))
    batches = [
        [
            penalty,
            (2, "c", event_date, "termination"),
            (3, "quiet", event_date, "act"),
            (4, None, event_date, "penalty"),
        ],
        [
            penalty,
            (5, "c", None, "penalty"),
            (6, "unknown", None, "unilateral_refusal"),
        ],
    ]
    job = monitoring.stream_contract_alerts
    assert collect_sorted_tuples(
        run_job_per_batch(spark, tmp_path, job, "execution_events", batches, seed_dir)
    ) == [
        ("c", True, FIRM_INN, 1, 0, 2, 7, "termination", event_date),
        ("unknown", False, None, 0, 1, 0, None, "unilateral_refusal", None),
    ]
