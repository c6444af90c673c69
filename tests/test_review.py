"""Tests for case files, review weights and the CLI."""

from decimal import Decimal

import pytest

from tenderscreen import cli
from tests.awkward import REQUIRED_COLUMNS
from tests.building import AUCTION_START, make_auction_bids, save_tables


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    """Write a synthetic market in which C and D compete, while A and B are affiliated, share a
    director, submit synchronized bids from one device and rotate wins.
    """
    tables = {name: [] for name in REQUIRED_COLUMNS}
    for i in range(8):
        procurement_id, lag_seconds = str(i), [1, 30][i % 2]
        winner, loser = ["AB", "CD", "BA", "CD"][i % 4]
        series_keys = {"customer_inn": str(i % 2), "okpd2": "P"}
        tables["procurements"].append(
            {
                "procurement_id": procurement_id,
                "published_at": AUCTION_START,
                **series_keys,
            }
        )
        tables["participations"] += [
            (procurement_id, winner, None, None, 1, Decimal(5)),
            (procurement_id, loser),
        ]
        tables["source_documents"].append(
            (procurement_id, "procurement", procurement_id)
        )
        offset_seconds = [
            60 * (bid_index // 2) + lag_seconds * (bid_index % 2)
            for bid_index in range(20)
        ]
        for bid in make_auction_bids(
            procurement_id,
            (winner + loser) * 10,
            offset_seconds,
            list(range(100, 80, -1)),
        ):
            tables["bids"].append(
                bid | {"device": "shared" if winner in "AB" else None}
            )
    tables["corporate_links"] = [(1, "B", "A")] * 2
    tables["firm_records"] = [(firm, "director", "Иванов") for firm in "AB"]
    return save_tables(tmp_path_factory.mktemp("market"), **tables)


def test_cli_reports_invalid_arguments(spark, small_dir):
    with pytest.raises(SystemExit, match="at least 100"):
        cli.main(["synchrony_test", small_dir, "--permutations", "5"])


@pytest.mark.parametrize("job", cli.get_jobs())
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--save" in capsys.readouterr().out
