"""Tests that every job handles empty and dirty tables and produces a scalable query plan."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderscreen.cli import get_jobs
from tests.awkward import REQUIRED_COLUMNS, write_dirty_copy
from tests.building import save_tables
from tests.comparing import assert_no_slow_operators
from tests.test_reference_sql import SQL_QUERY_NAMES

TABLE_JOB_NAMES = [
    name
    for name, job in get_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
]
JOB_REJECTING_EMPTY_INPUT = "synchrony_test"
SUMMARY_ROW_COUNTS = {"export_load": 5, "price_summary": 1, "approx_market_profile": 1}


def run_concurrently(job_names, run_job):
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, get_jobs()[name]) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = save_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(REQUIRED_COLUMNS, [])
    )
    yield from run_concurrently(
        TABLE_JOB_NAMES, lambda job: job(spark, data_dir).count()
    )


@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOB_NAMES if name != JOB_REJECTING_EMPTY_INPUT]
)
def test_empty_tables_produce_only_summary_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == SUMMARY_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, every_step_scales, small_dir, tmp_path_factory):
    data_dir = write_dirty_copy(small_dir, tmp_path_factory.mktemp("awkward"))

    def run_job(job):
        result_df = job(spark, data_dir)
        assert_no_slow_operators(result_df)
        return result_df.collect()

    yield from run_concurrently(set(TABLE_JOB_NAMES) - set(SQL_QUERY_NAMES), run_job)


@pytest.mark.parametrize(
    "name", [name for name in TABLE_JOB_NAMES if name not in SQL_QUERY_NAMES]
)
def test_jobs_without_reference_sql_return_finite_values_on_dirty_tables(
    on_awkward_tables, name
):
    rows = on_awkward_tables[name].result()
    assert rows
    assert all(
        abs(value) < 1e30 for row in rows for value in row if isinstance(value, float)
    )
