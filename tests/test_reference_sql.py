"""Compare every job that can be expressed in SQL with its reference query.

The reference SQL favors readability and uses joins regardless of cost. Each job runs on the
provided tables with code generation enabled, and again on a dirty copy with thresholds low enough
to trigger its skew-handling paths. The query plan of every step is also checked.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from tenderscreen import plans
from tenderscreen.cli import get_jobs
from tests.awkward import write_dirty_copy
from tests.comparing import assert_matches_sql, assert_no_slow_operators

SQL_DIR = resources.files(plans) / "sql"
SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql") for file in SQL_DIR.iterdir() if file.is_file()
)


@pytest.fixture(scope="module")
def comparisons(
    request,
    compiling_spark,
    splitting_spark,
    every_step_scales,
    small_dir,
    medium_dir,
    tmp_path_factory,
):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    dirty_dir = write_dirty_copy(small_dir, tmp_path_factory.mktemp("awkward"))
    setups = {
        "given": (compiling_spark, medium_dir),
        "awkward": (splitting_spark, dirty_dir),
    }

    def run_comparison(name, data):
        session, data_dir = setups[data]
        result_df = get_jobs()[name](session, data_dir)
        assert_no_slow_operators(result_df)
        return assert_matches_sql(result_df, plans.load_reference_sql(name), data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.parametrize("data", ["given", "awkward"])
def test_job_matches_reference_sql(comparisons, name, data):
    assert comparisons[name, data].result() > 0, "an empty result would prove nothing"
