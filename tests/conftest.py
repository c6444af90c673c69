"""Shared fixtures for Spark sessions and test datasets."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from tenderscreen.operators.common.skew import HOT_ROWS_SETTING, TILE_ROWS_SETTING
from tenderscreen.session import build_session
from tests.comparing import assert_no_slow_operators

# On tiny tables, codegen and JIT compilation cost more time than they save.
FAST_STARTUP_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g "
        "-XX:MetaspaceSize=400m"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", FAST_STARTUP_CONF)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with very low skew thresholds and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, 8)
    session.conf.set(TILE_ROWS_SETTING, 4)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def compiling_spark(spark):
    """Return a session with codegen enabled, as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", True)
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return session


@pytest.fixture(scope="module")
def every_step_scales():
    """Check the plan of every Parquet write, including intermediate ones, for slow operators."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_no_slow_operators(writer._df)
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


@pytest.fixture(params=["spark", "splitting_spark"])
def any_spark(request):
    """Run a test both with and without hot-key splitting."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
