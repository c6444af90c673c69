"""Spark session setup, configuration and checkpointing of intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from tenderscreen.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Skip the _SUCCESS marker for tables that are only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_STEPS_PROPERTY = "tenderscreen.steps"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tenderscreen")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def apply_default_setting(spark: SparkSession, name: str) -> None:
    """Apply a recommended setting to an externally created session, unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, RECOMMENDED_SETTINGS[name])


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a setting for the duration of the block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost cannot be estimated from its input size."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderscreen-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, deleted by any enclosing :func:`temporary_steps`."""
    temp_dir = spark.sparkContext.getLocalProperty(_STEPS_PROPERTY)
    return (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_checkpoint_path(spark, "step")
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``df`` to Parquet and read it back, using ``df.sparkSession`` by default.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning and are planned from the actual data size instead of an estimate.
    """
    spark = spark or df.sparkSession
    return _checkpoint_to_parquet(df, spark, new_intermediate_path(spark))


def _checkpoint_to_parquet(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this block in a temporary directory that is deleted on exit.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STEPS_PROPERTY)
    with storage.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        sc.setLocalProperty(_STEPS_PROPERTY, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEPS_PROPERTY, previous_dir)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete intermediate tables.

    Shuffle files are removed as soon as each step ends, rather than at a later garbage collection.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_intermediate_path(spark)
        with temporary_steps(spark), temporary_setting(
            spark, _SHUFFLE_CLEANUP_SETTING, "true"
        ):
            return _checkpoint_to_parquet(operator(df, *args, **kwargs), spark, path)

    return wrapper


def materialize_with_totals(
    df: DataFrame, **aggregations: Column
) -> tuple[DataFrame, Row]:
    """:func:`materialize` a DataFrame and collect one row of aggregates to decide the next step.

    An ``Observation`` would avoid the second job, but in Spark 4.1 it makes the session
    unserializable, along with every fitted model that has a training summary.
    """
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        ).first(),
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently to keep the cluster utilized."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run several independent Spark actions using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)
