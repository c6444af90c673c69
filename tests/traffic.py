"""Helpers for inspecting a job's intermediate writes, physical plans and shuffle metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def each_step(look) -> Iterator[list]:
    """Call ``look(df, path)`` after each Parquet write and collect the results in the yielded list."""
    original_write = DataFrameWriter.parquet
    results = []

    def write_and_record(writer, path, **options):
        original_write(writer, path, **options)
        results.append(look(writer._df, path))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield results


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))


def find_plan_nodes(df: DataFrame, node_name: str) -> list[JavaObject]:
    """Return the physical plan nodes with the given name."""
    return [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == node_name
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    exchanges = find_plan_nodes(df, "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
