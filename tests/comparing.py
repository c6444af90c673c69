"""Compare Spark results against reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match ``sql``, ignoring row order, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    found = result.toArrow()
    assert found.column_names == expected.column_names
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert found.num_rows == expected.num_rows
    return found.num_rows


def assert_no_slow_operators(df: DataFrame) -> None:
    """Assert that the physical plan has only equi-joins and no row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
