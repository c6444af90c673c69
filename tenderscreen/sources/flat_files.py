"""Read a single table from CSV or Parquet and validate required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` with a sorted list of missing required columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
    return df


def read_csv(
    spark: SparkSession, path: str, required: Iterable[str] = (), **options: str | bool
) -> DataFrame:
    """Read a CSV file or directory with a header, as strings to preserve leading zeros in IDs.

    ``options`` are passed to Spark's reader. If no value contains a line break, set
    ``multiLine=False`` to make large files splittable.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True).options(
        **options
    )
    return require_columns(reader.csv(path), required)


def read_flat(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV if the path ends in ``.csv`` (case-insensitive), otherwise Parquet."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, multiLine=multi_line)
    return spark.read.parquet(path)
