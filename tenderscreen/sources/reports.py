"""Write results as Parquet, CSV or JSON Lines. An existing path is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputation downstream."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, even if there are no rows. Nested columns are serialized as JSON."""
    nested_types = (ArrayType, MapType, StructType)
    json_columns = {
        f.name: to_json(f.name)
        for f in df.schema
        if isinstance(f.dataType, nested_types)
    }
    df.withColumns(json_columns).write.option("timeZone", "UTC").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, path: str, **context: object) -> DataFrame:
    """Write JSON Lines with nulls preserved and non-ASCII text unescaped, then read it back.

    ``context`` values, such as parameters and caveats, are added to every row so that each row
    is self-contained when shared.
    """
    output_df = df.withColumns({name: lit(value) for name, value in context.items()})
    output_df.write.options(**_TIMESTAMP_OPTIONS).json(path, ignoreNullFields=False)
    return (
        df.sparkSession.read.schema(df.schema).options(**_TIMESTAMP_OPTIONS).json(path)
    )
