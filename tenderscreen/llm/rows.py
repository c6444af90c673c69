"""Build join keys for rows with null or duplicate ids, and join results back to those rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    isnull,
    md5,
    struct,
    unhex,
    xxhash64,
)

from tenderscreen.functions.columns import ColumnOrName
from tenderscreen.session import materialize, materialize_with_totals

# Maximum number of 8-byte hashes to broadcast. Larger sets use a shuffle join.
BROADCAST_HASHES = 8_000_000


def row_key(row_id: str, *content: ColumnOrName) -> Column:
    """Build a non-null ``key`` that sorts by ``key.id``, nulls last, and then by content hash."""
    return struct(
        isnull(row_id).alias("has_no_id"),
        col(row_id).cast("long").alias("id"),
        xxhash64(*content).alias("content"),
    ).alias("key")


def document_key() -> Column:
    """Return the :func:`row_key` of a document."""
    return row_key("doc_id", "text")


def annotate(
    df: DataFrame, key: Column, lookup_df: DataFrame, **result_columns: Column
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add ``result_columns``, computed from the joined row.

    The expressions may also reference the row's ``text``. Its other columns get positional aliases
    during the join to avoid name collisions, and those the caller later drops are never shuffled.
    """
    aliases = {
        name: name if name == "text" else f"_{i}" for i, name in enumerate(df.columns)
    }
    joined = (
        df.select(key, "*")
        .toDF("key", *aliases.values())
        .join(lookup_df, "key", "left")
    )
    columns = {name.lower(): col(alias).alias(name) for name, alias in aliases.items()}
    columns |= {name: expr.alias(name) for name, expr in result_columns.items()}
    return joined.select(*columns.values())


def join_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` on ``key`` to rows that reference a small subset of the documents.

    If the selected text hashes fit in a broadcast, a semi join keeps all other texts out of the
    shuffle. Documents are deduplicated by ``key``.
    """
    selected, (row_count,) = materialize_with_totals(selected, count=count("*"))
    if row_count <= BROADCAST_HASHES:
        hashes = broadcast(selected.select(col("key.content").alias("wanted")))
        texts = texts.join(hashes, col("key.content") == col("wanted"), "left_semi")
    return texts.dropDuplicates(["key"]).join(selected, "key")


def with_tie_breaker(df: DataFrame) -> DataFrame:
    """Materialize the rows and add a stable numeric ``tie`` column for breaking ties in a sort."""
    return materialize(df).withColumn("tie", col("_metadata.row_index"))


def fingerprint(*parts: ColumnOrName) -> Column:
    """Hash the concatenated parts to 128 bits, enough for a surrogate key in any corpus."""
    return unhex(md5(concat(*parts)))
