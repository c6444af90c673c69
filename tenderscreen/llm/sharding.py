"""Partition a corpus into shards by size, keeping each group of documents in one shard.

Spark aggregates the group sizes and sorts them in descending order. Bin packing only uses the
histogram of those sizes. The number of distinct sizes is at most the square root of twice the
total size, and the plan adds at most one run per shard and bit of the capacity, so neither grows
linearly with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    isnotnull,
    isnull,
    lit,
    octet_length,
    some,
    struct,
)

from tenderscreen.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from tenderscreen.llm.rows import fingerprint, with_tie_breaker
from tenderscreen.operators.common.ordering import (
    running_row_number,
    with_window_measures,
    with_sliced_window_measures,
)
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.session import keeps_only_result, materialize, temporary_steps

# Storage overhead per document, on top of its text: an id and a length.
RECORD_BYTES = 16


@keeps_only_result
def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Rows with the same ``group_by`` value, by default duplicate texts, share a shard. Given a
    ``capacity`` in bytes, best-fit-decreasing uses as few shards as it can. Given a number of
    ``shards``, the capacity is an even split, and shard sizes differ by at most the largest group.
    A group above the capacity gets its own shard; with too few groups, some shards stay empty.

    The result has ``doc_id``, ``size`` (the text's UTF-8 bytes plus ``RECORD_BYTES``) and
    ``text_crc32``; other columns are ignored. Null is treated as an empty string, also for grouping.
    Null ids and duplicate rows each take a slot. Groups of equal size, and groups within a shard,
    are ordered by a hash of their value, and their rows by ``doc_id``.
    """
    checksum = crc32(_text_or_empty().cast("binary")).alias("text_crc32")
    rows = with_tie_breaker(
        docs.select("doc_id", _record_size(), checksum, _group_key(group_by))
    )
    sharded = lookup_join(
        rows, assign_groups_to_shards(rows, capacity, shards), "group"
    )
    sort_cols = ["group", "doc_id", "size", "text_crc32", "tie"]
    return with_sliced_window_measures(
        sharded, ["shard"], sort_cols, slot=running_row_number()
    ).select("doc_id", "size", "text_crc32", "shard", (col("slot") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: str = "text",
) -> None:
    """Write all rows and columns to ``path/shard=<n>``, partitioned as in :func:`assign_shards`.

    A large shard is written by several tasks. An existing ``shard`` column is replaced.
    """
    with temporary_steps(docs.sparkSession):
        assignments = assign_groups_to_shards(
            docs.select(_group_key(group_by), _record_size()), capacity, shards
        )
        _with_shard(docs, assignments, group_by).write.parquet(
            path, partitionBy="shard"
        )


def append_shards(
    docs: DataFrame, path: str, capacity: int, group_by: str = "text"
) -> None:
    """Append rows to the :func:`write_shards` output at ``path`` without moving existing rows.

    A row in an existing group goes to that group's shard, even if this exceeds ``capacity``. New
    groups then fill the remaining capacity, largest first, before new shards are created. Nulls and
    duplicates are handled as in :func:`assign_shards`. Rows appended twice are stored twice, and
    empty input adds nothing. Concurrent writers to the same path are not supported.
    """
    spark = docs.sparkSession
    key_and_size = [_group_key(group_by), _record_size()]
    schema = docs.drop("shard").withColumn("shard", lit(0)).schema
    with temporary_steps(spark):
        existing_rows = (
            spark.read.schema(schema).parquet(path).select(*key_and_size, "shard")
        )
        groups = materialize(
            union_all(
                [existing_rows, docs.select(*key_and_size, lit(True).alias("grows"))]
            )
            .groupBy("group")
            .agg(F.sum("size"), F.min("shard"), some("grows"))
            .toDF("group", "size", "shard", "grows")
        )
        existing_groups = groups.filter(isnotnull("shard"))
        shard_sizes = dict(
            existing_groups.groupBy("shard").agg(F.sum("size")).collect()
        )
        loads = [
            shard_sizes.get(shard_id, 0)
            for shard_id in range(max(shard_sizes, default=-1) + 1)
        ]
        assignments = assign_groups_to_shards(
            groups.filter(isnull("shard")), capacity, None, loads
        )
        assignments = assignments.unionByName(
            existing_groups.filter("grows").select("group", "shard")
        )
        _with_shard(docs, assignments, group_by).write.parquet(
            path, "append", partitionBy="shard"
        )


def assign_groups_to_shards(
    df: DataFrame, capacity: int | None, shards: int | None, loads: Sequence[int] = ()
) -> DataFrame:
    """Assign a ``shard`` to each ``group`` of positive-``size`` rows, on top of existing ``loads``."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    groups = materialize(df.groupBy("group").agg(F.sum("size").alias("size")))
    histogram = dict(groups.groupBy("size").count().collect())
    capacity = capacity or compute_balanced_capacity(histogram, shards)
    runs = best_fit_decreasing(histogram, capacity, shards, loads)
    shard_ids, run_lengths = np.fromiter(runs, (np.int64, 2)).T
    plan = df.sparkSession.sparkContext.broadcast(
        (np.cumsum(run_lengths), shard_ids.astype(np.int32))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        run_ends, run_shards = plan.value
        return pa.array(run_shards[np.searchsorted(run_ends, ranks)])

    sort_keys = groups.select("group", (-col("size")).alias("order"))
    ranked_groups = with_window_measures(
        sort_keys, [], ["order", "group"], place=running_row_number()
    )
    return materialize(
        ranked_groups.select("group", lookup_shard("place").alias("shard"))
    )


def _with_shard(docs: DataFrame, assignments: DataFrame, group_by: str) -> DataFrame:
    data_cols = [f"`{name}`" for name in docs.columns if name.lower() != "shard"]
    rows = docs.select(_group_key(group_by), struct(*data_cols).alias("row"))
    return (
        lookup_join(rows, assignments, "group")
        .select("row.*", "shard")
        .hint("rebalance", "shard")
    )


def _text_or_empty(column: str = "text") -> Column:
    return coalesce(col(f"`{column}`").cast("string"), lit(""))


def _record_size() -> Column:
    return (octet_length(_text_or_empty()).cast("long") + RECORD_BYTES).alias("size")


def _group_key(column: str) -> Column:
    return fingerprint(_text_or_empty(column)).alias("group")
