"""Block-partitioned sparse incidence matrix for fixed effects, with one effect solved exactly.

Rows are assigned to blocks by their level of the ``inner`` effect, so each task can demean them
locally. Only the vectors of the outer effects' levels are shuffled, once per block they occur in
rather than once per level they co-occur with.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import collect_list, explode, lit, pmod, xxhash64

from tenderscreen.operators.common.vectors import vector_sum
from tenderscreen.session import materialize

# Pickle the UDFs by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2_000_000
MIN_BLOCKS = 4

_BLOCK_SCHEMA = (
    "block int, levels array<string>, inner binary, seats binary, counts binary"
)


@dataclass(frozen=True)
class Incidence:
    """One row per block, holding its outer ``levels`` and the row count per level combination."""

    blocks: DataFrame
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, inner: Column, outer: Column, num_rows: int
    ) -> "Incidence":
        """Build the blocks from each row's ``inner`` level and its array of ``outer`` levels."""
        num_blocks = max(MIN_BLOCKS, math.ceil(num_rows / BLOCK_ROWS))
        cells = df.groupBy(inner.alias("inner"), outer.alias("outer")).count()
        cells = cells.withColumn(
            "block", pmod(xxhash64("inner"), lit(num_blocks)).cast("int")
        )
        return cls(
            materialize(
                _group_by_block(cells, num_blocks).applyInArrow(
                    _encode_block, _BLOCK_SCHEMA
                )
            ),
            num_blocks,
        )

    def places(self) -> DataFrame:
        """Return the ``blocks`` in which each outer ``_level`` occurs."""
        block_levels = self.blocks.select("block", explode("levels").alias("_level"))
        return block_levels.groupBy("_level").agg(collect_list("block").alias("blocks"))

    def responses(self, levels: DataFrame, vector: Column, width: int) -> DataFrame:
        """Sum the vectors of each row's outer levels, demean within its inner level, and return
        the ``sums`` per outer ``_level``. ``levels`` must include ``blocks`` from :meth:`places`.
        """
        block_vectors = levels.select(
            explode("blocks").alias("block"), "_level", vector.alias("vector")
        )
        cogrouped = _group_by_block(block_vectors, self.count).cogroup(
            _group_by_block(self.blocks, self.count)
        )
        partial_sums = cogrouped.applyInArrow(
            _multiply_block, "_level string, part array<double>"
        )
        return partial_sums.groupBy("_level").agg(
            vector_sum("part", width).alias("sums")
        )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    return df.repartition(4 * num_blocks, "block").groupBy("block")


def _encode_block(cells: pa.Table) -> pa.Table:
    outer = cells["outer"].combine_chunks().flatten().dictionary_encode()
    inner = cells["inner"].combine_chunks().dictionary_encode()
    return pa.table(
        {
            "block": cells["block"][:1],
            "levels": pa.ListArray.from_arrays(
                [0, len(outer.dictionary)], outer.dictionary
            ),
            "inner": [inner.indices.to_numpy().tobytes()],
            "seats": [outer.indices.to_numpy().tobytes()],
            "counts": [cells["count"].to_numpy().tobytes()],
        }
    )


def _multiply_block(sent: pa.Table, block: pa.Table) -> pa.Table:
    inner_codes, outer_codes, counts = (
        np.frombuffer(block[name][0].as_py(), dtype).astype(np.intp)
        for name, dtype in (
            ("inner", np.int32),
            ("seats", np.int32),
            ("counts", np.int64),
        )
    )
    levels, outer_codes = (
        block["levels"][0].values,
        outer_codes.reshape(len(inner_codes), -1).T,
    )
    vectors = sent["vector"].take(pc.index_in(levels, sent["_level"])).combine_chunks()
    columns = vectors.flatten().to_numpy().reshape(len(levels), -1).T.copy()
    inner_sizes = np.bincount(inner_codes, counts)
    for column in columns:
        values = column[outer_codes].sum(axis=0)
        demeaned = counts * (
            values
            - (np.bincount(inner_codes, counts * values) / inner_sizes)[inner_codes]
        )
        column[:] = sum(
            np.bincount(codes, demeaned, len(levels)) for codes in outer_codes
        )
    offsets = np.arange(len(levels) + 1, dtype=np.int32) * len(columns)
    partial_sums = pa.ListArray.from_arrays(offsets, columns.T.ravel())
    return pa.table({"_level": levels, "part": partial_sums})
