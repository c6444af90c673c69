"""Link nearby members within each group, shuffling each member a bounded number of times.

Members are sorted by the grid cell of their coordinates and packed once into *blocks*, one row per
block, identified by the ``side`` column. A tile is a pair of blocks whose bounding boxes are within
the distance threshold. Tiles are never materialized or shuffled: they are pipelined from the block
self-join into the comparison. The replication factor of a block in that join is bounded by the
cluster size, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    greatest,
    lit,
    when,
    zip_with,
)

from tenderscreen.llm.batches import to_lists, to_structs
from tenderscreen.llm.shipping import prepare_python_tasks
from tenderscreen.llm.tiles import (
    Comparison,
    link_schema,
    summarise_tile,
    aggregate_links,
)
from tenderscreen.operators.common.ordering import (
    running_row_number,
    with_window_measures,
)
from tenderscreen.operators.common.skew import HotGroups, tiled_join
from tenderscreen.session import materialize, get_task_count, temporary_setting

Locator = Callable[[pa.ListArray], np.ndarray]
"""Maps member values to a coordinate matrix with one row per member."""

# Groups with more blocks than this have their tiles distributed across multiple tasks.
BLOCKS_PER_TASK = 4
# By default Spark buffers hundreds of rows at once, and a single block row can be megabytes.
_SMALL_BATCH_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "8",
}
_MEMBER_COLUMNS = ["node", "copies", "values"]


def link_nearby(
    members: DataFrame, locate: Locator, reach: float, compare: Comparison
) -> DataFrame:
    """Return ``n_links`` and ``component`` (its smallest node) for each linked ``node``.

    Each member has a ``group``, its ``values``, the number of duplicates it represents
    (``copies``) and its group's maximum block size (``side_rows``). ``reach`` must be positive,
    and any two members that ``compare`` links must be located within that distance of each other.
    """
    prepare_python_tasks()

    def summarise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, columns in zip(*batch.columns):
                yield from summarise_tile(
                    _build_tile(rows.values, columns.values), compare
                ).to_batches()

    blocked_members = members.join(_assign_blocks(members, locate, reach), "node")
    with ExitStack() as stack:
        for name, value in _SMALL_BATCH_OPTIONS.items():
            stack.enter_context(temporary_setting(members.sparkSession, name, value))
        tiles = near_sides(materialize(_pack_blocks(blocked_members, locate)), reach)
        links = materialize(tiles.mapInArrow(summarise_tiles, link_schema(members)))
    return aggregate_links(links)


def _assign_blocks(members: DataFrame, locate: Locator, reach: float) -> DataFrame:
    """Assign each ``node`` a block id (``side``) by row count, so dense cells span blocks."""

    def add_grid_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (locate(batch["values"]) // reach).astype(np.int32)
            cell_lists = to_lists(cells.ravel(), np.full(len(cells), cells.shape[1]))
            yield batch.drop_columns("values").append_column("cell", cell_lists)

    projected = members.select("group", "node", "side_rows", "values")
    schema = f"{projected.drop('values').schema.toDDL()}, cell array<int>"
    cells = materialize(projected.mapInArrow(add_grid_cells, schema))
    ranked = with_window_measures(
        cells, ["group"], ["cell", "node"], place=running_row_number()
    )
    block_id = call_function("div", col("place") - 1, col("side_rows"))
    return materialize(ranked.select("node", block_id.alias("side")))


def _pack_blocks(blocked_members: DataFrame, locate: Locator) -> DataFrame:
    """Return one row per block with its ``members`` and bounding box (``low``, ``high``)."""

    def pack_block(block: pa.Table) -> pa.Table:
        members = to_structs(
            **{name: block[name].combine_chunks() for name in _MEMBER_COLUMNS}
        )
        points = locate(members.field("values"))
        return pa.table(
            {
                "group": block["group"][:1],
                "side": block["side"][:1],
                "low": [points.min(axis=0)],
                "high": [points.max(axis=0)],
                "members": pa.ListArray.from_arrays([0, len(block)], members),
            }
        )

    dtypes = dict(blocked_members.dtypes)
    member_fields = ", ".join(f"`{name}` {dtypes[name]}" for name in _MEMBER_COLUMNS)
    schema = f"""group {dtypes["group"]}, side long, low array<double>, high array<double>,
        members array<struct<{member_fields}>>"""
    return (
        blocked_members.select("group", "side", *_MEMBER_COLUMNS)
        .repartition(get_task_count(blocked_members.sparkSession), "group", "side")
        .groupBy("group", "side")
        .applyInArrow(pack_block, schema)
    )


def near_sides(sides: DataFrame, reach: float) -> DataFrame:
    """Pair blocks within ``reach`` into tiles of ``rows`` and ``columns`` members.

    ``columns`` is null when a block is paired with itself.
    """
    other_sides = sides.withColumnsRenamed(
        {c: f"other_{c}" for c in sides.columns if c != "group"}
    )
    gaps_above = zip_with("low", "other_high", lambda low, high: low - high)
    gaps_below = zip_with("other_low", "high", lambda low, high: low - high)
    gaps = zip_with(gaps_above, gaps_below, lambda a, b: greatest(a, b, lit(0.0)))
    squared_distance = aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)
    return (
        tiled_join(
            sides,
            other_sides,
            ["group"],
            HotGroups.find(sides, ["group"], BLOCKS_PER_TASK),
        )
        .filter((col("side") <= col("other_side")) & (squared_distance <= reach**2))
        .select(
            col("members").alias("rows"),
            when(col("side") < col("other_side"), col("other_members")).alias(
                "columns"
            ),
        )
    )


def _build_tile(rows: pa.StructArray, columns: pa.StructArray | None) -> pa.Table:
    def to_flagged_table(members: pa.StructArray, **flags: bool) -> pa.Table:
        flag_columns = {
            name: np.full(len(members), value) for name, value in flags.items()
        }
        return pa.table(dict(zip(_MEMBER_COLUMNS, members.flatten())) | flag_columns)

    if columns is None:
        return to_flagged_table(rows, is_row=True, is_column=True)
    return pa.concat_tables(
        [
            to_flagged_table(rows, is_row=True, is_column=False),
            to_flagged_table(columns, is_row=False, is_column=True),
        ]
    )
