"""Compare group members in bounded-size tiles and aggregate links without emitting every pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
)

from tenderscreen.llm.shipping import prepare_python_tasks
from tenderscreen.operators.common.graphs import connected_components
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.session import materialize, get_task_count

Comparison = Callable[[pa.ListArray, pa.ListArray, np.ndarray], np.ndarray]
"""Maps a tile's row values, column values and candidate pair mask to a mask of linked pairs."""


def link_members(
    members: DataFrame, values: DataFrame, compare: Comparison
) -> DataFrame:
    """Return ``n_links`` and ``component`` (its smallest node) for each linked ``node``.

    A member is a ``node`` representing ``copies`` identical records, all of which count towards
    its neighbours' links. It is compared with members of its ``group`` in the same or an adjacent
    ``band``, each pair in exactly one tile. ``load`` is the fraction of a block (a tile's rows or
    columns) that the member occupies. The large ``values`` column is joined from a separate table
    only after tile assignment. A tile emits at most one row per member, however many pairs link.
    """
    prepare_python_tasks()
    tile_keys = ["group", "rows", "columns"]

    def summarise(table: pa.Table) -> pa.Table:
        return summarise_tile(table, compare)

    links = materialize(
        _assign_tiles(members)
        .join(values.select("node", "values"), "node")
        .repartition(get_task_count(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(summarise, link_schema(members))
    )
    return aggregate_links(links)


def link_schema(members: DataFrame) -> str:
    """Return the output schema of :func:`summarise_tile` for ``members`` as a DDL string."""
    node_type = members.schema["node"].dataType.simpleString()
    return f"a {node_type}, b {node_type}, n_links long"


def aggregate_links(links: DataFrame) -> DataFrame:
    """Aggregate the tile summaries into ``n_links`` and ``component`` per node."""
    degrees = links.groupBy(col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return degrees.join(connected_components(links), "node")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each band into blocks of bounded load and replicate members to their block's tiles."""
    band = col("band")
    block_counts = members.groupBy("group", band.alias("other_band")).agg(
        ceil(F.sum(least("load", lit(1)).cast("decimal(10,9)")))
        .cast("int")
        .alias("sides")
    )
    nearby_band = explode(sequence(col("other_band") - 1, col("other_band") + 1))
    nearby_block_counts = (
        block_counts.withColumn("band", nearby_band)
        .groupBy("group", "band")
        .agg(
            map_from_entries(collect_list(struct("other_band", "sides"))).alias("sides")
        )
    )
    own_block = struct(band, pmod(F.hash("node"), col("sides")[band]).alias("side"))
    other_block = struct(col("other_band").alias("band"), "side")
    return (
        lookup_join(members, nearby_block_counts, ["group", "band"], "inner")
        .select("*", explode("sides").alias("other_band", "other_sides"))
        .withColumn("side", explode(sequence(lit(0), col("other_sides") - 1)))
        .select(
            "group",
            least(own_block, other_block).alias("rows"),
            greatest(own_block, other_block).alias("columns"),
            (own_block <= other_block).alias("is_row"),
            (own_block >= other_block).alias("is_column"),
            "node",
            "copies",
        )
    )


def summarise_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    """Return each linked node ``a`` with its link count and component root ``b`` in this tile."""
    tile = tile.sort_by("node")
    values = tile["values"].combine_chunks()
    copies = tile["copies"].to_numpy()
    rows, columns = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("is_row", "is_column")
    )
    pair_mask = np.ones((len(rows), len(columns)), bool)
    if np.array_equal(rows, columns):
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask = compare(values.take(rows), values.take(columns), pair_mask)

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[rows] += pair_mask @ copies[columns]
    link_counts[columns] += copies[rows] @ pair_mask
    row_indices, column_indices = np.nonzero(pair_mask)
    roots = _label_components(len(tile), rows[row_indices], columns[column_indices])
    nodes = tile["node"]
    return pa.table(
        {"a": nodes, "b": nodes.take(roots), "n_links": link_counts}
    ).filter(link_counts > 0)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes with their component's smallest index, by union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
