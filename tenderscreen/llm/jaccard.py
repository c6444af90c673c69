"""Join documents by the exact Jaccard similarity of their word shingles.

Sets of similar size are compared in tiles. Within a tile, a hashed bitmap of each set gives an
upper bound on the overlap of a pair (Sandes, Teodoro and Melo, 2020), and only the remaining
candidate pairs have their sorted arrays intersected.

Tiling the whole corpus would be quadratic. Three steps reduce the candidates first, without
introducing false negatives:

1. Deduplication: identical sets are collapsed into one representative.
2. Pruning: a set is dropped once so many of its shingles are known to be unique to it that it
   cannot meet the threshold.
3. Prefix filtering: matching sets share one of their rarest shingles, so only sets in the same
   connected component of such shingles are tiled together.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
)
from xxhash import xxh3_128_digest

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.llm.batches import (
    from_lists,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_structs,
)
from tenderscreen.llm.rows import annotate, document_key, join_texts
from tenderscreen.llm.sharing import count_shared_hashes
from tenderscreen.llm.shingles import shingle_column, shingle_sets
from tenderscreen.llm.tiles import link_members
from tenderscreen.operators.common.graphs import connected_components
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals

# Approximate maximum number of shingles in a tile's row or column block.
TILE_SHINGLES = 2**20
BITS_PER_SHINGLE = 4


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75, tile_rows: int = 512
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Adds ``n_shingles`` (the set size), ``n_links`` (the number of other documents linked directly),
    ``component_id`` (the smallest id in the connected component), ``component`` (that document's
    key, unique even where ids are not) and ``kept`` (whether this is that document). A text that is
    null or has no words has an empty set and no links. Duplicate rows count as one document and all
    receive the same result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = docs.select(document_key(), "text")
    return annotate(
        docs,
        document_key(),
        _link_similar_texts(texts, shingle_words, min_percent, tile_rows),
        n_shingles=col("size"),
        n_links=col("n_links"),
        component_id=col("component.id"),
        component=col("component"),
        kept=col("component") == col("key"),
    )


@keeps_only_result
def _link_similar_texts(
    texts: DataFrame, width: int, percent: int, tile_rows: int
) -> DataFrame:
    set_summaries = texts.select(
        "key", _summarise_shingle_set(width, percent).alias("set")
    ).select("key", "set.*")
    membership, (total_probes,) = materialize_with_totals(
        set_summaries.distinct(), probes=F.sum("probes")
    )
    duplicate_groups = materialize(
        membership.filter("size > 0")
        .groupBy("set_id", "size", "probes")
        .agg(F.min("key").alias("node"), count("*").alias("copies"))
    )
    # Recompute the probes, because storing them would take as much space as the texts.
    shared_counts = count_shared_hashes(
        texts, partial(_compute_probes_by_set, width, percent), total_probes or 0
    )
    candidates = (
        duplicate_groups.withColumnRenamed("node", "key")
        .select("key", "set_id.owner", "copies", "size", "probes")
        .join(shared_counts, "owner", "left")
        .filter(
            col("probes") - coalesce_zero("shared") <= _max_missing_shingles(percent)
        )
    )
    candidate_sets = materialize(
        join_texts(candidates, texts)
        .withColumnRenamed("key", "node")
        .select(
            "node", "owner", "copies", "size", shingle_column(width).alias("values")
        )
    )

    # Bands are slightly wider than the maximum size ratio of a match, so rounding drops no pairs.
    members = candidate_sets.join(
        _find_candidate_groups(candidate_sets, percent), "owner"
    ).withColumns(
        {
            "band": floor(log(100 / percent + 0.01, "size")),
            "load": greatest(col("size") / TILE_SHINGLES, lit(1 / tile_rows)),
        }
    )
    links = link_members(
        members, candidate_sets, partial(similar_pairs, percent=percent)
    )
    return lookup_join(
        membership, duplicate_groups.drop("size").join(links, "node", "left"), "set_id"
    ).select(
        "key",
        "size",
        (coalesce("copies", lit(1)) - 1 + coalesce_zero("n_links")).alias("n_links"),
        coalesce("component", "node", "key").alias("component"),
    )


def _compute_sets_and_probes(
    width: int, percent: int, texts: pa.Array
) -> tuple[np.ndarray, list, list]:
    """Return each text's 128-bit set id (as two int64 values), shingle set and probes.

    Probes are the shingles in a fixed hash range, about twice as wide as the fraction of a set that
    may be missing from a match. They are enough to rule out matches for a text with unique content.
    """
    max_probe_hash = 2**64 * min(2 * (100 - percent) + 1, 100) // 100 - 2**63 - 1
    sets = shingle_sets(texts, width)
    set_ids = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )
    return set_ids, sets, [hashes[hashes <= max_probe_hash] for hashes in sets]


def _summarise_shingle_set(width: int, percent: int) -> Column:
    """Return a struct column with a text's ``set_id``, set ``size`` and number of ``probes``."""

    def summarise_batch(texts: pa.Array) -> pa.Array:
        set_ids, sets, probes = _compute_sets_and_probes(width, percent, texts)
        return to_structs(
            set_id=to_structs(owner=set_ids[:, 0], rest=set_ids[:, 1]),
            size=np.array([len(hashes) for hashes in sets]),
            probes=np.array([len(hashes) for hashes in probes]),
        )

    return map_texts(
        summarise_batch,
        "set_id struct<owner: long, rest: long>, size long, probes long",
    )


def _compute_probes_by_set(
    width: int, percent: int, texts: pa.Array
) -> tuple[np.ndarray, list]:
    set_ids, _, probes = _compute_sets_and_probes(width, percent, texts)
    return set_ids[:, 0], probes


def _max_missing_shingles(percent: int) -> Column:
    """Return the maximum number of a set's shingles that may be missing from a matching set."""
    return floor(col("size") * (100 - percent) / 100)


def _find_candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a ``group`` to each ``owner`` sharing one of its rarest shingles with another set."""
    postings = sets.select("owner", "size", explode("values").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("uses"), F.min("owner").alias("first_owner"))
        .filter("uses > 1")
    )
    # Shingles are ordered by frequency and first owner, so ties are adjacent and produce the same
    # edge. Counting from the most frequent avoids needing rows for unshared shingles.
    frequency_window = Window.partitionBy("owner").orderBy(desc("uses"), "first_owner")
    edges = (
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .groupBy("owner", "size", "uses", "first_owner")
        .count()
        .withColumn("rarer", col("size") - F.sum("count").over(frequency_window))
        .filter(col("rarer") <= _max_missing_shingles(percent))
        .select(col("owner").alias("a"), col("first_owner").alias("b"))
        .distinct()
    )
    return connected_components(materialize(edges)).toDF("owner", "group")


def similar_pairs(
    rows: pa.ListArray, columns: pa.ListArray, pairs: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the ``pairs`` that meet the threshold. Sets must be sorted and non-empty."""
    (row_values, row_sizes), (column_values, column_sizes) = from_lists(
        rows
    ), from_lists(columns)
    bitmap_words = -(
        -BITS_PER_SHINGLE * int(max(row_sizes.max(), column_sizes.max())) // 64
    )
    row_bitmaps = _build_bitmaps(row_values, row_sizes, bitmap_words)
    column_bitmaps = _build_bitmaps(column_values, column_sizes, bitmap_words)

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (total_size - overlap)

    matches = np.zeros_like(pairs)
    for row, row_set in enumerate(
        np.split(row_values, lengths_to_offsets(row_sizes)[1:-1])
    ):
        total_size = column_sizes.astype(np.int64) + len(row_set)
        # Each differing bit implies at least one shingle in the symmetric difference.
        hamming = np.bitwise_count(column_bitmaps ^ row_bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (total_size - hamming) // 2, np.minimum(column_sizes, len(row_set))
        )
        candidates = np.flatnonzero(
            pairs[row] & meets_threshold(max_overlap, total_size)
        )
        if len(candidates):
            candidate_values, sizes = from_lists(columns.take(candidates))
            is_shared = (
                row_set.take(np.searchsorted(row_set, candidate_values), mode="clip")
                == candidate_values
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            matches[row, candidates] = meets_threshold(overlap, total_size[candidates])
    return matches


def _build_bitmaps(
    values: np.ndarray, sizes: np.ndarray, bitmap_words: int
) -> np.ndarray:
    bits = np.zeros((len(sizes), 64 * bitmap_words), bool)
    bits[lengths_to_parent_indices(sizes), values % (64 * bitmap_words)] = True
    return np.packbits(bits, axis=1).view(np.uint64)
