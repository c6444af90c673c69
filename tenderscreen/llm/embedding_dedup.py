"""Deduplicate embeddings by exact cosine similarity, pruning candidate pairs early.

Vectors are rotated onto the principal axes of all vectors of the same length, so that the leading
dimensions account for most of each dot product. The contribution of the remaining dimensions is
bounded by the product of their norms. Tiles are partitioned along the same leading axes, and a tile
is skipped if its row and column blocks are too far apart.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from tenderscreen.llm.batches import from_lists
from tenderscreen.llm.rows import annotate, row_key
from tenderscreen.llm.shipping import prepare_python_tasks
from tenderscreen.llm.sides import link_nearby
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.session import keeps_only_result, materialize

LEADING_DIMENSIONS = 16
# Maximum total elements across all rotation matrices, which are collected and broadcast.
MAX_AXIS_NUMBERS = 2**24
# Tolerance well above the rounding error of a bound, so that no true match is pruned.
EPSILON = 1e-9
# Maximum elements gathered at once for the remaining candidate pairs.
MAX_GATHER_ELEMENTS = 2**21
# Approximate maximum elements per block; high-dimensional vectors get fewer rows per block.
MAX_BLOCK_ELEMENTS = 2**21


def dedup_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.98, tile_rows: int = 2048
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label by cosine similarity.

    Adds ``n_links`` (the number of other vectors linked directly), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether this is the component's first vector).

    A row has no links if its label is null, or if its vector is null, empty or zero or has a null
    or non-finite element. Vectors of different lengths never link. Rows with the same id, vector
    and label count as one vector and all receive the same result.
    """
    return annotate(
        embeddings,
        _vector_key(),
        _link_similar_embeddings(embeddings, min_cosine, tile_rows),
        n_links=coalesce("n_links", lit(0)),
        component_id=coalesce("component", "key")["id"],
        kept=coalesce("component", "key") == col("key"),
    )


def _vector_key() -> Column:
    return row_key("vec_id", "embedding", array_size("embedding"), "label")


@keeps_only_result
def _link_similar_embeddings(
    embeddings: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    is_finite = forall("values", lambda x: F.abs(x) < float("inf"))
    vectors = embeddings.select(
        _vector_key(),
        struct("label", array_size("embedding").alias("dimension")).alias("group"),
        col("embedding").alias("values"),
    ).filter(isnotnull("group.label") & is_finite & exists("values", lambda x: x != 0))
    # Two hashes with different seeds form a 128-bit fingerprint for finding exact duplicates.
    vector_hash = struct(*[xxhash64(lit(seed), "group", "values") for seed in (0, 1)])
    vectors = vectors.withColumn("name", vector_hash)

    membership = materialize(vectors.select("key", "name").distinct())
    duplicate_groups = membership.groupBy("name").agg(
        F.min("key").alias("node"), count("*").alias("copies")
    )
    unique_vectors = materialize(
        vectors.drop("key").dropDuplicates(["name"]).join(duplicate_groups, "name")
    )
    axes = principal_axes(unique_vectors)
    rows_per_block = least(
        lit(tile_rows), ceil(MAX_BLOCK_ELEMENTS / col("group.dimension"))
    )
    links = link_nearby(
        unique_vectors.withColumn("side_rows", rows_per_block),
        locate=partial(leading_coordinates, axes=axes),
        reach=math.sqrt(2 * (max(1 - min_cosine, 0) + EPSILON)),
        compare=partial(parallel_pairs, axes=axes, min_cosine=min_cosine),
    )
    vector_links = unique_vectors.select("name", "node", "copies").join(
        links, "node", "left"
    )
    return lookup_join(membership, vector_links, "name").select(
        "key",
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )


@dataclass(frozen=True)
class PrincipalAxes:
    """A rotation matrix per coordinate block, and the axis ``order`` by descending eigenvalue."""

    rotations: np.ndarray
    order: np.ndarray

    def rotate(self, matrix: np.ndarray) -> np.ndarray:
        """Project the rows onto the principal axes, largest eigenvalue first."""
        return np.hstack(
            _split_column_blocks(matrix, self.rotations.shape[-1]) @ self.rotations
        )[:, self.order]


def principal_axes(vectors: DataFrame) -> dict[int, PrincipalAxes]:
    """Compute the principal axes of the L2-normalised ``values`` for each vector length.

    All coordinates form a single block, unless the combined size of the matrices would exceed
    ``MAX_AXIS_NUMBERS``. In that case they are split into the widest blocks that fit the limit.
    """
    prepare_python_tasks()
    vectors = vectors.select(size("values").alias("length"), "values")
    # Safe to collect: the number of distinct lengths is bounded by the longest vector's length.
    lengths = [length for (length,) in vectors.select("length").distinct().collect()]
    if sum(lengths) > MAX_AXIS_NUMBERS:
        raise ValueError(
            f"The distinct lengths of vectors add up to over {MAX_AXIS_NUMBERS}"
        )
    max_width = MAX_AXIS_NUMBERS // max(sum(lengths), 1)

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        column_names = ["length", "cell", "moment"]
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                same_length_vectors = batch["values"].filter(
                    batch["length"].to_numpy() == length
                )
                blocks = _split_column_blocks(
                    _normalize_rows(_to_scaled_matrix(same_length_vectors)),
                    min(length, max_width),
                )
                totals[length] += (blocks.mT @ blocks).ravel()
        for length, total in totals.items():
            cell_indices = np.arange(len(total))
            yield pa.record_batch(
                [np.full_like(cell_indices, length), cell_indices, total], column_names
            )

    moments = (
        vectors.mapInArrow(
            compute_second_moments, "length long, cell long, moment double"
        )
        .groupBy("length", "cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    axes = {}
    for length in lengths:
        length_moments = moments.filter(moments["length"].to_numpy() == length)
        width = min(length, max_width)
        eigenvalues, rotations = np.linalg.eigh(
            length_moments["moment"].to_numpy().reshape(-1, width, width)
        )
        axes[length] = PrincipalAxes(rotations, np.argsort(-eigenvalues.ravel()))
    return axes


def _split_column_blocks(matrix: np.ndarray, width: int) -> np.ndarray:
    """Split the columns into stacked blocks of ``width``, zero-padding the last block."""
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % width)))
    return padded.reshape(len(matrix), -1, width).swapaxes(0, 1)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    matrix = from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def leading_coordinates(
    vectors: pa.ListArray, axes: Mapping[int, PrincipalAxes]
) -> np.ndarray:
    """Project each normalised vector onto its leading axes. This never increases a distance."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), LEADING_DIMENSIONS))
    for length in np.unique(lengths):
        length_mask = lengths == length
        rotated = axes[length].rotate(
            _normalize_rows(_to_scaled_matrix(vectors.filter(length_mask)))
        )
        points[length_mask, : rotated.shape[1]] = rotated[:, :LEADING_DIMENSIONS]
    return points


class _VectorBlock:
    """A tile's row or column vectors. ``rest[:, k]`` is the residual norm from dimension ``k``."""

    def __init__(self, vectors: pa.ListArray, axes: Mapping[int, PrincipalAxes]):
        self.given = _to_scaled_matrix(vectors)
        self.norms = np.linalg.norm(self.given, axis=1)
        self.rotated = axes[self.given.shape[1]].rotate(_normalize_rows(self.given))
        squares = np.pad(self.rotated**2, ((0, 0), (0, 1)))
        self.rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1]


def parallel_pairs(
    rows: pa.ListArray,
    columns: pa.ListArray,
    pairs: np.ndarray,
    axes: Mapping[int, PrincipalAxes],
    min_cosine: float,
) -> np.ndarray:
    """Return a mask of the ``pairs`` that meet ``min_cosine``, verified on unrotated vectors."""
    left = _VectorBlock(rows, axes)
    right = _VectorBlock(columns, axes)
    dimension = left.given.shape[1]
    n_leading = min(LEADING_DIMENSIONS, dimension)
    # Append the residual norm as an extra dimension, so one product gives the initial upper bound.
    prefixes = [
        np.column_stack([block.rotated[:, :n_leading], block.rest[:, n_leading]])
        for block in (left, right)
    ]
    upper_bounds = prefixes[0] @ prefixes[1].T
    candidates = np.flatnonzero(pairs & (upper_bounds >= min_cosine - EPSILON))

    matches = np.zeros_like(pairs)
    for chunk in np.array_split(
        candidates, len(candidates) * dimension // MAX_GATHER_ELEMENTS + 1
    ):
        i, j = np.divmod(chunk, len(columns))
        partial_dot = (
            upper_bounds[i, j] - left.rest[i, n_leading] * right.rest[j, n_leading]
        )
        offset = n_leading
        while 2 * offset < dimension:
            dims = slice(offset, offset := 2 * offset)
            partial_dot += np.vecdot(left.rotated[i, dims], right.rotated[j, dims])
            can_match = (
                partial_dot + left.rest[i, offset] * right.rest[j, offset]
                >= min_cosine - EPSILON
            )
            i = i[can_match]
            j = j[can_match]
            partial_dot = partial_dot[can_match]
        cosine = np.vecdot(left.given[i], right.given[j]) / (
            left.norms[i] * right.norms[j]
        )
        matches[i, j] = cosine >= min_cosine
    return matches
