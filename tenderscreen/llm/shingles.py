"""Compute the distinct word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from tenderscreen.llm.batches import map_texts, to_lists

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return one sorted hash array per text, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    return [
        _shingle_set(text, width) for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, or all words together if there are fewer."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    num_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ (hashes >> 29)) * _MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    return hashes.view(np.int64)


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    hashes = np.sort(shingle_hashes(text.lower().split(), width))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def shingle_column(width: int) -> Column:
    """Return an expression that applies :func:`shingle_sets` to the ``text`` column."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = shingle_sets(texts, width)
        return to_lists(
            np.concatenate(hash_sets), [len(hashes) for hashes in hash_sets]
        )

    return map_texts(compute_shingles, "array<long>")
