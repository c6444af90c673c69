"""Encode texts with the ``tokenizers`` library, caching the token ids of repeated words.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those splits.
Texts are split into pieces only where that regex is guaranteed to split, so concatenating the ids
of the pieces gives exactly the ids of the whole text. Other tokenizers receive the texts unsplit.
"""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tenderscreen.llm.batches import map_texts, lengths_to_offsets, to_lists

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Per-process cache size: 48 MB of hash slots, plus a byte limit on token ids that triggers a reset.
SLOT_BITS = 20
REMEMBERED_BYTES = 2**25

# Pieces shorter than this are used directly as cache keys, with the length in the last byte.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")
_ENTRY = np.dtype(
    [("head", "<u8"), ("tail", "<u8"), ("start", "<i4"), ("count", "<i4")]
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


def token_sequences(tokenizer: Broadcast[str], end_id: int, max_length: int) -> Column:
    """Tokenize ``text``, append ``end_id`` and split into sequences of at most ``max_length``."""

    def encode(texts: pa.Array) -> pa.Array:
        ids, token_counts = encoder_for(tokenizer.value).encode(texts)
        ids = np.insert(ids.view(np.int32), np.cumsum(token_counts), end_id)
        sequence_counts = token_counts // max_length + 1
        lengths = np.full(sequence_counts.sum(), max_length)
        lengths[np.cumsum(sequence_counts) - 1] = token_counts % max_length + 1
        return to_lists(to_lists(ids, lengths), sequence_counts)

    return map_texts(encode, "array<array<int>>")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)


class CachingEncoder:
    """A tokenizer with a bounded cache that keeps the two most recent pieces per hash slot."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.content.strip().isalpha() for token in added_tokens)
        )
        # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
        printable = set(ByteLevel.alphabet())
        substitutes = map(chr, count(256))
        self._spelling = "".join(
            c if c in printable else next(substitutes) for c in map(chr, range(256))
        )
        self._forget()

    def _forget(self) -> None:
        self._newer, self._older = np.zeros((2, 2**SLOT_BITS), _ENTRY)
        self._ids = array(
            "H" if max(self._tokenizer.get_vocab().values()) < 2**16 else "I"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. No special tokens are added."""
        if len(self._ids) * self._ids.itemsize > REMEMBERED_BYTES:
            self._forget()
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join([*raw, bytes(_KEY_BYTES)])
        text_offsets = lengths_to_offsets(list(map(len, raw)))
        piece_offsets = self._cuts(raw, np.frombuffer(data, np.uint8), text_offsets)
        entries = self._look_up(data, piece_offsets)
        id_offsets = lengths_to_offsets(entries["count"])
        cache_indices = np.repeat(
            entries["start"] - id_offsets[:-1], entries["count"]
        ) + np.arange(id_offsets[-1])
        ids = np.asarray(self._ids).take(cache_indices, mode="clip").astype(np.uint32)
        return ids, np.diff(id_offsets[np.searchsorted(piece_offsets, text_offsets)])

    def _cuts(
        self, texts: list[bytes], data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets: before a space or around a line feed that precedes a word, and
        between a letter and non-letter ASCII. Texts containing a special token are not split.
        """
        is_boundary = np.zeros(len(data), bool)
        if self._can_cut:
            is_letter = _is_letter_end_byte(data)
            is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            before_word = ~_is_whitespace_lead_byte(data[1:])
            line_feeds = (data[:-1] == ord("\n")) & before_word
            is_boundary[:-1] |= line_feeds | ((data[:-1] == ord(" ")) & before_word)
            is_boundary[1:] |= line_feeds
            # Don't split before a text's last byte: its lookahead byte belongs to the next text.
            is_boundary[text_offsets[1:] - 1] = False
            for text, start in zip(texts, text_offsets):
                if any(token in text for token in self._added):
                    is_boundary[start : start + len(text)] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, data: bytes, piece_offsets: np.ndarray) -> np.ndarray:
        """Return the cache entry locating each piece's token ids, encoding cache misses first."""
        sizes = np.minimum(np.diff(piece_offsets), _KEY_BYTES)
        windows = np.ndarray(
            len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
        )
        keys = windows[piece_offsets[:-1]].view("<u8").reshape(-1, 2) & _KEY_MASKS.take(
            sizes, axis=0
        )
        head = keys[:, 0]
        tail = keys[:, 1] | (sizes.view(np.uint64) << 56)
        hashes = (head + (head >> 31) + tail * _MULTIPLIER) * _MULTIPLIER
        slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)

        def is_cache_miss(
            cached: np.ndarray, indices: np.ndarray | slice
        ) -> np.ndarray:
            is_too_long = sizes[indices] == _KEY_BYTES
            return (
                is_too_long
                | (cached["head"] != head[indices])
                | (cached["tail"] != tail[indices])
            )

        entries = self._newer.take(slots)
        primary_misses = np.flatnonzero(is_cache_miss(entries, slice(None)))
        fallback_entries = self._older.take(slots[primary_misses])
        is_miss = is_cache_miss(fallback_entries, primary_misses)
        misses = primary_misses[is_miss]

        pieces = pa.LargeStringArray.from_buffers(
            len(sizes), *map(pa.py_buffer, (piece_offsets, data))
        )
        distinct = pieces.take(misses).dictionary_encode()
        id_offsets = self._learn(distinct.dictionary.to_pylist())
        codes = distinct.indices.to_numpy()
        columns = (
            head[misses],
            tail[misses],
            id_offsets[codes],
            np.diff(id_offsets)[codes],
        )
        np.place(fallback_entries, is_miss, np.rec.fromarrays(columns, _ENTRY))
        self._older.put(slots[primary_misses], entries.take(primary_misses))
        self._newer.put(slots[primary_misses], fallback_entries)
        entries.put(primary_misses, fallback_entries)
        return entries

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Cache the pieces' ids and return their offsets. Plain words skip pre-tokenization."""
        ids = self._ids
        tokenize = self._tokenizer.model.tokenize
        id_offsets = [len(self._ids)]
        for piece in pieces:
            if self._can_cut and piece.removeprefix(" ").isalpha():
                byte_level_text, _ = charmap_decode(
                    piece.encode(), "strict", self._spelling
                )
                ids.fromlist([token.id for token in tokenize(byte_level_text)])
            else:
                ids.fromlist(
                    self._tokenizer.encode(piece, add_special_tokens=False).ids
                )
            id_offsets.append(len(ids))
        return np.array(id_offsets)


def _is_whitespace_lead_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that can start a UTF-8 whitespace character."""
    return (data <= 0x20) | (data == 0xC2) | (data - 0xE1 < 3)


def _is_letter_end_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end an ASCII, Latin-1 or basic Cyrillic letter."""
    lead = data[:-1]
    mask = (data | 0x20) - ord("a") < 26
    is_times_or_divide = (data[1:] | 0x20) == 0xB7
    mask[1:] |= ((lead == 0xC3) & ~is_times_or_divide) | (lead == 0xD0) | (lead == 0xD1)
    return mask
