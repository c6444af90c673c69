"""Compress token ids with an adaptive, context-mixing range coder, in independent blocks.

Three predictions are mixed for each id: the frequency of each id (order 0), the id that last
followed the previous one (order 1), and the id that last followed the previous two (order 2). The
weights adapt to each prediction's hit rate. The model is reset for each block and all arithmetic is
on exact integers, so any block can be decoded independently on any machine.

Coding is sequential within a block, so NumPy vectorizes across blocks, one id per block per step.

Block layout (little-endian): ``HEADER`` (16-bit counts of ids, distinct ids and wide gaps, then the
CRC-32 of the ids as 32-bit integers); the delta-encoded distinct ids, one byte per gap, with 255 as
the escape value for the next wide gap; the wide gaps in 32 bits; and the payload in 16-bit words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from tenderscreen.llm.batches import lengths_to_offsets

BLOCK_IDS = 4096
ID_LIMIT = 2**22
HEADER = struct.Struct("<HHHI")

_WIDE_GAP = 255
# The coder's interval is 2**32 to 2**48 wide, and all counts and weights of a step add up to less
# than 2**16, so renormalization needs at most one word per step.
_MOST_PARTS = 2**16 - 2
_WORD_BITS = 16
_WINDOW_WORDS = 3
_NARROW, _WORD = 2.0**32, 2.0**_WORD_BITS
# Steps at which the order-0 counts and the weights are updated from the symbols coded so far.
_MODEL_UPDATE_POSITIONS = frozenset([64, 256, 512, 1024, 2048])
_PAIR_SLOTS = 2**11
_PAIR_MULTIPLIER = np.uint16(1265)
_PAIR_MASK = np.uint16(_PAIR_SLOTS - 1)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails its checksum."""


class _MixtureModel:
    """Per-block models, vectorized. A symbol is an id's rank among the distinct ids of its block.

    A symbol's interval width is its order-0 count plus the weight of each higher order that
    predicts it. Each block has two sets of weights: one used after an order-2 miss and one used
    after an order-2 hit.
    """

    def __init__(self, sizes: np.ndarray, symbols: np.ndarray):
        self.sizes = sizes
        self.symbols = symbols
        self.step = 0
        self.counted = 0
        self.firsts = lengths_to_offsets(sizes)[:-1]
        self.pair_tables = np.arange(len(sizes)) * _PAIR_SLOTS
        # Pack each symbol's state into one 64-bit value, since memory access is the bottleneck.
        self.facts = np.zeros(sizes.sum(), "<u8")
        self.below, self.counts, self.followers, _ = _unpack_uint16(self.facts)
        self.counts[:] = 1
        self.pair_followers = np.zeros(len(sizes) * _PAIR_SLOTS, np.uint16)
        self.guesses = np.zeros((2, len(sizes)), np.uint16)
        self.last, self.context, self.pair = (
            self.guesses[0].copy(),
            self.firsts,
            self.pair_tables,
        )
        # Whether each order had a hit at the previous step; row 0 is the initial state.
        self.hits = np.zeros((len(symbols) + 1, 2, len(sizes)), bool)
        self._update()

    def _update(self) -> None:
        recent = self.symbols[self.counted : self.step].T + self.firsts[:, None]
        counts = self.counts + np.bincount(
            recent.ravel(), minlength=len(self.facts)
        ).astype("u2")
        self.counted, self.owners, totals = self.step, None, self.sizes + self.step
        self.first_slots, self.last_slot = lengths_to_offsets(totals)[:-1], (
            totals - 1
        ).astype(np.uint16)
        self.counts[:], self.below[:] = counts, self._within_blocks(counts)

        order1_hit, order2_hit = self.hits[1 : self.step + 1].swapaxes(0, 1)
        weights = []
        for in_state in (~self.hits[: self.step, 1], self.hits[: self.step, 1]):
            num_steps, order1_count, order2_count = (
                mask.sum(axis=0, dtype=np.uint16).astype(np.int64)
                for mask in (
                    in_state,
                    in_state & order1_hit & ~order2_hit,
                    in_state & order2_hit,
                )
            )
            # An order's weight relative to the counts is its hits over the misses of both orders.
            target_weight = (
                totals
                * (order1_count + order2_count)
                // (num_steps - order1_count - order2_count + 2)
            )
            weight_sum = np.minimum(target_weight, _MOST_PARTS - totals)
            order1_weight = (
                weight_sum * order1_count // np.maximum(order1_count + order2_count, 1)
            )
            weights.append(
                np.array(
                    [totals + weight_sum, order1_weight, weight_sum - order1_weight],
                    np.uint16,
                )
            )
        self.after_miss, self.bonus = weights[0], weights[1] - weights[0]
        self._weigh(self.hits[self.step, 1])

    def _within_blocks(self, counts: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the counts within each block. Overflows cancel out."""
        prefix_sums = np.cumsum(counts, dtype=np.uint16) - counts
        return prefix_sums - np.repeat(prefix_sums[self.firsts], self.sizes)

    def _weigh(self, order2_hit: np.ndarray) -> None:
        selected = self.after_miss + self.bonus * order2_hit
        self.total, self.weights = selected[0].astype(np.float64), selected[1:]

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``point``."""
        order2_first = self.guesses[1] < self.guesses[0]
        # Start of each prediction's weight. The cast keeps the low 16 bits of ``facts``, ``below``.
        weight_starts = _take_unchecked(self.facts, self.firsts + self.guesses).astype(
            np.uint16
        )
        weight_starts += self.weights[::-1] * np.array(
            [order2_first, ~order2_first], np.uint16
        )
        weight_below = np.minimum(
            np.maximum(point, weight_starts) - weight_starts, self.weights
        )
        slot = np.minimum(point - weight_below[0] - weight_below[1], self.last_slot)
        if self.owners is None:
            self.owners = np.repeat(
                self._within_blocks(np.ones_like(self.counts)), self.counts
            )
        return _take_unchecked(self.owners, self.first_slots + slot)

    def accept(self, symbol: np.ndarray) -> np.ndarray:
        """Return the start and size of the symbol's interval, and advance the model by one step."""
        self.followers[self.context] = self.pair_followers[self.pair] = symbol
        self.symbols[self.step] = symbol
        self.step += 1
        self.context = self.firsts + symbol
        self.pair = self.pair_tables + (
            (self.last * _PAIR_MULTIPLIER + symbol) & _PAIR_MASK
        )
        symbol_state = _unpack_uint16(_take_unchecked(self.facts, self.context))

        hits = np.equal(self.guesses, symbol, out=self.hits[self.step])
        weight_masks = np.array([self.guesses < symbol, hits], np.uint16)
        adjustments = self.weights * weight_masks
        interval = adjustments[:, 0] + adjustments[:, 1] + symbol_state[:2]

        self.last = symbol
        self.guesses[0], self.guesses[1] = symbol_state[2], _take_unchecked(
            self.pair_followers, self.pair
        )
        self._weigh(weight_masks[1, 1])
        if self.step in _MODEL_UPDATE_POSITIONS:
            self._update()
        return interval.astype(np.float64)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be in bounds, in two thirds of the time."""
    return table.take(indices, mode="clip")


def _unpack_uint16(packed: np.ndarray) -> np.ndarray:
    """Return views of the four 16-bit fields of each value, least significant first."""
    return packed.view("<u2").reshape(-1, 4).T


def compress(ids: np.ndarray) -> list[bytes]:
    """Split token ids below ``ID_LIMIT`` into blocks of ``BLOCK_IDS`` and encode each block."""
    if not len(ids):
        return []
    if not 0 <= ids.min() <= (max_id := int(ids.max())) < ID_LIMIT:
        raise ValueError(f"Token ids must be from 0 to {ID_LIMIT - 1}")
    blocks = np.split(
        ids.astype("<u4", copy=False), range(BLOCK_IDS, len(ids), BLOCK_IDS)
    )
    symbols = np.zeros((len(blocks), len(blocks[0])), np.uint16)
    id_to_symbol = np.empty(max_id + 1, np.uint16)
    headers = []
    alphabet_sizes = []
    for block_index, block in enumerate(blocks):
        indices = block.astype(np.intp)
        is_present = np.zeros(max_id + 1, bool)
        is_present[indices] = True
        alphabet = np.flatnonzero(is_present)
        id_to_symbol[alphabet] = np.arange(len(alphabet), dtype=np.uint16)
        symbols[block_index, : len(block)] = _take_unchecked(id_to_symbol, indices)
        headers.append(_encode_header(block, alphabet))
        alphabet_sizes.append(len(alphabet))
    symbols = symbols.T.copy()
    payloads = _encode(
        _MixtureModel(np.array(alphabet_sizes), symbols), len(blocks[-1])
    )
    return [header + payload for header, payload in zip(headers, payloads)]


def _encode_header(block: np.ndarray, alphabet: np.ndarray) -> bytes:
    gaps = alphabet.astype("<u4")
    gaps[1:] = gaps[1:] - gaps[:-1]
    wide_gaps = gaps[gaps >= _WIDE_GAP]
    header = HEADER.pack(len(block), len(alphabet), len(wide_gaps), zlib.crc32(block))
    return (
        header
        + np.minimum(gaps, _WIDE_GAP).astype(np.uint8).tobytes()
        + wide_gaps.tobytes()
    )


def _encode(model: _MixtureModel, last_block_length: int) -> list[bytes]:
    """Return each block's payload. The last block is padded, and its encoded padding is truncated.

    The interval is stored in floats, which are faster and exact for integers of this size.
    """
    num_steps, num_blocks = model.symbols.shape
    # Word ``k`` of block ``b`` is at index ``k * num_blocks + b``.
    words = np.zeros((num_steps + _WINDOW_WORDS) * num_blocks, np.int32)
    pos, low, width = (
        np.arange(num_blocks),
        np.zeros(num_blocks),
        np.full(num_blocks, _NARROW * _WORD),
    )
    for symbol in model.symbols:
        unit = np.floor(width / model.total)
        start, size = model.accept(symbol)
        low, width = low + unit * start, unit * size
        needs_renorm = width < _NARROW
        shifts = needs_renorm.astype(np.float64)
        top_word = np.floor(low * (1 / _NARROW)) * shifts
        scale = shifts * (_WORD - 1) + 1
        words[pos] = top_word.astype(np.int32)
        pos, low, width = (
            pos + needs_renorm * num_blocks,
            (low - top_word * _NARROW) * scale,
            width * scale,
        )
        if model.step == last_block_length:
            last_block_end = pos[-1] + _WINDOW_WORDS * num_blocks
    for _ in range(_WINDOW_WORDS):
        words[pos], low = np.divmod(low, _NARROW)
        pos, low = pos + num_blocks, low * _WORD

    # Propagate carries into the preceding word; a block's first word never overflows.
    words = words[: pos.max()]
    carry_indices = np.flatnonzero(words >= 2**_WORD_BITS)
    while len(carry_indices):
        words[carry_indices] -= 2**_WORD_BITS
        words[carry_indices - num_blocks] += 1
        carry_indices = (
            carry_indices[words[carry_indices - num_blocks] >= 2**_WORD_BITS]
            - num_blocks
        )
    pos[-1], words = last_block_end, words.astype("<u2")
    return [
        words[block:end:num_blocks].copy().tobytes() for block, end in enumerate(pos)
    ]


def decompress(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode and concatenate any blocks. Raises :class:`CorruptBlockError` if a checksum fails."""
    if not blocks:
        return np.empty(0, "<u4")
    lengths, checksums, alphabets, payloads = zip(*map(_parse_block, blocks))
    symbols = np.empty((max(lengths), len(blocks)), np.uint16)
    _decode(
        _MixtureModel(np.array([len(alphabet) for alphabet in alphabets]), symbols),
        payloads,
    )
    decoded = [
        ids.take(row[:length])
        for ids, row, length in zip(alphabets, symbols.T, lengths)
    ]
    for block_index, (ids, checksum) in enumerate(zip(decoded, checksums)):
        if zlib.crc32(ids) != checksum:
            raise CorruptBlockError(f"Block {block_index} fails its checksum")
    return np.concatenate(decoded)


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        length, alphabet_size, num_wide_gaps, checksum = HEADER.unpack_from(block)
        if not 0 < alphabet_size <= length <= BLOCK_IDS:
            raise ValueError("impossible counts")
        gaps = np.frombuffer(block, np.uint8, alphabet_size, HEADER.size).astype("<u4")
        gaps[gaps == _WIDE_GAP] = np.frombuffer(
            block, "<u4", num_wide_gaps, HEADER.size + alphabet_size
        )
        payload = np.frombuffer(
            block, "<u2", offset=HEADER.size + alphabet_size + 4 * num_wide_gaps
        )
    except (ValueError, struct.error) as error:
        raise CorruptBlockError(f"A block is malformed: {error}") from error
    return length, checksum, np.cumsum(gaps, dtype="<u4"), payload


def _decode(model: _MixtureModel, payloads: Sequence[np.ndarray]) -> None:
    """Decode into ``model.symbols``. Exhausted or corrupt blocks safely yield arbitrary symbols."""
    words = np.concatenate(
        [*payloads, np.zeros(len(model.symbols) + _WINDOW_WORDS, np.uint16)]
    )
    pos = lengths_to_offsets([len(payload) for payload in payloads])[:-1]
    offset = np.zeros(len(payloads))
    width = np.full(len(payloads), _NARROW * _WORD)
    for _ in range(_WINDOW_WORDS):
        pos, offset = pos + 1, offset * _WORD + words[pos]
    for _ in range(len(model.symbols)):
        unit = np.floor(width / model.total)
        start, size = model.accept(model.symbol_at((offset / unit).astype(np.uint16)))
        width = unit * size
        offset = np.minimum(offset - unit * start, width)
        needs_renorm = width < _NARROW
        scale = needs_renorm * (_WORD - 1) + 1
        word = _take_unchecked(words, pos) * needs_renorm
        pos = pos + needs_renorm
        offset = offset * scale + word
        width = width * scale
