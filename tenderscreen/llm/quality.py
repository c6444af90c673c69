"""Score document quality by labelling each line good or bad with a linear-chain CRF.

Each line is represented by language-agnostic character class, word and repetition features, and is
classified using the previous and next lines as context.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, size

from tenderscreen.llm.batches import (
    code_points,
    from_lists,
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_lists,
    to_structs,
)
from tenderscreen.llm.crf import ChainCrf
from tenderscreen.llm.fitting import training_sample
from tenderscreen.session import materialize, temporary_steps

LETTER, CAPITAL, DIGIT, SPACE, STOP, PAUSE, SYMBOL = KINDS = range(7)
# Sentence-ending punctuation and common mid-sentence punctuation.
TERMINAL_PUNCTUATION = ".!?…。！？"
INLINE_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡，、"
NUM_FEATURES = len(KINDS) + 9
SPLICED_DOCUMENTS = 4

_SCORES = "struct<score: double, lines: array<struct<number: long, chance: double, good: boolean>>>"


@dataclass(frozen=True)
class LineFeatures:
    """Document index, line number, length and features for each non-blank line in a batch."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with the means and scales used to standardise its features."""

    means: np.ndarray
    spreads: np.ndarray
    field: ChainCrf


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_lines: int = 200_000,
    l2: float = 3.0,
    steps: int = 80,
) -> QualityModel:
    """Fit a model on document-level ``labels`` (``doc_id``, ``label``; 1 is good, 0 is bad).

    The sample is capped at ``max_examples`` documents and ``max_lines`` lines, with half of each
    limit per class. Documents are never truncated: a class over its line limit drops its longest
    documents, so one very long document cannot displace the rest. Lines inherit their document's
    label. Each training sequence concatenates several documents so that the CRF also sees
    transitions between labels. With no labels, every line gets a probability of 0.5.
    """
    with temporary_steps(docs.sparkSession):
        features_col = map_texts(_features_as_lists, "array<array<double>>").alias(
            "lines"
        )
        sample = training_sample(docs, labels, max_examples)
        sample = materialize(sample.select("draw", "doc_id", "label", features_col))
        lines = (
            sample.filter(
                ~col("doc_id").isin(_find_docs_over_line_limit(sample, max_lines // 2))
            )
            .select(
                "draw",
                "doc_id",
                "label",
                posexplode("lines").alias("number", "features"),
            )
            .toArrow()
            .sort_by([(name, "ascending") for name in ("draw", "doc_id", "number")])
        )
    features = from_lists(lines["features"])[0].reshape(-1, NUM_FEATURES)
    means = np.zeros(NUM_FEATURES)
    scales = np.ones(NUM_FEATURES)
    if len(features):
        means = features.mean(axis=0)
        scales = features.std(axis=0) + 0.05
    is_start = np.zeros(len(features), bool)
    is_start[np.flatnonzero(lines["number"].to_numpy() == 0)[::SPLICED_DOCUMENTS]] = (
        True
    )
    inputs = _add_neighbour_features((features - means) / scales, is_start)
    is_good = lines["label"].to_numpy() == 1
    return QualityModel(
        means, scales, ChainCrf.fit(inputs, is_start, is_good, l2, steps)
    )


def _find_docs_over_line_limit(
    sample: DataFrame, max_lines_per_class: int
) -> list[int]:
    """Return the smallest set of document IDs to drop to keep each class within the line limit."""
    line_totals, excluded_ids = Counter(), []
    line_counts = sample.select(size("lines"), "doc_id", col("label").cast("int") == 1)
    for num_lines, doc_id, is_good in sorted(line_counts.collect()):
        line_totals[is_good] += num_lines
        if line_totals[is_good] > max_lines_per_class:
            excluded_ids.append(doc_id)
    return excluded_ids


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the expected fraction of characters in good lines) and ``lines`` columns.

    For each non-blank line, ``lines`` holds its 0-based ``number``, its probability of being good
    (``chance``) and its predicted label (``good``). Null, empty or blank text has no such lines and
    scores 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = describe_lines(texts)
        is_start = np.diff(lines.owners, prepend=-1) > 0
        inputs = _add_neighbour_features(
            (lines.features - model.means) / model.spreads, is_start
        )
        probabilities, _ = model.field.expectations(inputs, is_start)
        good_length = np.bincount(
            lines.owners, lines.lengths * probabilities, len(texts)
        )
        total_length = np.bincount(lines.owners, lines.lengths, len(texts))
        predictions = to_structs(
            number=lines.numbers, chance=probabilities, good=probabilities >= 0.5
        )
        return to_structs(
            score=good_length / np.maximum(total_length, 1),
            lines=to_lists(
                predictions, np.bincount(lines.owners, minlength=len(texts))
            ),
        )

    scores = map_texts(score_batch, _SCORES)
    return docs.withColumns({"score": scores["score"], "lines": scores["lines"]})


def _add_neighbour_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, sequence start/end flags and a bias term."""
    is_end = np.roll(is_start, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_start[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_end[:, None]
    return np.column_stack(
        [
            features,
            prev_features,
            next_features,
            is_start,
            is_end,
            np.ones(len(is_start)),
        ]
    )


def _features_as_lists(texts: pa.Array) -> pa.Array:
    lines = describe_lines(texts)
    rows = to_lists(lines.features.ravel(), np.full(len(lines.owners), NUM_FEATURES))
    return to_lists(rows, np.bincount(lines.owners, minlength=len(texts)))


def describe_lines(texts: pa.Array) -> LineFeatures:
    """Split a batch of texts on newlines and extract features for each non-blank line."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines_by_doc).to_numpy()
    lines = pc.utf8_trim_whitespace(lines_by_doc.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    non_blank = np.flatnonzero(lengths)
    lines = lines.take(non_blank)
    lengths = lengths[non_blank]
    doc_indices = lengths_to_parent_indices(line_counts)[non_blank]
    columns = [
        *_character_features(lines, lengths),
        *_word_features(lines, doc_indices),
    ]
    return LineFeatures(
        doc_indices,
        non_blank - lengths_to_offsets(line_counts)[doc_indices],
        lengths,
        np.column_stack(columns),
    )


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = (
        CAPITAL if name == "Lu" else class_by_category.get(name[0], SYMBOL)
        for name in categories
    )
    table = np.fromiter(char_classes, np.uint8)
    for characters, char_class in (
        ("\t\r", SPACE),
        (TERMINAL_PUNCTUATION, STOP),
        (INLINE_PUNCTUATION, PAUSE),
    ):
        table[code_points(characters)] = char_class
    return table


def _character_features(lines: pa.Array, lengths: np.ndarray) -> Iterator[np.ndarray]:
    char_classes = _build_character_class_table()[
        code_points("".join(lines.to_pylist()))
    ]
    flat_indices = np.repeat(np.arange(len(lines)) * len(KINDS), lengths) + char_classes
    counts = np.bincount(flat_indices, minlength=len(lines) * len(KINDS)).reshape(
        -1, len(KINDS)
    )
    offsets = lengths_to_offsets(lengths)
    yield from counts.T / lengths
    yield np.log(lengths)
    yield char_classes[offsets[:-1]] == CAPITAL
    yield char_classes[offsets[1:] - 1] == STOP


def _word_features(lines: pa.Array, doc_indices: np.ndarray) -> Iterator[np.ndarray]:
    words_by_line = pc.ascii_split_whitespace(lines)
    word_counts = pc.list_value_length(words_by_line).to_numpy()
    line_indices = lengths_to_parent_indices(word_counts)
    words = words_by_line.flatten()
    word_lengths = pc.utf8_length(words).to_numpy()
    word_ids = _factorize(words)
    # The first word of a line has no predecessor, so use a sentinel ID.
    prev_ids = np.where(
        np.diff(line_indices, prepend=-1) > 0, len(word_ids), np.roll(word_ids, 1)
    )

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(lines)) / word_counts

    yield np.log(average_by_line(word_lengths))
    yield average_by_line(word_lengths <= 3)
    yield average_by_line(word_ids == prev_ids)
    yield average_by_line(_is_duplicate_in_scope(word_ids, line_indices))
    yield average_by_line(
        _is_duplicate_in_scope(
            _factorize(prev_ids * len(word_ids) + word_ids), doc_indices[line_indices]
        )
    )
    yield _is_duplicate_in_scope(_factorize(lines), doc_indices)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes in ``[0, len(values))``."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_duplicate_in_scope(ids: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of IDs that occur more than once within their scope."""
    codes = _factorize(scopes * len(ids) + ids)
    return np.bincount(codes)[codes] > 1
