"""Identify languages by multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1
penalty makes them sparse. Temperature scaling, fitted on held-out texts, then converts the scores
into calibrated probabilities.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tenderscreen.llm.batches import (
    code_points,
    from_lists,
    map_texts,
    lengths_to_offsets,
    iter_text_slices,
    to_lists,
    to_structs,
)
from tenderscreen.llm.fitting import training_sample
from tenderscreen.session import run_concurrently

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
CALIBRATION_SHARE = 5

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(n))``, elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class NgramCounts:
    """Hashed n-grams and their counts in flat arrays; ``sizes`` is each text's entry count."""

    features: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF values with sublinear term frequency, L2-normalised per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values**2, lengths_to_offsets(self.sizes)[:-1]))
        return values / np.repeat(norms, self.sizes)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``rows`` maps each feature to its row in ``weights``; row 0 is all zeros."""

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: NgramCounts) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        terms = (
            self.weights[self.rows[texts.features]] * texts.tf_idf(self.idf)[:, None]
        )
        raw_logits = np.add.reduceat(
            terms, lengths_to_offsets(texts.sizes)[:-1], dtype=np.float64
        )
        return raw_logits / self.temperature


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 5000,
    params: FtrlParams = FtrlParams(),
    max_languages: int = 512,
) -> LanguageModel:
    """Train on the documents that have a ``lang`` and at least one letter in their text.

    Document frequencies are counted over all of them. The weights and the temperature are fitted
    on a sample of at most ``max_examples`` full texts; only their n-gram counts are collected.
    Feature vectors are L2-normalised, so long texts carry no extra weight. If no document
    qualifies, the model has no languages. Model size grows with the number of languages, so
    exceeding ``max_languages`` raises ``ValueError``.
    """
    docs = docs.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset="label"
    )
    valid_docs = docs.filter(_has_letter())
    sample = training_sample(valid_docs, docs, max_examples, max_languages)
    ngram_counts = map_texts(
        _counts_as_lists, "struct<features: array<int>, counts: array<int>>"
    )
    examples = sample.select("draw", "label", ngram_counts.alias("ngrams"))
    idf, examples = run_concurrently(
        docs.sparkSession,
        lambda: _inverse_document_frequencies(valid_docs),
        lambda: examples.select("draw", "label", "ngrams.*").toArrow().sort_by("draw"),
    )

    languages, targets = np.unique(examples["label"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(targets), bool)
    for target in range(len(languages)):
        example_indices = np.flatnonzero(targets == target)
        is_holdout[example_indices[CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE]] = True
    train_counts = _extract_ngram_counts(examples.filter(~is_holdout))
    rows, weights = _fit_ftrl(train_counts, idf, targets[~is_holdout], params)
    model = LanguageModel(list(languages), idf, rows, weights)
    if not is_holdout.any():
        return model
    batches = examples.filter(is_holdout).to_batches(max_chunksize=64)
    logits = np.concatenate(
        [model.logits(_extract_ngram_counts(batch)) for batch in batches]
    )
    return replace(model, temperature=fit_temperature(logits, targets[is_holdout]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the text, and ``score``, its probability.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken by language sort order.
    """
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        def predict(texts: pa.Array) -> pa.Array:
            probs = _softmax(broadcast_model.value.logits(count_ngrams(texts)))
            labels = pa.array(broadcast_model.value.languages).take(
                probs.argmax(axis=1)
            )
            return to_structs(lang_pred=labels, score=probs.max(axis=1))

        model_output = map_texts(predict, "struct<lang_pred: string, score: double>")
        prediction = when(_has_letter(), model_output).otherwise(prediction)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps the rest to spaces."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalised = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return code_points("".join(normalised))


def count_ngrams(texts: pa.Array) -> NgramCounts:
    """Count the n-grams in one slice of texts. Empty texts still yield n-grams from the padding."""
    # Prefix each text with spaces so that no n-gram includes letters from the next text.
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text for text in texts.to_pylist()]
    letters = _build_letter_table()[code_points("".join(padded) + padding)]
    key_offsets = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(key_offsets[:-1], [len(text) for text in padded])

    keys = np.empty((MAX_NGRAM_LENGTH, len(key_prefixes)), np.uint32)
    hashes = np.uint32(0)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + letters[shift : shift + len(key_prefixes)]) * _MULTIPLIER
        np.bitwise_or(key_prefixes, hashes >> (32 - FEATURE_BITS), out=keys[shift])
    keys, counts = np.unique(keys, return_counts=True)
    features = (keys & (2**FEATURE_BITS - 1)).astype(np.int32)
    return NgramCounts(
        features, counts.astype(np.int32), np.diff(np.searchsorted(keys, key_offsets))
    )


def _counts_as_lists(texts: pa.Array) -> pa.Array:
    ngrams = count_ngrams(texts)
    return to_structs(
        features=to_lists(ngrams.features, ngrams.sizes),
        counts=to_lists(ngrams.counts, ngrams.sizes),
    )


def _extract_ngram_counts(examples: pa.Table | pa.RecordBatch) -> NgramCounts:
    return NgramCounts(
        from_lists(examples["features"])[0], *from_lists(examples["counts"])
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts; an extra last slot counts the documents."""
    n_slots = 2**FEATURE_BITS + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_slots, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for texts in iter_text_slices(batch["text"]):
                np.add.at(totals, count_ngrams(texts).features, 1)
        seen_features = np.flatnonzero(totals)
        yield pa.record_batch(
            {"feature": seen_features, "texts": totals[seen_features]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    doc_freqs = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.zeros(n_slots)
    totals[doc_freqs["feature"].to_numpy()] = doc_freqs["texts"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_ftrl(
    texts: NgramCounts, idf: np.ndarray, targets: np.ndarray, params: FtrlParams
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal one text at a time and return the model's ``rows`` and ``weights``."""
    seen_features, features = np.unique(texts.features, return_inverse=True)
    values = texts.tf_idf(idf)
    offsets = lengths_to_offsets(texts.sizes)
    z_accum = np.zeros((len(seen_features), targets.max(initial=-1) + 1), np.float32)
    n_accum = np.zeros_like(z_accum)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -params.l1, params.l1) - z
        return thresholded / ((params.beta + np.sqrt(n)) / params.alpha + params.l2)

    for _ in range(params.epochs):
        for start, stop, target in zip(offsets, offsets[1:], targets):
            doc_features = features[start:stop]
            doc_values = values[start:stop]
            z, n = z_accum.take(doc_features, axis=0), n_accum.take(
                doc_features, axis=0
            )
            weights = compute_weights(z, n)
            errors = _softmax(doc_values @ weights)
            errors[target] -= 1
            gradient = np.outer(doc_values, errors)
            n_accum[doc_features] = updated_n = n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(n)) / params.alpha
            z_accum[doc_features] = z + gradient - sigma * weights

    weights = compute_weights(z_accum, n_accum)
    is_active = weights.any(axis=1)
    rows = np.zeros(2**FEATURE_BITS, np.int32)
    rows[seen_features[is_active]] = 1 + np.arange(is_active.sum())
    return rows, np.pad(weights[is_active], ((1, 0), (0, 0)))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy, to within about two percent.

    Labels are smoothed with a pseudo-count of one error, as in Platt scaling. Otherwise a sample
    without errors would drive the temperature to zero.
    """
    smoothing = 1 / (len(targets) + 2)
    soft_targets = (1 - smoothing) * np.eye(logits.shape[1])[
        targets
    ] + smoothing / logits.shape[1]

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            np.logaddexp.reduce(scaled, axis=1) - np.vecdot(soft_targets, scaled)
        )

    return float(min(np.geomspace(0.05, 20, 151), key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
