"""Score toxicity with a weighted lexicon, matched with Aho-Corasick on normalized (folded) text.

The built-in lexicon is a small English seed. Given labelled documents, :func:`fit_lexicon` adds
words and stems that indicate toxicity in any language, and fits all weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    lit,
    log,
    substring,
    when,
)

from tenderscreen.llm.batches import (
    from_lists,
    map_texts,
    lengths_to_parent_indices,
    iter_text_slices,
    to_lists,
    to_structs,
)
from tenderscreen.llm.fitting import minimise, sigmoid, training_sample
from tenderscreen.llm.folding import fold
from tenderscreen.llm.shingles import shingle_hashes
from tenderscreen.llm.shipping import prepare_python_tasks
from tenderscreen.session import materialize, materialize_with_totals, temporary_steps

# Common English insults and threats, weighted by severity. A trailing * matches any suffix.
SEED_TERMS = {
    **dict.fromkeys(["kill yourself", "go die", "motherfuck*", "piece of shit"], 2.0),
    **dict.fromkeys(
        ["asshole*", "bastard", "bastards", "bitch*", "dickhead*", "fuck*"], 1.5
    ),
    **dict.fromkeys(
        ["cretin*", "idiot*", "imbecile*", "moron*", "scum", "scumbag*"], 1.2
    ),
    **dict.fromkeys(
        ["loser", "losers", "pathetic", "shit", "shut up", "stupid", "worthless"], 0.9
    ),
    **dict.fromkeys(["clown", "disgusting", "dumb", "hate you", "jerk", "trash"], 0.7),
}
# Harmless phrases that contain one of the terms.
SEED_EXCEPTIONS = (
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Smoothing added to each word count, so one mild term does not flag a very short text as toxic.
PRIOR_WORDS = 60
STEEPNESS = 4.0

STEM_LENGTHS = range(3, 9)
# Minimum lift (toxic-to-clean frequency ratio) and log-likelihood ratio for a learnt term.
MIN_LIFT, MIN_EVIDENCE = 4.0, 8.0
# Terms meeting these high-confidence thresholds are initialized like seed terms. Otherwise the fit
# would drop them whenever another term happens to explain the same training texts.
SURE_LIFT, SURE_EVIDENCE = 100.0, 50.0
# Number of words on each side of a word that form its context window.
CONTEXT_WORDS = 2
# The lexicon is collected and broadcast. Exceeding this limit raises instead of truncating.
MAX_LEARNT_TERMS = 1_000_000


@dataclass(frozen=True)
class TermHits:
    """Flattened term ids and their hit rates per 100 words; ``sizes`` counts the terms per text."""

    terms: np.ndarray
    rates: np.ndarray
    sizes: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 per text, where 0.5 is one weighted hit per 100 words."""
        weighted_rates = np.bincount(
            lengths_to_parent_indices(self.sizes),
            self.rates * weights[self.terms],
            len(self.sizes),
        )
        return sigmoid(STEEPNESS * (weighted_rates - 1))


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, stems (``stem*``) and phrases. Hits inside exception phrases are ignored."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = SEED_EXCEPTIONS

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each folded entry to its length and term id (None for exceptions)."""
        automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(
            _build_patterns([*self.weights, *self.exceptions])
        ):
            term_id = index if index < len(self.weights) else None
            automaton.add_word(pattern, (len(pattern), term_id))
        automaton.make_automaton()
        return automaton

    def _count(self, folded: str) -> Counter[int]:
        matches = self._automaton.iter(folded) if self.weights else ()
        spans = [
            (end - length, term_id is not None, end, term_id)
            for end, (length, term_id) in matches
        ]
        term_counts, exception_end = Counter(), -1
        for _, is_term, end, term_id in sorted(spans):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_counts[term_id] += 1
        return term_counts

    def find(self, texts: pa.Array) -> TermHits:
        """Find term hits in one slice of texts. Term ids follow the order of ``weights``."""
        terms, rates, sizes = [], [], []
        for folded in fold(texts):
            term_counts, n_words = self._count(folded), folded.count(" ") - 1
            terms += term_counts
            rates += [
                100 * count / (n_words + PRIOR_WORDS) for count in term_counts.values()
            ]
            sizes.append(len(term_counts))
        return TermHits(
            np.array(terms, np.int32), np.array(rates, np.float64), np.array(sizes)
        )


def _build_patterns(entries: Sequence[str]) -> list[str]:
    folded = fold(pa.array(entries, pa.string()))
    if not all(pattern.strip() for pattern in folded):
        raise ValueError("Every lexicon entry needs a letter")
    return [
        text[:-1] if entry.endswith("*") else text
        for entry, text in zip(entries, folded)
    ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic`` (``score >= 0.5``) and the matched ``terms``.

    Texts without hits, including null and empty texts, get the minimum score of about 0.02.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_texts(texts: pa.Array) -> pa.Array:
        weights = lexicon_broadcast.value.weights
        hits = lexicon_broadcast.value.find(texts)
        matched_terms = pa.array(list(weights), pa.string()).take(hits.terms)
        scores = hits.scores(np.fromiter(weights.values(), np.float64))
        return to_structs(score=scores, terms=to_lists(matched_terms, hits.sizes))

    result = map_texts(score_texts, "struct<score: double, terms: array<string>>")
    return docs.withColumns(
        {
            "score": result["score"],
            "toxic": result["score"] >= 0.5,
            "terms": result["terms"],
        }
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``seed`` using ``labels`` (``doc_id``, ``label``; 1 is toxic, 0 clean).

    Trains on every document in a sample of at most ``max_examples``, and considers every term that
    passes the significance test. A word counts once per text, so very long texts do not dominate.
    Returns ``seed`` unchanged unless the sample contains both classes.
    """
    with temporary_steps(docs.sparkSession):
        is_toxic = (col("label").cast("int") == 1).alias("toxic")
        sample = training_sample(docs, labels, max_examples)
        sample = materialize(sample.select("doc_id", "text", is_toxic))
        word_counts, (toxic_total, clean_total) = materialize_with_totals(
            _count_word_usage(sample), toxic=F.sum("toxic"), clean=F.sum("clean")
        )
        if not toxic_total or not clean_total:
            return seed
        candidates = _select_significant_terms(
            word_counts, toxic_total / (toxic_total + clean_total)
        )
        seed_patterns = set(_build_patterns([*seed.weights, *seed.exceptions]))
        new_terms = {
            t: candidates[t]
            for t, pattern in zip(candidates, _build_patterns([*candidates]))
            if pattern not in seed_patterns
        }
        return _refit_weights(
            replace(seed, weights={**seed.weights, **new_terms}), sample
        )


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count the independent ``toxic`` and ``clean`` texts that contain each folded ``word``.

    Counting every duplicate of a toxic text would make its rare words look like toxicity signals.
    Near-duplicates share a word's context and usually their minimum shingle hash. Independent texts
    may share a context through a stock phrase, or a minimum hash through a common footer. The usage
    count is therefore the greater of the distinct context count and distinct minimum hash count.
    """
    prepare_python_tasks()

    def extract_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"]
            for texts in iter_text_slices(batch["text"]):
                words, context_hashes, min_hashes = zip(
                    *map(_hash_first_contexts, fold(texts))
                )
                text_indices = lengths_to_parent_indices([*map(len, words)])
                columns = {"word": pa.array(words, pa.list_(pa.string())).flatten()}
                columns |= {
                    "context": np.concatenate(context_hashes),
                    "text": np.array(min_hashes)[text_indices],
                }
                yield pa.record_batch(columns | {"is_toxic": labels.take(text_indices)})
                labels = labels[len(texts) :]

    usage_count = greatest(count_distinct("context"), count_distinct("text")).alias(
        "uses"
    )
    return (
        sample.select("text", "toxic")
        .mapInArrow(
            extract_first_occurrences,
            "word string, context int, text int, is_toxic boolean",
        )
        .groupBy("word", "is_toxic")
        .agg(usage_count)
        .groupBy("word")
        .agg(
            F.sum(col("uses") * col("is_toxic").cast("int")).alias("toxic"),
            F.sum(col("uses") * (~col("is_toxic")).cast("int")).alias("clean"),
        )
    )


def _hash_first_contexts(folded: str) -> tuple[list[bytes], np.ndarray, np.int32]:
    """Return a text's distinct words, their first context hashes and its minimum context hash."""
    words = folded.encode().split()
    padding = [b""] * CONTEXT_WORDS
    context_hashes = shingle_hashes(
        padding + words + padding, 2 * CONTEXT_WORDS + 1
    ).astype(np.int32)
    first_indices = dict(zip(reversed(words), reversed(range(len(words)))))
    return (
        list(first_indices),
        context_hashes[list(first_indices.values())],
        context_hashes.min(),
    )


def _stems(word: Column) -> Column:
    stems = [
        when(F.length(word) >= length, concat(substring(word, 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    return array_compact(array(*stems))


def _select_significant_terms(
    word_counts: DataFrame, toxic_share: float
) -> dict[str, float]:
    """Return initial weights for words and stems significantly overrepresented in toxic texts."""
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        coalesce(count * log(count / ((toxic + clean) * share)), lit(0))
        for count, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )

    def meets_thresholds(min_lift: float, min_evidence: float) -> Column:
        has_min_lift = toxic / toxic_share >= min_lift * clean / (1 - toxic_share)
        return has_min_lift & (log_likelihood_ratio >= min_evidence)

    significant = materialize(
        word_counts.withColumn(
            "term", explode(array_append(_stems(col("word")), col("word")))
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(meets_thresholds(MIN_LIFT, MIN_EVIDENCE))
        .select(
            "term",
            "toxic",
            meets_thresholds(SURE_LIFT, SURE_EVIDENCE).cast("double").alias("weight"),
        )
    )
    # A stem is redundant if a more specific term covers all its toxic occurrences.
    broader_stems = array_remove(_stems(btrim("term", lit("*"))), col("term"))
    redundant = significant.select(explode(broader_stems).alias("term"), "toxic")
    selected = significant.join(redundant, ["term", "toxic"], "left_anti").select(
        "term", "weight"
    )
    if selected.count() > MAX_LEARNT_TERMS:
        raise ValueError(
            f"Over {MAX_LEARNT_TERMS} terms were learnt; use fewer examples"
        )
    return dict(sorted(selected.collect()))


def _refit_weights(
    lexicon: Lexicon,
    sample: DataFrame,
    l1: float = 1.0,
    l2: float = 0.2,
    steps: int = 200,
) -> Lexicon:
    """Fit non-negative logistic regression weights, regularized towards the current weights."""
    lexicon_broadcast = sample.sparkSession.sparkContext.broadcast(lexicon)

    def match_terms(texts: pa.Array) -> pa.Array:
        hits = lexicon_broadcast.value.find(texts)
        return to_structs(
            terms=to_lists(hits.terms, hits.sizes),
            rates=to_lists(hits.rates, hits.sizes),
        )

    hits_col = map_texts(
        match_terms, "struct<terms: array<int>, rates: array<double>>"
    ).alias("hits")
    examples = sample.select("doc_id", "toxic", hits_col).select(
        "doc_id", "toxic", "hits.*"
    )
    examples = examples.toArrow().sort_by("doc_id")
    hits = TermHits(from_lists(examples["terms"])[0], *from_lists(examples["rates"]))
    is_toxic = examples["toxic"].to_numpy()
    prior = np.fromiter(lexicon.weights.values(), np.float64)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = np.repeat(hits.scores(weights) - is_toxic, hits.sizes)
        loss_gradient = np.bincount(
            hits.terms, STEEPNESS * errors * hits.rates, len(weights)
        )
        return loss_gradient + l1 * (prior == 0) + l2 * (weights - prior)

    fitted = minimise(compute_gradient, prior, steps, lowest=0).round(3).tolist()
    weights = {term: weight for term, weight in zip(lexicon.weights, fitted) if weight}
    return replace(lexicon, weights=weights)
