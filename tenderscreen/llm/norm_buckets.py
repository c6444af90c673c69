"""Top-k inner product search over sparse integer vectors, based on LEMP (Teflioudi et al., 2015).

Documents arrive sorted by descending norm and are split into buckets of similar norm. Each query
tracks its current top k results and uses the lowest score as its threshold. Search has three steps:

1. Skip a bucket if the Cauchy-Schwarz bound for its largest norm is below the threshold.
2. Within a bucket, scan only the query's highest-weighted terms. Bound the contribution of the
   remaining terms by their maximum impacts in the bucket and by both vectors' residual norms.
3. Rescore the candidates that can still reach the threshold using exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tenderscreen.llm.batches import (
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

# Start a new bucket when the norm drops below this fraction of the bucket's largest norm.
BUCKET_RATIO = 0.75
# Scan terms until the remaining ones can contribute less than this fraction of the threshold.
MAX_UNREAD_FRACTION = 0.5
# Tolerance on the bounds, well above floating-point error so that no true result is pruned.
EPSILON = 1e-9

# Field order is the sort key: an ascending sort ranks results from best to worst.
_RESULT = np.dtype([("loss", np.int64), ("has_no_id", bool), ("doc_id", np.int64)])


@dataclass(frozen=True)
class Query:
    """A sparse query vector with an ID (``number``), ascending ``terms`` and positive ``weights``."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


class Bucket:
    """An inverted index over documents (``doc_id``, ``terms``, ``impacts``, ``norm``)."""

    def __init__(self, docs: pa.RecordBatch):
        self._docs = docs
        self._norms = docs["norm"].to_numpy()
        terms, sizes = from_lists(docs["terms"])
        order = np.argsort(terms, kind="stable")
        self._holders = lengths_to_parent_indices(sizes)[order]
        self._impacts = from_lists(docs["impacts"])[0][order].astype(np.float64)
        self._terms, self._sizes = np.unique(terms, return_counts=True)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._highest = np.maximum.reduceat(self._impacts, self._starts)

    def candidates(self, query: Query, threshold: int, k: int) -> np.ndarray:
        """Return indices of documents that may reach ``threshold`` and this bucket's top ``k``."""
        term_indices, is_indexed = _search_sorted(self._terms, query.terms)
        weight_order = np.argsort(-query.weights[is_indexed], kind="stable")
        term_indices = term_indices[is_indexed][weight_order]
        weights = query.weights[is_indexed][weight_order].astype(np.float64)
        max_impact_bounds = _suffix_sums(weights * self._highest[term_indices])
        query_residual_norms = np.sqrt(_suffix_sums(weights**2))
        residual_bounds = np.minimum(
            max_impact_bounds, query_residual_norms * self._norms[0]
        )
        if residual_bounds[0] * (1 + EPSILON) < threshold:
            return term_indices[:0]

        num_scanned = np.count_nonzero(
            residual_bounds >= MAX_UNREAD_FRACTION * threshold
        )
        sizes = self._sizes[term_indices[:num_scanned]]
        offsets = lengths_to_offsets(sizes)
        postings = np.repeat(
            self._starts[term_indices[:num_scanned]] - offsets[:-1], sizes
        ) + np.arange(offsets[-1])
        doc_indices = self._holders[postings]
        impacts = self._impacts[postings]
        partial_scores = np.bincount(
            doc_indices,
            impacts * np.repeat(weights[:num_scanned], sizes),
            len(self._norms),
        )
        scanned_sq_norms = np.bincount(doc_indices, impacts**2, len(self._norms))
        doc_residual_norms = np.sqrt(self._norms**2 * (1 + EPSILON) - scanned_sq_norms)
        upper_bounds = partial_scores + np.minimum(
            max_impact_bounds[num_scanned],
            query_residual_norms[num_scanned] * doc_residual_norms,
        )
        competitive_scores = partial_scores[partial_scores > threshold]
        if len(competitive_scores) >= k:
            threshold = np.partition(competitive_scores, -k)[-k]
        return np.flatnonzero(upper_bounds * (1 + EPSILON) >= threshold)

    def rescore(self, query: Query, candidates: np.ndarray) -> np.ndarray:
        """Compute exact scores for the candidate documents."""
        docs = self._docs.take(candidates)
        terms, sizes = from_lists(docs["terms"])
        positions, is_query_term = _search_sorted(query.terms, terms)
        products = (
            query.weights[positions] * is_query_term * from_lists(docs["impacts"])[0]
        )
        results = np.empty(len(candidates), _RESULT)
        results["loss"] = -np.add.reduceat(products, lengths_to_offsets(sizes)[:-1])
        results["has_no_id"] = docs["doc_id"].is_null()
        results["doc_id"] = docs["doc_id"].fill_null(0)
        return results


def top_k_inner_products(
    batches: Iterable[pa.RecordBatch], queries: Sequence[Query], k: int
) -> pa.RecordBatch:
    """Return the top ``k`` documents with a positive ``score`` for each ``query``.

    Ties are broken by ascending ID. Batches must contain non-empty vectors of non-negative
    impacts, sorted by descending ``norm``.
    """
    query_norms = np.array([np.linalg.norm(query.weights) for query in queries])
    top_results = [np.empty(0, _RESULT) for _ in queries]
    thresholds = np.ones(len(queries), np.int64)
    for docs in _iter_norm_buckets(batches):
        active_queries = np.flatnonzero(
            query_norms * docs["norm"][0].as_py() * (1 + EPSILON) >= thresholds
        )
        bucket = Bucket(docs) if len(active_queries) else None
        for index in active_queries:
            candidates = bucket.candidates(queries[index], thresholds[index], k)
            if len(candidates):
                merged = np.concatenate(
                    [top_results[index], bucket.rescore(queries[index], candidates)]
                )
                top_results[index] = np.sort(
                    merged[merged["loss"] <= -thresholds[index]]
                )[:k]
                if len(top_results[index]) == k:
                    thresholds[index] = -top_results[index]["loss"][-1]

    results = np.concatenate(top_results)
    return pa.record_batch(
        {
            "query": np.repeat(
                [query.number for query in queries], [*map(len, top_results)]
            ),
            "doc_id": pa.array(
                results["doc_id"].copy(), mask=results["has_no_id"].copy()
            ),
            "score": -results["loss"],
        }
    )


def _iter_norm_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        while len(batch):
            norms = batch["norm"].to_numpy()
            size = np.count_nonzero(norms >= BUCKET_RATIO * norms[0])
            yield batch[:size]
            batch = batch[size:]


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each target; return the positions and a mask of exact matches."""
    positions = np.searchsorted(sorted_values[:-1], targets)
    return positions, sorted_values[positions] == targets


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the suffix sums of ``values`` with a trailing zero."""
    return np.append(np.cumsum(values[::-1])[::-1], 0)
