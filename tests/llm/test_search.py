"""Test ranked search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenderscreen.llm import norm_buckets
from tenderscreen.llm.search import TERM, Bm25Params, search_documents
from tests.building import collect_dicts, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def skewed_text(rng, n_words):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(n_words))


def reference_bm25_search(docs, items, top_k, k1_tenths, b_percent):
    def count_terms(text):
        return Counter(re.findall(TERM.encode(), (text or "").encode().lower()))

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_terms)

    def score(query_terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * len(doc_terms) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in query_terms & counts.keys()
        )

    for query_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in count_terms(text)
        }
        ranked = sorted(
            (-score(query_terms, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_terms
        )
        for rank, (negated_score, _, doc_id) in enumerate(ranked[:top_k], start=1):
            if negated_score:
                yield query_id, rank, doc_id, -negated_score


@pytest.mark.parametrize(
    ("top", "scoring", "block_terms"), [(10, (8, 90), 2**18), (3, (12, 100), 30_000)]
)
def test_ranks_and_scores_match_brute_force(spark, top, scoring, block_terms):
    rng = random.Random(top)
    docs = [(n, skewed_text(rng, rng.choice([2, 10, 80, 400]))) for n in range(10, 400)]
    docs += [(n, "Tied-TEXT, É é") for n in [None, *range(520, 500, -1), 501]]
    items = [(n, skewed_text(rng, 12)) for n in range(10, 40)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "tied É"),
        (4, "😀 12"),
        (5, LONG_TEXT),
    ]
    items += [(None, "w1 w1 w2"), (None, "w1 w1 w2")]
    corpus_df = make_edge_case_documents_df(spark, *docs)
    queries_df = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items))
    result_df = search_documents(
        corpus_df.repartition(3), queries_df, top, Bm25Params(*scoring), block_terms
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_bm25_search(EDGE_CASE_ROWS + docs, items, top, *scoring), key=str
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1,)], [(1,)])]
)
def test_returns_no_results_without_documents_or_queries(spark, docs, items):
    assert not collect_dicts(
        search_documents(
            make_documents_df(spark, docs), make_df(spark, ITEMS_SCHEMA, items)
        )
    )


def test_low_norm_buckets_are_pruned_and_few_documents_are_rescored(monkeypatch):
    rng = np.random.default_rng(1)
    bucket_sizes = []
    rescored_counts = []
    impacts = rng.integers(0, 1000, (5000, 20)) * (rng.random((5000, 20)) < 0.3)
    impacts = impacts[np.argsort(-np.linalg.norm(impacts, axis=1))]
    impacts[2500:] //= 50
    norms = np.sort(np.linalg.norm(impacts, axis=1))[::-1]
    impacts = impacts[np.argsort(-np.linalg.norm(impacts, axis=1))]
    query = norm_buckets.Query(0, np.arange(20), 4000 // np.arange(1, 21) ** 2)

    class SpyBucket(norm_buckets.Bucket):
        def __init__(self, docs):
            bucket_sizes.append(len(docs))
            super().__init__(docs)

        def rescore(self, query, candidates):
            rescored_counts.append(len(candidates))
            return super().rescore(query, candidates)

    monkeypatch.setattr(norm_buckets, "Bucket", SpyBucket)
    columns = [np.arange(5000), [query.terms] * 5000, list(impacts), norms]
    batch = pa.record_batch(columns, ["doc_id", "terms", "impacts", "norm"])
    result = norm_buckets.top_k_inner_products([batch], [query], 10)
    assert (
        result["score"].to_pylist()
        == sorted(impacts @ query.weights, reverse=True)[:10]
    )
    assert sum(bucket_sizes) <= 2500 and sum(rescored_counts) < 250
