"""Rank all documents for each query by exact BM25, using integer scores.

A score is the inner product of a document's impact vector and a query's term weight vector. Each
task searches its own documents with :mod:`norm_buckets` and emits only its top hits, so no text or
vector is shuffled. Queries are broadcast instead, in blocks with a bounded number of terms.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sqrt,
    transform,
    translate,
    xxhash64,
)

from tenderscreen.functions.times import floor_div
from tenderscreen.llm.batches import (
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_lists,
    to_structs,
)
from tenderscreen.llm.norm_buckets import Query, top_k_inner_products
from tenderscreen.operators.common.ordering import (
    running_row_number,
    with_window_measures,
    running_sum,
)
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.session import (
    keeps_only_result,
    materialize,
    materialize_with_totals,
    get_task_count,
)
from tenderscreen.sources.warehouse import empty_table

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 2**22

_TERM_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_HITS = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25's ``k1`` in tenths and ``b`` in percent, so that scores need no floating point."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    @staticmethod
    def weight(num_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_length: Column, num_docs: int, total_length: int) -> Column:
        """Return the term frequency, in thousandths, that gives half the maximum impact at this length."""
        scaled_length = doc_length.cast("decimal(19,0)") * (self.b_percent * num_docs)
        relative_length = call_function("div", scaled_length, lit(total_length))
        return self.k1_tenths * (100 - self.b_percent + relative_length)

    @staticmethod
    def impact(term_freq: Column, damping: Column) -> Column:
        """Return the saturated term frequency in millionths."""
        term_freq = term_freq.cast("long")
        return call_function(
            "div", 10**9 * term_freq, 1000 * term_freq + damping
        ).cast("int")


@keeps_only_result
def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25Params = Bm25Params(),
    block_terms: int = 2**18,
) -> DataFrame:
    """Return the ``top`` documents with a positive score for each query (``item_id``, ``text``).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``; other columns are
    ignored. Ties are broken by ``doc_id``, nulls last. Every row of ``docs`` is a document, so
    duplicate rows are counted and ranked separately. Query rows with the same id, including null,
    are merged into one query of distinct terms. A null or empty text has no terms, so it never
    matches and is excluded from the corpus statistics.

    The corpus is scanned once per block of queries. Each block is collected and broadcast, and
    has fewer than ``block_terms`` terms, excluding those of its last query.
    """
    if top < 1 or block_terms < 1:
        raise ValueError("top and block_terms must be positive")
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = explode(regexp_extract_all(lowercased, lit(TERM), 0)).alias("term")
    query_terms = queries.select("item_id", term).groupBy("item_id")
    query_terms = materialize(query_terms.agg(collect_set("term").alias("terms")))
    numbered = with_window_measures(
        query_terms,
        [],
        ["item_id"],
        query=running_row_number(),
        end=running_sum(size("terms")),
    )
    query_terms, (blocks,) = materialize_with_totals(
        numbered.withColumn(
            "block", floor_div(col("end") - size("terms"), block_terms)
        ),
        blocks=collect_set("block"),
    )

    texts = docs.select(col("doc_id").cast("long"), "text")
    hits = [empty_table(docs.sparkSession, _HITS)]
    for block in blocks:
        block_queries = (
            query_terms.filter(col("block") == block).select("query", "terms").toArrow()
        )
        hits.append(_search_block(texts, block_queries, top, scoring))
    ranked = lookup_join(
        _select_top_hits(union_all(hits), top),
        query_terms.select("query", "item_id"),
        "query",
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _select_top_hits(hits: DataFrame, top: int, *partition_cols: Column) -> DataFrame:
    order = desc("score"), asc_nulls_last("doc_id")
    rank = row_number().over(
        Window.partitionBy("query", *partition_cols).orderBy(*order)
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= top)


@keeps_only_result
def _search_block(
    texts: DataFrame, asked: pa.Table, top: int, scoring: Bm25Params
) -> DataFrame:
    """Return a bounded superset of the ``top`` hits for each query in the block ``asked``."""
    encoded_terms = pc.list_flatten(asked["terms"]).combine_chunks().dictionary_encode()
    term_counts, (num_docs, total_length) = materialize_with_totals(
        _count_terms(texts, encoded_terms.dictionary),
        documents=count("*"),
        total_length=F.sum("length"),
    )
    weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    # This collects at most one row per term in the block.
    for term_id, doc_freq in (
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    ):
        weights[term_id] = scoring.weight(num_docs, doc_freq)
    queries = list(
        _build_weighted_queries(asked, encoded_terms.indices.to_numpy(), weights)
    )
    if not queries:
        return empty_table(texts.sparkSession, _HITS)

    broadcast_queries = texts.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield top_k_inner_products(batches, broadcast_queries.value, top)

    squared_norm = aggregate(
        "impacts", lit(0.0), lambda acc, x: acc + x * x.cast("double")
    )
    hits = (
        term_counts.filter(size("terms") > 0)
        .withColumn("damping", scoring.damping(col("length"), num_docs, total_length))
        .withColumn(
            "impacts",
            transform("counts", lambda tf: scoring.impact(tf, col("damping"))),
        )
        .select("doc_id", "terms", "impacts", sqrt(squared_norm).alias("norm"))
        .sortWithinPartitions(desc("norm"))
        .mapInArrow(search_partition, _HITS)
    )
    # Every task emits hits for every query, so take a salted partial top-k before the final ranking.
    salt = pmod(xxhash64("doc_id"), lit(get_task_count(texts.sparkSession)))
    return _select_top_hits(hits, top, salt).drop("rank")


def _build_weighted_queries(
    asked: pa.Table, term_ids: np.ndarray, weights: np.ndarray
) -> Iterator[Query]:
    """Yield each query with only its positive-weight terms, skipping queries that have none."""
    split_offsets = lengths_to_offsets(pc.list_value_length(asked["terms"]).to_numpy())[
        1:-1
    ]
    for query_id, query_terms in zip(
        asked["query"].to_pylist(), np.split(term_ids, split_offsets)
    ):
        query_terms = np.sort(query_terms[weights[query_terms] > 0])
        if len(query_terms):
            yield Query(query_id, query_terms, weights[query_terms])


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the token ``length``, vocabulary ``terms`` and their ``counts`` for texts with tokens."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        vocabulary.cast(pa.large_string())
    )

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = pa.array(
            [text.translate(_TERM_BYTES).strip() for text in raw_texts],
            pa.large_binary(),
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        doc_lengths = pc.list_value_length(tokens).to_numpy()
        token_ids = (
            pc.index_in(tokens.flatten(), broadcast_vocab.value)
            .fill_null(-1)
            .to_numpy()
        )
        pair_keys = (
            lengths_to_parent_indices(doc_lengths) * len(broadcast_vocab.value)
            + token_ids
        )[token_ids >= 0]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        doc_indices, term_ids = np.divmod(pair_keys, len(broadcast_vocab.value))
        terms_per_doc = np.bincount(doc_indices, minlength=len(texts))
        return to_structs(
            length=doc_lengths * (pc.binary_length(normalized).to_numpy() > 0),
            terms=to_lists(term_ids.astype(np.int32), terms_per_doc),
            counts=to_lists(counts.astype(np.int32), terms_per_doc),
        )

    term_counts = map_texts(
        count_batch_terms,
        "length long, terms array<int>, counts array<int>",
        SLICE_BYTES,
    )
    # Passing the counts through a generator keeps the filter from computing them a second time.
    return texts.select("doc_id", inline(array(term_counts))).filter("length > 0")
