"""Find benchmark passages in documents with a prefix-filtered set join, all in Spark SQL.

A window of a benchmark item is a set of word shingles, each at a known offset. A document that
contains the window contains all of its shingles, so under any ordering the first shingle is a
sufficient prefix. Choosing the rarest shingle in the corpus yields very few candidate positions,
and only those are verified by an exact word-for-word match.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tenderscreen.functions.columns import indices, let
from tenderscreen.llm.rows import BROADCAST_HASHES, annotate, document_key, join_texts
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals

SHINGLE_WORDS = 4

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with the items of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or all of a shorter item. Adds ``n_words``,
    ``n_hit`` (words covered by any matching window), ``hit_spans`` (those words as ranges, end
    exclusive), ``item_ids`` (sorted and distinct) and ``contaminated`` (at least one word, and at
    least ``min_percent`` percent of all words, matched).

    A null or empty text has no words: such a document is clean, and such an item has no window. An
    item with a null id still matches but is omitted from ``item_ids``. Duplicate items count once,
    and duplicate documents each get the same result.
    """
    n_words = col("n_words").cast("long")
    n_hit = coalesce("n_hit", lit(0))
    return annotate(
        docs,
        document_key(),
        _compute_overlaps(docs.select(document_key(), "text"), benchmark, window_words),
        n_words=n_words,
        n_hit=n_hit,
        hit_spans=coalesce("hit_spans", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    )


@keeps_only_result
def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    window_shingles = _explode_window_shingles(windows)
    shingles, (num_shingles, widths) = materialize_with_totals(
        window_shingles.select("shingle", "width").distinct(),
        count=count("*"),
        widths=collect_set("width"),
    )
    benchmark_shingles = shingles.select("shingle", lit(True).alias("wanted"))
    doc_shingles = _scan_shingles(texts, sorted(widths) or [SHINGLE_WORDS])
    if num_shingles <= BROADCAST_HASHES:
        joined = doc_shingles.join(broadcast(benchmark_shingles), "shingle", "left")
    else:
        joined = lookup_join(doc_shingles, benchmark_shingles, "shingle")
    # Keep each document's first row, even if unmatched, to preserve its word count.
    scanned = materialize(
        joined.filter(col("wanted") | (coalesce("position", lit(0)) == 0))
    )
    postings = scanned.filter("wanted")

    candidates = _find_candidates(
        postings, _select_prefix_shingles(window_shingles, postings)
    )
    hits = lookup_join(
        _extract_candidate_passages(texts, candidates),
        windows.drop("length"),
        "passage",
        "inner",
    )
    word_counts = scanned.select("key", "n_words").distinct()
    return word_counts.join(_compute_coverage(hits), "key", "left")


def _tokenize_words() -> Column:
    normalized = translate(
        "text",
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _hash_shingles(words: Column, width: Column) -> Column:
    starts = indices(size(words) - width + 1)
    return transform(starts, lambda start: xxhash64(F.slice(words, start + 1, width)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and distinct window, with its ``passage`` and ``length`` in words."""

    def build_passages(words: Column) -> Column:
        length = greatest(least(size(words), lit(window_words)), lit(1))
        starts = indices(size(words) - length + 1)
        return transform(starts, lambda start: _extract_passage(words, start, length))

    windows = benchmark.select(
        "item_id", explode(let(_tokenize_words(), build_passages)).alias("passage")
    )
    return windows.distinct().withColumn("length", size(split("passage", " ")))


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    width = least("length", lit(SHINGLE_WORDS))
    shingles = let(split("passage", " "), lambda words: _hash_shingles(words, width))
    return (
        windows.select("passage", "length", width.alias("width"))
        .distinct()
        .select("*", posexplode(shingles).alias("offset", "shingle"))
    )


def _scan_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode texts into shingles and positions in a single pass, with at least one row each."""
    return (
        texts.select("key", _tokenize_words().alias("words"))
        .select("key", "words", explode(lit(list(widths))).alias("width"))
        .select(
            "key",
            size("words").alias("n_words"),
            _hash_shingles(col("words"), col("width")).alias("shingles"),
        )
        .select(
            "key", "n_words", posexplode_outer("shingles").alias("position", "shingle")
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle, deduplicating windows that yield the same candidates."""
    counts = postings.groupBy("shingle").agg(count("*").alias("uses"))
    rarest = F.min(struct(coalesce("uses", lit(0)), "shingle", "offset")).alias(
        "rarest"
    )
    per_window = (
        lookup_join(window_shingles, counts, "shingle")
        .groupBy("passage", "length")
        .agg(rarest)
    )
    return per_window.select("rarest.shingle", "rarest.offset", "length").distinct()


def _find_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's ``places``: spans where a prefix matches and its window fits."""
    start = col("position") - col("offset")
    return (
        lookup_join(postings, prefixes, "shingle", "inner")
        .filter((start >= 0) & (start + col("length") <= col("n_words")))
        .groupBy("key")
        .agg(collect_set(struct(start.alias("start"), "length")).alias("places"))
    )


def _extract_candidate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the document passage at each candidate span."""

    def attach_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda span: span.withField(
                "passage", _extract_passage(words, span.start, span.length)
            ),
        )

    return join_texts(candidates, texts).select(
        "key", inline(let(_tokenize_words(), attach_passages))
    )


def _compute_coverage(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping hits into spans and aggregate word counts and item ids."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    spans = (
        hits.withColumn("end", col("start") + col("length"))
        .withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
