"""Remove near-duplicate lines across a corpus by edit distance, in Spark SQL.

Two lines are within ``k`` edits if deleting a character from one or both of them, at each of ``k``
edit positions, yields the same deletion variant. The join key is a variant plus its edit positions,
so all lines with the same key are within ``k`` edits of each other, and each is compared only with
the earliest one.

A line has at least as many variants as characters, and very few of them match another line. All
variants whose edit positions fall in given segments share the text outside those segments. They
are therefore generated only when that text also occurs in another line, which loses no matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tenderscreen.functions.columns import indices, let
from tenderscreen.llm.rows import annotate, document_key, fingerprint, join_texts
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.session import keeps_only_result, materialize, materialize_with_totals

PADDING = " \t\r"
# Segments are split recursively into this many parts until each is a single edit position.
PARTS = 12
# This many characters around the edits are verified by edit distance, and the rest by a hash.
MARGIN = 24


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines within ``max_edits`` character edits, keeping the first occurrence.

    Lines are split on line feeds, trimmed for comparison, and ordered by document and position. A
    line of any length is removed if it matches any earlier line, even one that is itself removed.
    Each additional edit multiplies the cost of a near-duplicate line by up to its length.

    Replaces ``text`` and adds ``n_lines``, ``n_removed`` and ``emptied`` (lines were removed and
    only blank ones remain). Blank lines are always retained, an empty text is one blank line, and
    a null text stays null with no lines. Duplicate rows count as one document and are not
    deduplicated against each other.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = split("text", "\n")
    retained_indices = coalesce("kept", array())

    def find_blank_indices(lines: Column) -> Column:
        return F.filter(indices(size(lines)), lambda i: ~_has_content(lines[i]))

    def rebuild_text(lines: Column) -> Column:
        line_indices = sort_array(concat(retained_indices, find_blank_indices(lines)))
        return array_join(transform(line_indices, lambda i: lines[i]), "\n")

    n_removed = coalesce(
        array_size(F.filter(lines, _has_content)) - size(retained_indices), lit(0)
    )
    return annotate(
        docs,
        document_key(),
        _find_retained_lines(docs.select(document_key(), "text"), max_edits),
        text=when(isnotnull("text"), let(lines, rebuild_text)),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_removed=n_removed.cast("long"),
        emptied=isnull("kept") & (n_removed > 0),
    )


def _has_content(line: Column) -> Column:
    return line.rlike(f"[^{PADDING}]")


@keeps_only_result
def _find_retained_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the indices of the non-blank lines to retain for each document."""
    unique_lines = materialize(_find_first_occurrences(texts, max_edits))
    hashes = unique_lines.select("place", explode("outsides").alias("outside"))
    shared_hashes = (
        hashes.groupBy("outside").count().filter("count > 1").select("outside")
    )
    candidates = _fetch_lines(
        texts,
        lookup_join(hashes, shared_hashes, "outside", "left_semi").select("place.*"),
    )
    lines = materialize(candidates.withColumn("length", length("line")))
    duplicates = lines.select("place").limit(0)
    # Resolve smaller distances first, or those lines would match at every unused edit position.
    for edits in range(1, max_edits + 1):
        removed = duplicates.withColumn("goes", lit(True))
        flagged_lines = lines.join(removed, "place", "left").withColumn(
            "stays", isnull("goes")
        )
        duplicates = duplicates.union(
            materialize(_find_near_duplicate_lines(flagged_lines, edits).distinct())
        )
    retained = unique_lines.join(duplicates, "place", "left_anti").select("place.*")
    return retained.groupBy("key").agg(collect_list("number").alias("kept"))


def _find_first_occurrences(texts: DataFrame, edits: int) -> DataFrame:
    """Return each distinct line's first ``place`` and initial ``outsides``; no text is shuffled."""
    line = col("line")
    hashes = array(
        *[
            _hash_outside_segments(*segments)
            for segments in _enumerate_initial_segments(edits)
        ]
    )
    return (
        texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(_has_content(line))
        .withColumn("line", btrim(line, lit(PADDING)))
        .withColumn("length", length(line))
        .select(
            fingerprint(line).alias("line_id"),
            struct("key", "number").alias("place"),
            array_distinct(hashes).alias("outsides"),
        )
        .groupBy("line_id")
        .agg(F.min("place").alias("place"), first("outsides").alias("outsides"))
        .drop("line_id")
    )


def _fetch_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the trimmed ``line`` at each ``place`` (document key and line number)."""

    def extract_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct(
                struct("key", i.alias("number")).alias("place"),
                btrim(lines[i], lit(PADDING)).alias("line"),
            ),
        )

    indices_by_doc = locations.groupBy("key").agg(
        collect_set("number").alias("numbers")
    )
    return join_texts(indices_by_doc, texts).select(
        inline(let(split("text", "\n"), extract_lines))
    )


def _enumerate_initial_segments(
    edits: int,
) -> list[tuple[list[Column], list[Column], Column]]:
    """Enumerate assignments of edits to ``edits + 1`` line segments; at least one stays unedited.

    Each assignment holds the deletion count per edit, each edit's segment start and the width.
    """
    assignments = []
    for deletions in product((0, 1), repeat=edits):
        width = _part_width(
            greatest(col("length") - sum(deletions), lit(0)) + 1, edits + 1
        )
        for segment_indices in combinations_with_replacement(range(edits + 1), edits):
            assignments.append(
                ([*map(lit, deletions)], [width * i for i in segment_indices], width)
            )
    return assignments


def _part_width(width: Column, n_parts: int) -> Column:
    return ceil(width / n_parts).cast("int")


def _hash_outside_segments(
    deletions: Sequence[Column], starts: Sequence[Column], width: Column
) -> Column:
    """Hash the content shared by all variants of a ``line`` with edits in the given segments.

    Segment offsets are relative to the variant. At width one, this is the key of a single variant.
    """
    substrings, cursor, shift = [], lit(0), lit(0)
    for start, count in zip(starts, deletions):
        substrings.append(
            substr("line", cursor + shift + 1, greatest(start - cursor, lit(0)))
        )
        cursor, shift = start + width - 1, shift + count
    suffix = substr("line", cursor + shift + 1)
    return xxhash64(col("length") - shift, width, *starts, *substrings, suffix)


def _find_shared_variants(lines: DataFrame, edits: int) -> DataFrame:
    """Refine segments to find the variants that a retained line shares with an earlier line."""

    def unpack_array(column: str) -> list[Column]:
        return [col(column)[i] for i in range(edits)]

    initial_segments = [
        struct(
            array(*deletions).alias("deleted"),
            array(*starts).alias("starts"),
            w.alias("width"),
        )
        for deletions, starts, w in _enumerate_initial_segments(edits)
    ]
    segments = lines.select("*", inline(array(*initial_segments)))
    part_combinations = array(
        *[lit(list(parts)) for parts in product(range(PARTS), repeat=edits)]
    )
    width = _part_width(col("width"), PARTS)
    starts = [
        start + part * width
        for start, part in zip(unpack_array("starts"), unpack_array("parts"))
    ]
    bounds_checks = [
        a <= b
        for a, b in pairwise([*starts, col("length") - sum(unpack_array("deleted"))])
    ]
    bounds_checks.append(array_max("parts") * width < col("width"))
    variant_dfs = []
    while True:
        subsegments = (
            segments.withColumn("parts", explode(part_combinations))
            .filter(least(*bounds_checks))
            .withColumns({"starts": array(*starts), "width": width})
            .withColumn(
                "outside",
                _hash_outside_segments(
                    unpack_array("deleted"), unpack_array("starts"), col("width")
                ),
            )
            .select("place", "stays", "deleted", "starts", "width", "outside")
        )
        has_earlier_match = (
            F.max(when(col("stays"), col("place"))) > F.min("place")
        ).alias("matters")
        shared_hashes = (
            subsegments.groupBy("outside")
            .agg(has_earlier_match)
            .filter("matters")
            .select("outside")
        )
        subsegments, (n_unresolved,) = materialize_with_totals(
            lookup_join(subsegments, shared_hashes, "outside", "left_semi"),
            wide=count_if(col("width") > 1),
        )
        variant_dfs.append(subsegments.filter("width = 1"))
        if not n_unresolved:
            return union_all(variant_dfs)
        segments = lookup_join(
            subsegments.filter("width > 1"), lines.drop("stays"), "place", "inner"
        )


def _find_near_duplicate_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Join on deletion variants and return the ``place`` of each match except the earliest."""
    start = greatest(array_min("starts") - MARGIN, lit(0))
    stop = array_max("starts") + size(array_remove("deleted", 0)) + MARGIN
    edit_region = substr("line", start + 1, stop - start).alias("stretch")
    context_hash = fingerprint(left("line", start), substr("line", stop + 1)).alias(
        "around"
    )
    variants = lookup_join(
        _find_shared_variants(lines, edits),
        lines.select("place", "line"),
        "place",
        "inner",
    )
    variants = variants.select(
        "outside", "stays", struct("place", context_hash, edit_region).alias("line")
    )
    earliest_lines = variants.groupBy("outside").agg(F.min("line").alias("earliest"))
    within_edit_distance = (col("line.around") == col("earliest.around")) & (
        levenshtein("line.stretch", "earliest.stretch", edits) >= 0
    )
    return (
        lookup_join(variants.filter("stays"), earliest_lines, "outside", "inner")
        .filter((col("earliest.place") < col("line.place")) & within_edit_distance)
        .select("line.place")
    )
