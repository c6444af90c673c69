"""Scan documents for credentials with regexes, prefiltered by a trigram index, all in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tenderscreen.llm import trigrams
from tenderscreen.llm.rows import annotate, document_key
from tenderscreen.operators.common.skew import union_all
from tenderscreen.session import keeps_only_result, materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. A match is dropped if its ``group`` is shorter than ``min_length``.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of some widely used credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{1,128}@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start`` and ``end``, sorted by start and then rule.

    Matches are leftmost and do not overlap within a kind. Offsets count code points, end exclusive.
    A rule runs only on documents that contain its required trigrams, or on all if it has none.
    Pass a persisted :func:`~tenderscreen.llm.trigrams.build_index` of the same documents to try new
    rules cheaply; otherwise the postings that these rules need are built.

    Null and empty texts have no secrets. Duplicate rows each get the same spans.
    """
    findings = _find_secrets(docs.select("doc_id", "text"), rules, index)
    return annotate(
        docs, document_key(), findings, secrets=coalesce("secrets", array())
    )


@keeps_only_result
def _find_secrets(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    queries = {rule.kind: trigrams.regex_to_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("Give at least one rule, and each rule a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    unindexed_kinds = [kind for kind in queries if kind not in indexed_queries]

    texts = docs.select(document_key(), "text")
    candidates = (
        [texts.withColumn("meets", lit(unindexed_kinds))] if unindexed_kinds else []
    )
    if indexed_queries:
        if index is None:
            query_trigrams = set().union(
                *[query.trigrams() for query in indexed_queries.values()]
            )
            index = trigrams.build_index(docs, query_trigrams)
        candidates.append(
            texts.join(materialize(trigrams.search(index, indexed_queries)), "key")
        )

    rule_matches = [
        when(
            array_contains("meets", rule.kind), _extract_matches(rule, rule_index)
        ).otherwise(array())
        for rule_index, rule in enumerate(rules)
    ]
    return _compute_spans(
        union_all(candidates).select("key", inline(concat(*rule_matches)))
    )


def _extract_matches(rule: Rule, rule_index: int) -> Column:
    """Return each match's length and the ``gap`` before it, since Spark reports no offsets."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        lambda segment, match_index: struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            match_index.alias("number"),
            length(segment.gap).alias("gap"),
            length(segment.whole).alias("length"),
            (length(segment.value) >= rule.min_length).alias("passes"),
        ),
    )
    return when(rlike("text", pattern), matches).otherwise(array())


def _compute_spans(matches: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("key", "rule").orderBy("number")
    start = (col("end") - col("length")).alias("start")
    sorted_spans = sort_array(collect_list(struct(start, "rule", "kind", "end")))
    return (
        matches.distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(match_window))
        .filter("passes")
        .groupBy("key")
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("rule")).alias(
                "secrets"
            )
        )
    )
