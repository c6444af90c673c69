"""Build an inverted index of character trigrams and search it with queries derived from regexes.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries have no false
negatives, but the candidates they return must still be verified against the regex. A-Z is
lower-cased in trigrams, so one index supports both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    size,
    translate,
    when,
)

from tenderscreen.llm.rows import document_key

# Limits on expanding a subexpression into exact strings. Beyond them, a looser query is used.
MAX_CLASS_SIZE = 6
MAX_SPELLINGS = 32
# Texts are indexed in overlapping chunks of this many characters to bound memory usage.
CHUNK_LENGTH = 4096


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    parts: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = [
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        ]
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that is true when the ``trigrams`` array satisfies the query."""
        predicates = [
            (
                array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds_for(trigrams)
            )
            for part in self.parts
        ]
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def regex_to_query(pattern: str) -> Query:
    """Convert a regex to a trigram query, or :data:`MATCH_ALL` if no trigram is required."""
    return _as_query(_analyse_sequence(regex_syntax.parse(pattern)))


# The exact set of strings a subexpression matches, or a query that all its matches satisfy.
_MatchInfo = frozenset[str] | Query


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand consecutive nodes into exact string sets up to the size limit, and AND the results."""
    required, exact_strings = [], frozenset([""])
    for match_info in map(_analyse_node, nodes):
        if isinstance(match_info, Query):
            required += [_as_query(exact_strings), match_info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(match_info) > MAX_SPELLINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyse_node(node: tuple) -> _MatchInfo:
    opcode, operand = node
    match opcode.name:
        case "LITERAL":
            return frozenset(chr(operand).lower()) if operand < 128 else MATCH_ALL
        case "IN" if len(operand) <= MAX_CLASS_SIZE:
            return _merge_alternatives([_analyse_node(member) for member in operand])
        case "BRANCH":
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in operand[1]]
            )
        case "SUBPATTERN":
            return _analyse_sequence(operand[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = operand
            if max_repeats <= 3:
                return _merge_alternatives(
                    [
                        _analyse_sequence([*body] * n)
                        for n in range(min_repeats, max_repeats + 1)
                    ]
                )
            return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return frozenset([""])
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        return frozenset().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Return postings (``trigram``, document ``key``), optionally restricted to ``vocabulary``.

    Long texts may produce duplicate postings. Texts that are null or too short produce none.
    """
    trigram_pattern = "..."
    if vocabulary:
        codes_by_position = (
            sorted({ord(trigram[i]) for trigram in vocabulary}) for i in range(3)
        )
        trigram_pattern = "".join(
            f"[{''.join(rf'\x{{{code:x}}}' for code in codes)}]"
            for codes in codes_by_position
        )
    chunks = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{3,{CHUNK_LENGTH + 2}}})).{{1,{CHUNK_LENGTH}}}")
    )
    lowercased = translate("piece", string.ascii_uppercase, string.ascii_lowercase)
    trigrams = regexp_extract_all(lowercased, lit(f"(?s)(?=({trigram_pattern}))."))
    distinct = (
        array_intersect(trigrams, lit(sorted(vocabulary)))
        if vocabulary
        else array_distinct(trigrams)
    )
    chunked_docs = docs.select(document_key(), chunks.alias("pieces"))
    chunked_docs = chunked_docs.select("key", explode_outer("pieces").alias("piece"))
    return chunked_docs.select(explode(distinct).alias("trigram"), "key")


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching document ``key`` and the names of the queries it satisfies (``meets``).

    Postings are grouped by document, so a very common trigram does not become a hot key.
    """
    query_trigrams = sorted(_all_of(queries.values()).trigrams())
    matched_names = [
        when(query.holds_for(col("found")), name) for name, query in queries.items()
    ]
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(collect_set("trigram").alias("found"))
        .select("key", array_compact(array(*matched_names)).alias("meets"))
        .filter(size("meets") > 0)
    )
