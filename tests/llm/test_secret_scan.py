"""Test secret scanning against a full scan with Python regexes. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderscreen.llm import trigrams
from tenderscreen.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, Rule, scan_secrets
from tests.building import collect_by_key, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)

# The generic rules rewritten as permissive patterns, with matches post-filtered by minimum length.
SIMPLE_RULES = [
    GENERIC_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]+", min_length=24),
    *FORMAT_RULES,
]
# Fragments of fake credentials.
TEXT_FRAGMENTS = [
    *[
        "token",
        "ToKeN",
        "api_key",
        "APIKEY",
        "passwd",
        "Secret",
        "=",
        " : ",
        '"',
        "abc",
        "😀",
        "\n",
    ],
    *[
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "ghp_" + "x" * 36,
        "ftp://someone:something@",
        " ",
    ],
]


def brute_force(text):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(SIMPLE_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"start": start, "kind": kind, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def test_spans_match_full_scan(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=150)) for _ in range(300)]
    texts += [
        "😀" * (trigrams.CHUNK_LENGTH - shift) + "token=abcdef" for shift in range(7)
    ]
    texts += ["token: token: abcdefgh", "to\N{KELVIN SIGN}en=abcdefgh", "AKIA" * 5]
    rows_by_id = collect_by_key(
        scan_secrets(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    assert [rows_by_id[doc_id]["secrets"] for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )
    kinds = {span["kind"] for row in rows_by_id.values() for span in row["secrets"]}
    assert kinds == {"assign", "access", "hex", "github", "url_password"}


def test_handles_edge_case_rows(spark):
    secret_rows = [
        (8, "é secret=abcdef"),
        (8, "é secret=abcdef"),
        (8, "f" * 24),
        (None, "0" * 30),
    ]
    result_rows = collect_dicts(
        scan_secrets(make_edge_case_documents_df(spark, *secret_rows))
    )
    assert len(result_rows) == len(EDGE_CASE_ROWS) + len(secret_rows)
    assert all(row["secrets"] == brute_force(row["text"]) for row in result_rows)
    assert not collect_dicts(scan_secrets(make_documents_df(spark, [])))


def test_trigram_index_prunes_candidates_and_is_reusable(spark):
    docs_df = make_documents_df(
        spark, [(1, "Colour 7"), (2, "color"), (3, "our col lou olo"), (4, "cool")]
    )
    index = trigrams.build_index(docs_df)
    rule = Rule("paint", r"(?i)colou?r \d")
    candidates_df = trigrams.search(
        index, {"paint": trigrams.regex_to_query(rule.pattern)}
    )
    assert collect_sorted_tuples(candidates_df, "key.id") == [(1,), (3,)]
    result_df = scan_secrets(docs_df, [rule], index).filter("size(secrets) > 0")
    assert collect_sorted_tuples(result_df, "doc_id", "secrets.end") == [(1, [8])]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "ab", "(abc)?", "abc|.", "é{5}", "(?!abc)x"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigrams.regex_to_query(pattern) == trigrams.MATCH_ALL


def matches_query(text, query):
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


ATOMS = [
    "abc",
    "Ab",
    "c",
    "[ab]",
    "[^a]",
    "[^ab]",
    r"[a\d]",
    ".",
    "(ab|cde)",
    "(abc|)",
    "(a+bcd)",
]
QUANTIFIERS = ["", "", "", "?", "*", "+", "{2}", "{1,3}", "{4,}"]
PATTERNS = st.lists(
    st.tuples(st.sampled_from(ATOMS), st.sampled_from(QUANTIFIERS)).map("".join)
)


@settings(deadline=None, database=None, derandomize=True)
@given(PATTERNS.map("".join), st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="Aabcde1"))
    assert matches_query(text.lower(), trigrams.regex_to_query(pattern))
