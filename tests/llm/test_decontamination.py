"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from tenderscreen.llm import decontamination, rows
from tenderscreen.llm.decontamination import find_contamination
from tests.building import collect_by_key, collect_dicts, make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)

BENCHMARK_SCHEMA = "item_id long, text string, words string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids |= {item_id} - {None}
    return len(words), hit_positions, sorted(matched_ids)


def assert_matches_brute_force(result, items, ngram_size):
    for row in result:
        n_words, hit_positions, item_ids = brute_force_contamination(
            row["text"], items, ngram_size
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ] == sorted(hit_positions)
        assert row["contaminated"] == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= n_words
        )


@pytest.mark.parametrize("broadcast_limit", [0, rows.BROADCAST_HASHES])
def test_dense_overlaps_match_brute_force(spark, monkeypatch, broadcast_limit):
    for module in (decontamination, rows):
        monkeypatch.setattr(module, "BROADCAST_HASHES", broadcast_limit)
    rng = random.Random(1)

    def make_text(n_words):
        words = rng.choices(["a", "A", "é", "É", "b7"], k=n_words)
        return "".join(
            word + rng.choice([" ", "_", ", ", "\n", "\x00"]) for word in words
        )

    items = [(item_id, make_text(rng.randint(0, 12))) for item_id in range(12)] + [
        (12, "rare")
    ]
    docs = [(doc_id, make_text(rng.randint(0, 60))) for doc_id in range(60)] + [
        (60, "a Rare b")
    ]
    result = find_contamination(
        make_documents_df(spark, docs), make_df(spark, BENCHMARK_SCHEMA, items), 6
    )
    assert_matches_brute_force(collect_by_key(result, "doc_id").values(), items, 6)


def test_contamination_requires_five_percent_overlap_and_full_ngram_matches(spark):
    passage = random_text(1, 13)
    docs = [
        (1, f"{random_text(2, 247)} {passage.upper()}"),
        (2, f"{passage}. {random_text(3, 248)}"),
        (3, passage.rpartition(" ")[0]),
    ]
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(9, f"{passage} {random_text(4, 5)}")]
    )
    result = collect_by_key(
        find_contamination(make_documents_df(spark, docs), benchmark), "doc_id"
    )
    actual = [
        (result[doc_id]["n_hit"], result[doc_id]["contaminated"])
        for doc_id in (1, 2, 3)
    ]
    assert actual == [(13, True), (13, False), (0, False)]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix_item = (3, LONG_TEXT[-200:])
    items = [
        (1, None),
        (2, " - "),
        suffix_item,
        suffix_item,
        (3, random_text(4, 20)),
        (None, random_text(7, 14)),
    ]
    result = collect_dicts(
        find_contamination(
            make_edge_case_documents_df(spark), make_df(spark, BENCHMARK_SCHEMA, items)
        )
    )
    assert len(result) == len(EDGE_CASE_ROWS)
    assert {row["words"] for row in result} == {"words"}
    assert_matches_brute_force(result, items, 13)


def test_handles_empty_documents_or_benchmark(spark):
    empty_benchmark = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert not collect_dicts(
        find_contamination(make_documents_df(spark, []), benchmark)
    )
    [row] = collect_dicts(
        find_contamination(make_documents_df(spark, [(1, "a b")]), empty_benchmark)
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
