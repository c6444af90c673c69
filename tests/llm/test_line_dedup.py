"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from os.path import commonprefix

import pytest

from tenderscreen.llm.line_dedup import dedup_lines
from tests.building import collect_by_key, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    steps = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in steps
    )


def brute_force_line_dedup(texts, max_edits):
    seen_lines = set()
    for text in texts:
        kept_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            is_duplicate = any(
                is_within_edit_distance(line, other, max_edits)
                for other in seen_lines
                if other
            )
            kept_lines += [raw_line] if not line or not is_duplicate else []
            seen_lines.add(line)
        yield "\n".join(kept_lines)


@pytest.mark.parametrize(("edits", "longest"), [(0, 9), (1, 3200), (2, 47)])
def test_random_edits_at_every_length_match_brute_force(
    spark, monkeypatch, edits, longest
):
    monkeypatch.setattr("tenderscreen.llm.rows.BROADCAST_HASHES", 0)
    rng = random.Random(2)

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 2 * edits)):
            pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
            inserted = rng.choice(["", "a", "😀"])
            n_deleted = rng.randint(0, 1)
            line = line[:pos] + inserted + line[pos + n_deleted :]
        return line + rng.choice(["", "", " \r"])

    lengths = [0, 1, 2, 3, 4, 9, 23, 24, 25, 47, 48, 49, 50, 97, 384, 385, 392, 3200]
    lines = [
        "".join(rng.choices("abé", k=length)) for length in lengths if length <= longest
    ]
    texts = [
        "\n".join(map(apply_random_edits, rng.choices(lines, k=6))) for _ in range(70)
    ]
    rows_by_id = collect_by_key(
        dedup_lines(make_documents_df(spark, enumerate(texts)), edits), "doc_id"
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))] == list(
        brute_force_line_dedup(texts, edits)
    )


def test_keeps_first_occurrence_regardless_of_line_length(spark):
    long_line = random_text(1, 20_000)
    docs = [
        (3, "Page 2 of 90\n\n  Yes.  "),
        (2, f"Page 1 of 90\nYes.\nYet.\nYes.\n{long_line}"),
        (4, f"Page 2 of 91\nPage 3 of 77\n{long_line[:70_000]}!{long_line[70_000:]}"),
        (None, "Yet."),
    ]
    rows_by_id = collect_by_key(dedup_lines(make_documents_df(spark, docs)), "doc_id")
    assert {
        doc_id: (r["text"], r["n_lines"], r["n_removed"])
        for doc_id, r in rows_by_id.items()
    } == {
        2: (f"Page 1 of 90\nYes.\n{long_line}", 5, 2),
        3: ("", 3, 2),
        4: ("Page 3 of 77", 3, 2),
        None: ("", 1, 1),
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if row["emptied"]} == {3, None}


def test_edge_case_rows_without_duplicate_lines_are_unchanged(spark):
    result_df = dedup_lines(make_edge_case_documents_df(spark))
    expected = sorted([(*row, 0, False, "kept") for row in EDGE_CASE_ROWS], key=str)
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "text", "n_removed", "emptied", "kept"
        )
        == expected
    )
    assert not collect_dicts(dedup_lines(make_documents_df(spark, [])))
