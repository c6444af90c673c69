"""Test the built-in jobs on the provided tables against reference SQL or held-out labels."""

import re
from hashlib import sha256
from importlib import resources

import pytest

from tenderscreen import llm
from tenderscreen.llm import queries
from tests.building import collect_by_key, read_table_rows
from tests.comparing import assert_matches_sql

SQL_QUERY_NAMES = sorted(file.stem for file in (resources.files(llm) / "sql").iterdir())


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_job_matches_reference_sql(spark, medium_dir, name):
    result_df = getattr(queries, name)(spark, medium_dir)
    assert assert_matches_sql(result_df, queries.load_reference_sql(name), medium_dir)


@pytest.mark.parametrize(
    ("job", "prediction", "truth_table", "truth", "least_accuracy"),
    [
        (queries.language_id, "lang_pred", "documents", "lang", 0.98),
        (queries.quality_scores, "predicted", "labels", "quality", 0.96),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.94),
    ],
)
def test_classifier_meets_min_accuracy_on_held_out_documents(
    spark, medium_dir, job, prediction, truth_table, truth, least_accuracy
):
    rows_by_id = collect_by_key(job(spark, medium_dir), "doc_id")
    assert rows_by_id.keys() == {
        row["doc_id"] for row in read_table_rows(medium_dir, "documents")
    }
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    labelled_rows = read_table_rows(medium_dir, truth_table)
    held_out_rows = [
        row for row in labelled_rows if rows_by_id[row["doc_id"]]["held_out"]
    ]
    n_correct = sum(
        rows_by_id[row["doc_id"]][prediction] == row[truth] for row in held_out_rows
    )
    assert n_correct / len(held_out_rows) >= least_accuracy
    if truth == "toxic":
        flagged_ids = {
            row["doc_id"]
            for row in held_out_rows
            if rows_by_id[row["doc_id"]][prediction]
        }
        toxic_ids = {row["doc_id"] for row in held_out_rows if row["toxic"]}
        assert len(flagged_ids & toxic_ids) >= 0.8 * max(
            len(flagged_ids), len(toxic_ids), 1
        )


def test_secret_counts_and_digests_match_reference_scan(spark, medium_dir):
    keyword_pattern = r"(?ai:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (keyword_pattern + r"[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows_by_id = collect_by_key(queries.secret_spans(spark, medium_dir), "doc_id")
    for doc in read_table_rows(medium_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, min_length)) in enumerate(rules.items())
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[1]) >= min_length
        )
        row, expected_spans = rows_by_id[doc["doc_id"]], [span for _, _, span in spans]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in rules
        ] == expected_spans
        assert [row[f"n_{kind}"] for kind in rules] == [
            str(expected_spans).count(kind) for kind in rules
        ]
    assert any(row["spans"] for row in rows_by_id.values())
