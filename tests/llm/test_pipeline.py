"""Test the pipeline on cases crafted for each stage. All texts, including the insults, are synthetic."""

import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenderscreen.llm.tokenizing import DEFAULT_TOKENIZER
from tenderscreen.session import materialize
from tests.building import collect_dicts, save_rows, read_table_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)

FOOTER = "All rights reserved, 2024."
LINES = [random_text(200 + line, 40) for line in range(12)]
PLANTED_ROWS = [
    (10, f"{random_text(10, 40)} you stupid 1diot, you m0ron"),
    (11, f"{random_text(11, 90)}\n{FOOTER}"),
    (12, f"{random_text(12, 90)}\n{FOOTER.replace('4', '5')}"),
    (13, f"{random_text(11, 90)}\n{FOOTER}"),
    (14, random_text(11, 93)),
    (15, f"{random_text(15, 60)} {random_text(99, 20)}"),
    (16, "\n".join(LINES)),
    (
        17,
        "\n".join(line + " changed" * (index % 2) for index, line in enumerate(LINES)),
    ),
    (18, f"{LINES[0]}\n{LINES[1]}\n{random_text(12, 93)}"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    save_rows(corpus_dir / "documents.parquet", DOCUMENTS_SCHEMA, PLANTED_ROWS)
    save_rows(
        corpus_dir / "labels.parquet",
        "doc_id long, toxic int",
        [(10, 1), (11, 0), (12, None)],
    )
    save_rows(
        corpus_dir / "benchmark.parquet",
        "item_id long, text string",
        [(1, random_text(99, 25))],
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_edge_cases_and_extra_columns(
    spark, data_dir
):
    docs_df = make_edge_case_documents_df(spark, *PLANTED_ROWS)
    schema = docs_df.dtypes
    input_ids = Counter(row[0] for row in EDGE_CASE_ROWS + PLANTED_ROWS)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == schema
        output_ids = Counter(row["doc_id"] for row in collect_dicts(docs_df))
        dropped_ids[name], input_ids = (
            list((input_ids - output_ids).elements()),
            output_ids,
        )
    assert {name: sorted(ids) for name, ids in dropped_ids.items()} == {
        "toxicity": [10],
        "line_dedup": [13],
        "jaccard_join": [4, 14, 17, 18],
        "decontamination": [15],
    }
    [trimmed] = collect_dicts(docs_df.filter("doc_id = 12"))
    assert (trimmed["text"], trimmed["n_chars"]) == (
        random_text(12, 90),
        len(random_text(12, 90)),
    )
    assert (trimmed["score"], trimmed["kept"], trimmed["with.dot"]) == (
        "score",
        "kept",
        "with.dot",
    )


def test_end_to_end_batches_decode_to_cleaned_texts(spark, data_dir, tmp_path):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    packed_rows = collect_dicts(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["start"]):
        tokens_by_doc[row["doc_id"]] += row["token_ids"]
    cleaned_texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(str(tmp_path), "documents")
    }
    assert cleaned_texts == {
        11: PLANTED_ROWS[1][1],
        12: random_text(12, 90),
        16: "\n".join(LINES),
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == cleaned_texts


def test_distinct_texts_reusing_near_duplicate_ids_are_not_dropped(spark, data_dir):
    docs_df = make_documents_df(spark, [(16, "one text"), (17, "another text")])
    assert (
        len(
            collect_dicts(
                corpus_pipeline.drop_near_duplicates(spark, docs_df, data_dir)
            )
        )
        == 2
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert not collect_dicts(stage(spark, make_documents_df(spark, []), data_dir))
