"""From raw documents to training batches: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All stages but the last preserve the input columns,
regardless of their names. Documents with a null id or a null or empty text are treated like any
clean document, very long texts are not truncated, and empty input gives an empty result. Ties
between lines or documents are broken by keeping the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    exists,
    isnull,
    length,
    lit,
    split,
    struct,
    xxhash64,
)

from tenderscreen.llm.decontamination import find_contamination
from tenderscreen.llm.jaccard import jaccard_join
from tenderscreen.llm.line_dedup import dedup_lines
from tenderscreen.llm.packing import pack_documents
from tenderscreen.llm.queries import read, training_labels
from tenderscreen.llm.rows import annotate, document_key
from tenderscreen.llm.toxicity import fit_lexicon, score_toxicity
from tenderscreen.operators.common.skew import lookup_join, with_totals
from tenderscreen.session import (
    new_checkpoint_path,
    keeps_only_result,
    materialize,
    temporary_steps,
)
from tenderscreen.sources.reports import write_table


def _apply_text_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform ``doc_id`` and ``text``, temporarily renaming other columns to avoid collisions."""
    temp_names = [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Extend the lexicon using the ``labels`` table and drop the documents it flags as toxic."""
    labels = training_labels(spark, sf_dir, "toxic")
    lexicon = fit_lexicon(read(spark, sf_dir, "documents"), labels)
    return _apply_text_stage(
        docs, lambda df: score_toxicity(df, lexicon).filter(~col("toxic"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents emptied as a result, and update ``n_chars``."""
    deduped = _apply_text_stage(
        docs, lambda df: dedup_lines(df).filter(~col("emptied"))
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _restore_raw_text(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Pair each ``document`` key with its text in ``raw``, matching on id and one line's hash."""
    lines = split("text", "\n")
    fingerprint = struct(document_key(), xxhash64(array_max(lines)).alias("one_line"))
    per_id = docs.select("doc_id", fingerprint.alias("traits")).groupBy("doc_id")
    fingerprints = per_id.agg(
        F.min("traits").alias("traits"), F.max("traits").alias("last")
    )
    joined = lookup_join(
        raw.select("doc_id", "text"),
        fingerprints.filter("traits = last"),
        "doc_id",
        "inner",
    )
    is_source = exists(lines, lambda line: xxhash64(line) == col("traits.one_line"))
    return joined.filter(is_source).select(
        col("traits.key").alias("document"), "doc_id", "text"
    )


@keeps_only_result
def _find_duplicate_keys(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the ``key`` of each document clustered with an earlier one, by current or raw text."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        components = materialize(jaccard_join(df).select("document", "component"))
        with_min_key = with_totals(components, ["component"], first=F.min("document"))
        return with_min_key.filter("first < document").select(
            col("document").alias("key")
        )

    duplicates = find_duplicates(
        docs.select(document_key().alias("document"), "doc_id", "text")
    )
    return duplicates.union(
        find_duplicates(materialize(_restore_raw_text(docs, raw)))
    ).distinct()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop exact duplicates.

    Line deduplication removes the shared lines that identify a near duplicate, so documents with a
    unique id are also compared using their raw text from the ``documents`` table.
    """
    duplicate_keys = _find_duplicate_keys(docs, read(spark, sf_dir, "documents"))
    flags = duplicate_keys.withColumn("is_copy", lit(True))
    should_keep = isnull("is_copy")
    deduped = _apply_text_stage(
        docs,
        lambda df: annotate(df, document_key(), flags, kept=should_keep).filter("kept"),
    )
    # Checking for duplicate ids first usually avoids a second shuffle of the texts.
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    return (
        deduped
        if duplicate_ids.isEmpty()
        else deduped.dropDuplicates(["doc_id", "text"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the ``benchmark`` table reaches the threshold."""
    benchmark = read(spark, sf_dir, "benchmark")
    return _apply_text_stage(
        docs, lambda df: find_contamination(df, benchmark).filter(~col("contaminated"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining documents into padded batches, with one row per sequence of token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Returns the batches. The batches and the cleaned documents they were built from are saved under
    ``out`` as ``batches.parquet`` and ``documents.parquet``.
    """
    out = out or new_checkpoint_path(spark, "corpus")
    *early_stages, last_filter, packing = (stage for _, stage in STAGES)
    with temporary_steps(spark):
        docs = read(spark, sf_dir, "documents")
        for stage in early_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = write_table(last_filter(spark, docs, sf_dir), f"{out}/documents.parquet")
    with temporary_steps(spark):
        return write_table(packing(spark, docs, sf_dir), f"{out}/batches.parquet")
