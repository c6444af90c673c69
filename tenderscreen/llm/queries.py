"""Predefined jobs, each applying one operator to a full table in ``data_dir``.

Classifier jobs split documents into training and holdout sets by ID checksum, so their output can
also be used to evaluate performance on unseen text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tenderscreen.llm.decontamination import find_contamination
from tenderscreen.llm.embedding_dedup import dedup_embeddings
from tenderscreen.llm.jaccard import jaccard_join
from tenderscreen.llm.language import fit_language_model, identify_language
from tenderscreen.llm.line_dedup import dedup_lines
from tenderscreen.llm.packing import END_OF_DOCUMENT, pack_documents
from tenderscreen.llm.quality import fit_quality_model, score_quality
from tenderscreen.llm.search import search_documents
from tenderscreen.llm.secret_scan import GENERIC_RULES, scan_secrets
from tenderscreen.llm.sharding import assign_shards
from tenderscreen.llm.token_files import read_token_files, write_token_files
from tenderscreen.llm.toxicity import fit_lexicon, score_toxicity
from tenderscreen.session import new_intermediate_path

MIN_QUALITY = 0.3
SHARDS = 40


def load_reference_sql(name: str) -> str:
    """Load a job's reference DuckDB SQL, which expects views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the ID checksum modulo ``num_folds`` is ``fold``. False for null IDs."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Select the given ``labels`` column as ``label``, excluding the 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return labels.select("doc_id", col(label).alias("label"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read(spark, data_dir, "documents")
    is_holdout = _in_fold(1, 3)
    model = fit_language_model(docs.filter(~is_holdout))
    return identify_language(docs, model).select(
        "doc_id", is_holdout, "lang_pred", "score"
    )


def token_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token IDs, then read it back and summarise each document."""
    out = out or new_intermediate_path(spark)
    write_token_files(read(spark, data_dir, "documents"), out, END_OF_DOCUMENT)
    stored = read_token_files(spark, out)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its line-level predictions."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id",
        _in_fold(0, 5),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        size("lines").alias("n_lines"),
        size(F.filter("lines", lambda line: ~line.good)).alias("n_bad_lines"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with a benchmark item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity."""
    components = dedup_embeddings(read(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List credential spans per document, with counts and a digest of the generic rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents, keeping the first occurrence."""
    deduplicated = dedup_lines(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon expanded from the training labels."""
    docs = read(spark, data_dir, "documents")
    lexicon = fit_lexicon(docs, training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", _in_fold(0, 5), "score", col("toxic").cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    components = jaccard_join(read(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into token ID sequences and assign them to padded batches."""
    return pack_documents(read(spark, data_dir, "documents"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 matching documents for each benchmark item."""
    return search_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating duplicate texts.

    ``law`` names the balancing strategy (``bytes``). This strategy does not define where a row
    would move if a shard were added, so ``grown_shard`` is null.
    """
    return assign_shards(read(spark, data_dir, "documents"), shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
