"""Batch documents for training, using length buckets that minimise padding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tenderscreen.functions.times import floor_div
from tenderscreen.llm.batches import lengths_to_offsets
from tenderscreen.llm.tokenizing import broadcast_tokenizer, token_sequences
from tenderscreen.operators.common.ordering import (
    running_row_number,
    with_window_measures,
)
from tenderscreen.session import keeps_only_result, materialize

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 32768
END_OF_DOCUMENT = 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    eos_token_id: int = END_OF_DOCUMENT,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and assign batches as in :func:`pack_lengths`.

    Each sequence also includes its unpadded ``token_ids`` and a ``text_hash`` to distinguish texts
    that share an ID. Null or empty text yields a sequence containing only the EOS token. Token IDs
    are excluded from the sort and shuffled only once, when joined to the batch assignments.
    """
    _check_sizes(max_length, buckets, batch_tokens)
    chunks = token_sequences(
        broadcast_tokenizer(docs.sparkSession, tokenizer_path), eos_token_id, max_length
    )
    encoded = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), posexplode(chunks)
    )
    sequences = materialize(
        encoded.select(
            "doc_id",
            "text_hash",
            (col("pos").cast("long") * max_length).alias("start"),
            size("col").cast("long").alias("n_tokens"),
            col("col").alias("token_ids"),
        )
    ).withColumn("row", struct(xxhash64("_metadata.file_name"), "_metadata.row_index"))
    assignments = _assign_batches(sequences.drop("token_ids"), buckets, batch_tokens)
    return assignments.join(sequences.select("row", "token_ids"), "row").drop("row")


def pack_lengths(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches of at most ``batch_tokens`` tokens.

    Documents longer than ``max_length`` are split into multiple sequences rather than truncated.
    Returns one row per sequence with ``doc_id``, ``start`` (offset in the document), ``n_tokens``,
    ``bucket_length`` (padded length), ``padding``, ``batch_id`` and ``slot`` (position in the
    batch). Batch IDs start at 0, and only the last batch in each bucket can be partially filled.

    Within a bucket, sequences are ordered by a hash of their ID and offset, which shuffles the
    corpus deterministically. Null and duplicate IDs are packed normally, and rows without a
    positive length are dropped. Other columns are ignored.
    """
    _check_sizes(max_length, buckets, batch_tokens)
    doc_length = col("n_tokens").cast("long")
    start = col("start")
    starts = when(doc_length > 0, sequence(lit(0), doc_length - 1, lit(max_length)))
    sequences = materialize(
        lengths.select("doc_id", "n_tokens", explode(starts).alias("start")).select(
            "doc_id",
            "start",
            least(doc_length - start, lit(max_length)).alias("n_tokens"),
        )
    )
    return _assign_batches(sequences, buckets, batch_tokens)


def _check_sizes(max_length: int, buckets: int, batch_tokens: int) -> None:
    if buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence"
        )


@keeps_only_result
def _assign_batches(sequences: DataFrame, buckets: int, batch_tokens: int) -> DataFrame:
    # Safe to collect: the row count is bounded by the maximum sequence length.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [batch_tokens]

    bucket = _assign_bucket(histogram, boundaries, batch_tokens)
    keyed = sequences.withColumns(
        {"bucket_length": bucket["length"], "draw": xxhash64("doc_id", "start")}
    )
    order_by = ["bucket_length", "draw", *sequences.columns]
    index_in_bucket = col("place") - 1 - bucket["first_place"]
    return with_window_measures(keyed, [], order_by, place=running_row_number()).select(
        *sequences.columns,
        "bucket_length",
        (col("bucket_length") - col("n_tokens")).alias("padding"),
        (bucket["first_batch"] + floor_div(index_in_bucket, bucket["rows"])).alias(
            "batch_id"
        ),
        (index_in_bucket % bucket["rows"]).alias("slot"),
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` bucket lengths that minimise total padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, for
    covering the ``j`` shortest lengths with ``k`` buckets. The last bucket ends at the ``j``-th
    length, and its start is chosen to minimise the cost.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        split_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _assign_bucket(
    histogram: Mapping[int, int], boundaries: Sequence[int], batch_tokens: int
) -> Column:
    """Return a sequence's bucket as a struct of length, batch size, row offset and batch offset."""
    cases, prev_length, row_offset, batch_offset = [], 0, 0, 0
    for length in boundaries:
        batch_size = batch_tokens // length
        metadata = dict(
            length=length,
            rows=batch_size,
            first_place=row_offset,
            first_batch=batch_offset,
        )
        fields = [
            lit(value).cast("long").alias(name) for name, value in metadata.items()
        ]
        cases.append(when(col("n_tokens") <= length, struct(*fields)))
        num_rows = sum(
            count
            for seq_length, count in histogram.items()
            if prev_length < seq_length <= length
        )
        prev_length, row_offset, batch_offset = (
            length,
            row_offset + num_rows,
            batch_offset - num_rows // -batch_size,
        )
    return coalesce(*cases)
