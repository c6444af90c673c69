"""Write and read a corpus as range-coded token ids, ordered by document id.

A store is a directory with two Parquet tables. ``frames`` has one row per sequence of whole
documents: its ``shard``, its token ``offset`` within the shard, the ``doc_ids`` and their
``lengths``, and the token ids as :mod:`~tenderscreen.llm.range_coder` ``blocks``. ``shards`` has
the ``start`` offset of each shard in the token stream. It is written last, so its presence marks
the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenderscreen.llm import range_coder, tokenizing
from tenderscreen.llm.batches import lengths_to_offsets, iter_text_slices
from tenderscreen.llm.rows import document_key
from tenderscreen.llm.shipping import prepare_python_tasks

# A frame is flushed once it reaches this many token ids. Its blocks are encoded together.
FRAME_IDS = 5_500_000
FRAME_SCHEMA = (
    "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "blocks array<binary>"
)
SHARD_SCHEMA = "shard int, start long"
# Rows are megabytes in size, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "1",
}

_TokenChunk = tuple[list[int | None], list[int], np.ndarray]
"""The document ids, token counts and concatenated token ids of consecutive documents."""


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_documents: int = 20_000,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store at ``path``.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates, and
    null ids sort last. Other columns are ignored. Each shard is one task and one file of about
    ``shard_documents`` documents, or fewer if needed to use all cores.
    """
    prepare_python_tasks()
    spark = docs.sparkSession
    tokenizer = tokenizing.broadcast_tokenizer(spark, tokenizer_path)
    n_shards = max(
        -(-docs.count() // shard_documents), spark.sparkContext.defaultParallelism
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _tokenize_batches(
            batches, tokenizing.encoder_for(tokenizer.value), end_id
        )
        return _encode_frames(chunks, TaskContext.get().partitionId())

    (
        docs.select(document_key(), "text")
        .select("key.*", "text")
        .repartitionByRange(n_shards, "has_no_id", "id", "content")
        .sortWithinPartitions("has_no_id", "id", "content")
        .select("id", "text")
        .mapInArrow(encode_partition, FRAME_SCHEMA)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(f"{path}/frames")
    )
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{path}/frames")
    shard_sizes = frames.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", start.alias("start")).write.parquet(f"{path}/shards")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: tokenizing.CachingEncoder, end_id: int
) -> Iterator[_TokenChunk]:
    for batch in batches:
        doc_ids = iter(batch["id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            token_ids, lengths = encoder.encode(texts)
            terminated_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
            yield list(islice(doc_ids, len(texts))), (
                lengths + 1
            ).tolist(), terminated_ids


def _encode_frames(
    chunks: Iterator[_TokenChunk], shard: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    while frame := _next_frame(chunks):
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "offset": [offset], **frame}
        )
        offset += frame["n_ids"][0]


def _next_frame(chunks: Iterator[_TokenChunk]) -> dict | None:
    doc_ids = []
    lengths = []
    token_bytes = bytearray()
    for chunk_doc_ids, chunk_lengths, chunk_token_ids in chunks:
        doc_ids += chunk_doc_ids
        lengths += chunk_lengths
        token_bytes += chunk_token_ids.data
        if len(token_bytes) >= FRAME_IDS * chunk_token_ids.itemsize:
            break
    if not token_bytes:
        return None
    return {
        "n_ids": [sum(lengths)],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": [lengths],
        "blocks": [range_coder.compress(np.frombuffer(token_bytes, np.uint32))],
    }


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    prepare_python_tasks()
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{path}/frames")
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    return (
        frames.join(shards, "shard")
        .select(
            (col("start") + col("offset")).alias("start"),
            "doc_ids",
            "lengths",
            "blocks",
        )
        .mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            token_ids = range_coder.decompress(blocks.as_py())
            lengths = lengths.values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if len(token_ids) != offsets[-1]:
                raise range_coder.CorruptBlockError(
                    "A frame's blocks do not add up to its documents"
                )
            byte_offsets = (
                pa.array(offsets * token_ids.itemsize).cast(pa.int32()).buffers()[1]
            )
            buffers = [None, byte_offsets, pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
