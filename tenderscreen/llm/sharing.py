"""Count how many of each set's hashes also occur in another set, with one compact shuffle.

One row per hash would make that shuffle several times larger than the texts. Hashes are packed into
arrays instead, one per bucket and slice, and truncated to 32 bits in addition to the bucket id.
Collisions can very rarely cause an overcount, but never an undercount.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tenderscreen.llm.batches import (
    from_lists,
    lengths_to_offsets,
    iter_text_slices,
    to_lists,
)
from tenderscreen.llm.shipping import prepare_python_tasks
from tenderscreen.session import get_task_count

HASHES_PER_BUCKET = 2**21
SLICE_BYTES = 2**23

HashSetExtractor = Callable[[pa.Array], tuple[np.ndarray, list[np.ndarray]]]
"""Maps a slice of texts to each text's owner (a 64-bit set id) and its distinct hashes."""


def count_shared_hashes(
    texts: DataFrame, sets_of: HashSetExtractor, total_hashes: int
) -> DataFrame:
    """Return an upper bound on the number of ``shared`` hashes for each ``owner`` that has any.

    Duplicate texts are allowed. ``total_hashes`` can be an estimate; it only sets the bucket count.
    """
    prepare_python_tasks()
    num_tasks = get_task_count(texts.sparkSession)
    buckets = num_tasks * (total_hashes // (num_tasks * HASHES_PER_BUCKET) + 1)
    partition_hashes = partial(_partition_hashes, sets_of, buckets)
    return (
        texts.select("text")
        .mapInArrow(
            partition_hashes, "bucket int, hashes array<int>, owners array<long>"
        )
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_hash_owners, "owner long")
        .groupBy("owner")
        .agg(count("*").alias("shared"))
    )


def _group_by_hash(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash, drop adjacent duplicate (hash, owner) pairs, and compute hash run lengths."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    duplicates = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    )
    hashes = np.delete(hashes, duplicates)
    owners = np.delete(owners, duplicates)
    run_ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True))
    return hashes, owners, np.diff(run_ends, prepend=-1)


def _partition_hashes(
    sets_of: HashSetExtractor, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            owners, hash_sets = sets_of(texts)
            owners = np.repeat(owners, [len(hashes) for hashes in hash_sets])
            if len(owners):
                yield _group_by_bucket(
                    *_salt_frequent_hashes(np.concatenate(hash_sets), owners), buckets
                )


def _salt_frequent_hashes(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Salt frequent hashes to reduce bucket skew without changing which owners count as sharing.

    Two owners keep the original hash so that its bucket still detects it as shared. If two or more
    owners remain, they all get the same salted hash.
    """
    hashes, owners, run_lengths = _group_by_hash(hashes, owners)
    run_starts = np.repeat(lengths_to_offsets(run_lengths)[:-1], run_lengths)
    salt_mask = np.repeat(run_lengths >= 4, run_lengths) & (
        np.arange(len(hashes)) >= run_starts + 2
    )
    hashes[salt_mask] ^= owners[run_starts[salt_mask]]
    return hashes, owners


def _group_by_bucket(
    hashes: np.ndarray, owners: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "hashes": to_lists((hashes >> 30).astype(np.int32)[order], bucket_sizes),
            "owners": to_lists(owners[order], bucket_sizes),
        }
    )


def _find_shared_hash_owners(bucket: pa.Table) -> pa.Table:
    """Return one ``owner`` row for each hash that the owner shares in this bucket."""
    _, owners, run_lengths = _group_by_hash(
        from_lists(bucket["hashes"])[0], from_lists(bucket["owners"])[0]
    )
    return pa.table({"owner": owners[np.repeat(run_lengths > 1, run_lengths)]})
