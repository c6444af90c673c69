"""Semi and anti joins that use a Bloom filter to avoid shuffling a large table's unmatched rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tenderscreen.functions.columns import is_true

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
# Millions of keys only raise the false positive rate; the subsequent join is exact.
FILTER_WORDS = 2**19


def having_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` on the columns of ``keys``."""
    candidates = _flag_candidate_rows(df, keys).filter("_suspect").drop("_suspect")
    return candidates.join(keys, keys.columns, "left_semi")


def lacking_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join ``df`` on the columns of ``keys``. Reads ``df`` twice."""
    flagged = _flag_candidate_rows(df, keys)
    false_positives = flagged.filter("_suspect").join(keys, keys.columns, "left_anti")
    return false_positives.unionByName(flagged.filter(~col("_suspect"))).drop(
        "_suspect"
    )


def _flag_candidate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Flag rows that pass a Bloom filter of ``keys`` as ``_suspect``, including false positives."""
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_candidate = is_true(col("_bits").bitwiseAND(mask) == mask).alias("_suspect")
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select(*df.columns, is_candidate)
