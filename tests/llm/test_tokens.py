"""Test tokenization, range coding, token files and packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tenderscreen.llm import queries, range_coder, token_files, tokenizing
from tenderscreen.llm.packing import (
    find_optimal_boundaries,
    pack_documents,
    pack_lengths,
)
from tenderscreen.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    compress,
    decompress,
)
from tests.building import (
    collect_dicts,
    read_table_rows,
    make_df,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)


def read_tokenizer_definition(name=tokenizing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 8)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 10_000)
    rng = random.Random(6)
    fragments = [
        *"  \n\n\t\r\x00\x1c\x85\xa0 　'.1é×÷яж中😀́",
        "'s",
        "'ll",
        "the",
        "X",
        "ab" * 7,
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = tokenizing.CachingEncoder(read_tokenizer_definition(name))
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        texts.append("a <|endoftext|> b")
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def sample_ids(kind, length):
    rng = np.random.default_rng(length)
    return {
        "constant": np.full(length, 7),
        "uniform": rng.integers(range_coder.ID_LIMIT, size=length),
        "skewed": rng.zipf(1.3, length) % 50_000,
        "looping": np.resize(rng.integers(40, size=150), length),
    }[kind]


@pytest.mark.parametrize("length", [0, 1, 33, BLOCK_IDS, BLOCK_IDS + 1])
def test_blocks_round_trip(length):
    ids = np.concatenate(
        [sample_ids(kind, length) for kind in ("constant", "uniform", "skewed")]
    )
    assert np.array_equal(decompress(compress(ids)), ids)


def test_blocks_are_encoded_and_decoded_independently():
    ids = sample_ids("skewed", 2 * BLOCK_IDS + 100)
    _, middle, last = compress(ids)
    assert compress(ids[BLOCK_IDS : 2 * BLOCK_IDS]) == [middle]
    assert np.array_equal(decompress([last, middle]), np.roll(ids[BLOCK_IDS:], 100))


def test_context_model_compresses_below_order_zero_entropy():
    ids = sample_ids("looping", BLOCK_IDS)
    probabilities = np.unique_counts(ids).counts / len(ids)
    assert 8 * len(compress(ids)[0]) / len(ids) < 0.35 * -np.sum(
        probabilities * np.log2(probabilities)
    )


def test_decompress_rejects_corrupt_blocks():
    [block] = compress(sample_ids("skewed", 200))
    # Corrupt the block by truncating it or flipping one bit in the header, alphabet or encoded data.
    corrupt_blocks = [block[:5], block[:-20]]
    corrupt_blocks += [
        block[:pos] + bytes([block[pos] ^ 4]) + block[pos + 1 :]
        for pos in (0, 2, 7, 12, -30)
    ]
    for corrupt_block in corrupt_blocks:
        with pytest.raises(CorruptBlockError):
            decompress([block, corrupt_block])


def test_token_files_contain_all_documents_in_order(spark, small_dir, ids_of):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    )
    streams = [np.array([*ids_of(text), 2], "<u4") for _, text in docs]
    offsets = accumulate(map(len, streams), initial=0)
    assert sorted(collect_sorted_tuples(queries.token_files(spark, small_dir))) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(docs, offsets, streams)
    ]


def test_multi_frame_shard_preserves_offsets(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 5)
    token_batches = iter(
        [
            ([doc_id], [doc_id], np.full(doc_id, doc_id, np.uint32))
            for doc_id in (2, 4, 9, 1)
        ]
    )
    frames = [
        frame.drop_columns(["shard", "n_ids"])
        for frame in token_files._encode_frames(token_batches, 0)
    ]
    decoded = pa.Table.from_batches(token_files._decode_documents(frames))
    assert (len(frames), decoded["start"].to_pylist()) == (3, [0, 2, 6, 15])


def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path, ids_of):
    docs_df = make_edge_case_documents_df(spark)
    token_files.write_token_files(
        docs_df, f"{tmp_path}/odd", end_id=70_000, shard_documents=2
    )
    result_rows = collect_dicts(
        token_files.read_token_files(spark, f"{tmp_path}/odd").orderBy("start")
    )
    assert [row["doc_id"] for row in result_rows] == [
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        6,
        7,
        None,
        None,
    ]
    assert [row["start"] for row in result_rows[1:]] == [
        *accumulate(r["n_tokens"] for r in result_rows[:-1])
    ]
    actual = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist())
        for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *ids_of(text), 70_000) for doc_id, text in EDGE_CASE_ROWS
    )

    token_files.write_token_files(
        make_documents_df(spark, []), f"{tmp_path}/empty", end_id=2
    )
    assert not collect_dicts(token_files.read_token_files(spark, f"{tmp_path}/empty"))


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    histogram = {length: rng.randint(1, 50) for length in rng.sample(range(1, 99), 12)}

    def compute_padded_size(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    actual = find_optimal_boundaries(histogram, buckets)
    assert len(actual) <= buckets
    assert compute_padded_size(actual) == min(
        compute_padded_size([*candidate, max_length]) for candidate in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    rng = random.Random(7)
    rows = [(doc_id, rng.choice([5, rng.randint(1, 150)])) for doc_id in range(400)]
    lengths_df = make_df(
        spark, "doc_id long, n_tokens long", [*rows, (400, 0), (401, None)]
    )
    packed_rows = collect_dicts(
        pack_lengths(lengths_df, max_length=64, buckets=4, batch_tokens=200)
    )

    chunks = [
        (doc_id, offset, min(64, size - offset))
        for doc_id, size in rows
        for offset in range(0, size, 64)
    ]
    assert (
        sorted((row["doc_id"], row["start"], row["n_tokens"]) for row in packed_rows)
        == chunks
    )
    boundaries = find_optimal_boundaries(Counter(size for _, _, size in chunks), 4)
    batches = defaultdict(list)
    for row in packed_rows:
        assert row["bucket_length"] == min(
            b for b in boundaries if b >= row["n_tokens"]
        )
        assert row["bucket_length"] == row["n_tokens"] + row["padding"]
        batches[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 200
        assert len(slots) == 200 // length or (batch_id + 1, length) not in batches


def test_packs_all_edge_case_rows_with_token_ids(spark, ids_of):
    encoded = [(doc_id, [*ids_of(text), 2]) for doc_id, text in EDGE_CASE_ROWS]
    max_length = len(encoded[3][1])
    expected = [
        (doc_id, offset, ids[offset : offset + max_length])
        for doc_id, ids in encoded
        for offset in range(0, len(ids), max_length)
    ]
    packed_df = pack_documents(
        make_edge_case_documents_df(spark), max_length=max_length
    )
    assert collect_sorted_tuples(packed_df, "doc_id", "start", "token_ids") == sorted(
        expected, key=str
    )
    rows = collect_dicts(packed_df)
    assert len({(row["batch_id"], row["slot"]) for row in rows}) == len(rows)
    assert all(
        len(row["token_ids"]) + row["padding"] == row["bucket_length"] for row in rows
    )
    assert len({row["text_hash"] for row in rows if row["doc_id"] == 5}) == 2
    assert not collect_dicts(pack_documents(make_documents_df(spark, [])))
