"""Test the shingle and embedding similarity joins against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tenderscreen.llm import sharing, sides
from tenderscreen.llm.embedding_dedup import dedup_embeddings, principal_axes
from tenderscreen.llm.jaccard import jaccard_join
from tests.building import collect_by_key, collect_dicts, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    reference_connected_components,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def make_near_duplicate_texts():
    """Generate clusters of near-duplicate texts by replacing, deleting or inserting a few words."""
    rng = random.Random(4)
    texts = [
        f"{random_text(seed, length)} {random_text(0, 6)}"
        for seed, length in enumerate([1, 9, 40, 150])
    ]
    for seed in range(150):
        words = rng.choice(texts).split()
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randint(0, 3)] = random_text(
            seed + 9, rng.randint(0, 3)
        ).split()
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    return [*texts, "a b", "A  B", "a b c", "É", "é"]


@pytest.mark.parametrize(("width", "percent", "broadcast"), [(5, 75, 1000), (2, 40, 0)])
def test_shingle_links_match_brute_force(spark, monkeypatch, width, percent, broadcast):
    monkeypatch.setattr("tenderscreen.llm.rows.BROADCAST_HASHES", broadcast)
    texts = make_near_duplicate_texts()
    shingles = [get_shingles(text, width) for text in texts]
    links = {
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    }
    joined_df = jaccard_join(
        make_documents_df(spark, enumerate(texts)), width, percent, tile_rows=16
    )
    actual = sorted(
        collect_sorted_tuples(
            joined_df, "doc_id", "n_links", "component_id", "n_shingles", "kept"
        )
    )
    expected = reference_connected_components(len(texts), links)
    assert actual == [
        (*row, len(shingles[row[0]]), row[0] == row[2]) for row in expected
    ]


def test_jaccard_join_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    extra_rows = [
        (10, random_text(10, 7)),
        (11, random_text(10, 8)),
        (12, random_text(10, 10)),
        (13, LONG_TEXT + " more"),
        (None, random_text(4, 30).upper()),
    ]
    result_df = jaccard_join(make_edge_case_documents_df(spark, *extra_rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "n_links", "component_id", "kept"
    ) == sorted(
        [
            *[(doc_id, 0, 0, doc_id, True) for doc_id in (1, 2, 3, None)],
            *[(4, 26, 1, 4, True), (4, 26, 1, 4, True), (None, 26, 1, 4, False)],
            *[(5, 26, 0, 5, True), (5, 26, 0, 5, True), (None, 26, 0, None, True)],
            *[(6, 1, 0, 6, True), (7, 39_996, 1, 7, True), (13, 39_997, 1, 7, False)],
            *[(10, 3, 1, 10, True), (11, 4, 1, 10, False), (12, 6, 0, 12, True)],
        ],
        key=str,
    )


def test_counts_shared_hashes_and_salts_frequent_hashes(spark):
    rng = random.Random(10)
    hash_pool = [rng.getrandbits(63) for _ in range(3000)]
    hash_sets = {
        set_id: [hash_pool[0], *rng.sample(hash_pool[1:], 20)]
        for set_id in hash_pool[:200]
    }
    hash_counts = Counter(value for hashes in hash_sets.values() for value in hashes)
    texts_df = make_df(
        spark, "text string", [(str(set_id),) for set_id in hash_sets]
    ).repartition(7)

    def get_hash_sets(texts):
        set_ids = texts.cast("int64").to_numpy()
        return set_ids, [np.array(hash_sets[set_id]) for set_id in set_ids]

    assert dict(
        collect_sorted_tuples(sharing.count_shared_hashes(texts_df, get_hash_sets, 0))
    ) == {
        set_id: sum(hash_counts[value] > 1 for value in hashes)
        for set_id, hashes in hash_sets.items()
    }
    salted, _ = sharing._salt_frequent_hashes(
        np.full(200, hash_pool[0]), np.array(hash_pool[1:201])
    )
    assert np.sum(salted == hash_pool[0]) == 2


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(6, 80)) * np.linspace(2, 0.2, 80)
    noise = rng.normal(size=(240, 80)) * rng.uniform(0, 0.3, (240, 1))
    vectors = (centroids[rng.integers(6, size=240)] + noise) * rng.uniform(
        1, 9, (240, 1)
    )
    vectors[200:] = vectors[0]
    labels = rng.integers(2, size=240).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = {
        (a, b)
        for a, b in combinations(range(240), 2)
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.98
    }
    rows = list(zip(range(240), vectors.tolist(), labels))
    result_df = dedup_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows), tile_rows=32)
    assert sorted(
        collect_sorted_tuples(result_df, "vec_id", "n_links", "component_id")
    ) == reference_connected_components(240, links)


def test_large_label_group_prunes_distant_tiles_without_losing_links(
    splitting_spark, monkeypatch
):
    vectors = np.random.default_rng(8).normal(size=(800, 3))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = set(
        map(
            tuple,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.998, 1)).tolist(),
        )
    )
    original_near_sides, counts = sides.near_sides, []

    def spy_near_sides(packed_df, max_distance):
        tiles_df = original_near_sides(packed_df, max_distance)
        counts.extend([packed_df.count(), tiles_df.count()])
        return tiles_df

    monkeypatch.setattr(sides, "near_sides", spy_near_sides)
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = dedup_embeddings(
        make_df(splitting_spark, EMBEDDINGS_SCHEMA, rows), 0.998, tile_rows=16
    )
    assert sorted(
        collect_sorted_tuples(result_df, "vec_id", "n_links", "component_id")
    ) == reference_connected_components(800, links)
    assert counts[0] == 50 and counts[1] < 50 * 51 / 2 / 4


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(30, [1e300, 2e300], 1), (31, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 1)]
    rows += [rows[-2], (40, [-1.0, -2.0], 1), (41, [1.0, 2.0], 2)]
    result_df = dedup_embeddings(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    )
    expected = [
        (
            (vec_id, 2, 30, vec_id == 30)
            if vec_id in (30, 31, None)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, _, _ in rows
    ]
    assert collect_sorted_tuples(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sorted(expected, key=str)


def test_principal_axes_are_computed_per_vector_size_with_dominant_axis_first(spark):
    rows = [([3.0, 4.0, 0.0],), ([-6.0, -8.0, 0.0],), ([0.0, 0.0, 9.0],), ([0.0, 1.0],)]
    axes = principal_axes(make_df(spark, "values array<double>", rows))
    leading_axes = np.abs(axes[3].rotate(np.eye(3)).T[:2])
    assert leading_axes == pytest.approx(np.array([[0.6, 0.8, 0], [0, 0, 1]]))
    assert np.abs(axes[2].rotate(np.eye(2)).T[0]) == pytest.approx([0, 1])


def test_blockwise_rotation_of_high_dimensional_vectors_preserves_dot_products(
    spark, monkeypatch
):
    monkeypatch.setattr("tenderscreen.llm.embedding_dedup.MAX_AXIS_NUMBERS", 5000 * 7)
    matrix = np.random.default_rng(1).normal(size=(3, 5000))
    vectors_df = make_df(spark, "values array<double>", [(row,) for row in matrix])
    rotated = principal_axes(vectors_df)[5000].rotate(matrix)
    assert rotated @ rotated.T == pytest.approx(matrix @ matrix.T)
    assert np.abs(rotated[:, 2500:]).max() < 1e-6


def test_handles_empty_tables_and_tables_without_links(spark):
    assert not collect_dicts(jaccard_join(make_documents_df(spark, [])))
    assert not collect_dicts(dedup_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])))
    assert collect_by_key(
        jaccard_join(make_documents_df(spark, [(1, random_text(1, 99))])), "doc_id"
    )[1]["kept"]
