"""Test sharding against an item-by-item best-fit-decreasing reference. All texts are synthetic."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderscreen.llm import bin_packing
from tenderscreen.llm.bin_packing import (
    Bin,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from tenderscreen.llm.sharding import append_shards, assign_shards, write_shards
from tests.building import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)

ROWS = [
    (n, random_text(n % 150, 1 + n % 150 % 40), None, f"site{n % 11}")
    for n in range(10, 250)
]
SIZES = st.lists(st.integers(1, 40), max_size=80)


def reference_bin_packing(sizes, capacity, loads=()):
    """Yield the best-fit bin index for each item, in descending order of size."""
    free_space = [capacity - load for load in loads]
    for size in sorted(sizes, reverse=True):
        if not any(free >= size for free in free_space):
            free_space.append(capacity)
        candidates = [
            (free, bin_index)
            for bin_index, free in enumerate(free_space)
            if free >= size
        ]
        _, bin_index = min(candidates, default=(0, len(free_space) - 1))
        free_space[bin_index] -= size
        yield bin_index


def expand_runs_to_bins(runs):
    return [run.bin for run in runs for _ in range(run.items)]


@given(SIZES, st.integers(1, 100))
def test_runs_match_reference_packing(sizes, capacity):
    runs = best_fit_decreasing(Counter(sizes), capacity)
    assert expand_runs_to_bins(runs) == list(reference_bin_packing(sizes, capacity))


@given(SIZES, st.integers(1, 100), st.lists(st.integers(0, 120), max_size=9))
def test_packing_into_existing_bins_matches_reference(sizes, capacity, loads):
    runs = best_fit_decreasing(Counter(sizes), capacity, loads=loads)
    assert expand_runs_to_bins(runs) == list(
        reference_bin_packing(sizes, capacity, loads)
    )


@given(SIZES, st.integers(1, 12))
def test_fixed_bin_count_balances_loads_to_within_largest_item(sizes, n_bins):
    runs = best_fit_decreasing(
        Counter(sizes), compute_balanced_capacity(Counter(sizes), n_bins), n_bins
    )
    loads = [0] * n_bins
    for size, bin_index in zip(
        sorted(sizes, reverse=True), expand_runs_to_bins(runs), strict=True
    ):
        loads[bin_index] += size
    assert max(loads) - min(loads) <= max(sizes, default=0)


def test_bin_tree_stays_balanced():
    tree = None
    bins = [Bin(free, free) for free in range(4000)]
    for bin_to_insert in bins:
        tree = bin_packing.insert(tree, bin_to_insert)
    for bin_to_remove in random.Random(1).sample(bins[:3500], 3500):
        tree = bin_packing.remove(tree, bin_to_remove)
    assert tree.height <= 1.45 * math.log2(502)
    assert (
        bin_packing.find_best_fit(tree, 0) == bins[3500]
        and bin_packing.find_max_bin(tree) == bins[-1]
    )


def validate_and_get_groups(assigned_df, rows):
    """Assert that every row has a unique slot and return (total size, shard) per distinct text."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = sorted(
        ((doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts), key=str
    )
    assert (
        collect_sorted_tuples(assigned_df, "doc_id", "size", "text_crc32") == expected
    )
    slots_by_shard = defaultdict(list)
    group_sizes = Counter()
    for row in collect_dicts(assigned_df):
        slots_by_shard[row["shard"]].append(row["slot"])
        group_sizes[row["text_crc32"], row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(group_sizes) == len({text for _, text in texts})
    return [(size, shard) for (_, shard), size in group_sizes.items()]


def test_fixed_capacity_shards_match_reference_packing(spark):
    assigned_df = assign_shards(
        make_edge_case_documents_df(spark, *ROWS), capacity=2000
    )
    groups = validate_and_get_groups(assigned_df, EDGE_CASE_ROWS + ROWS)
    sizes = sorted((size for size, _ in groups), reverse=True)
    assert sorted(groups) == sorted(zip(sizes, reference_bin_packing(sizes, 2000)))


def test_isolates_hot_group_and_balances_other_shards_regardless_of_row_order(spark):
    rows = ROWS + [(None, random_text(999, 30))] * 120
    assigned_df = assign_shards(make_documents_df(spark, rows), shards=8)
    loads = Counter()
    for size, shard in validate_and_get_groups(assigned_df, rows):
        loads[shard] += size
    assert loads.pop(0) == 120 * (len(random_text(999, 30)) + 16)
    assert loads.keys() == set(range(1, 8)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    reassigned_df = assign_shards(
        make_documents_df(spark, rows[::-1]).repartition(5), shards=8
    )
    assert collect_sorted_tuples(reassigned_df) == collect_sorted_tuples(assigned_df)


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = make_edge_case_documents_df(spark, *ROWS)
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, shards=4, group_by="source")
    written_df = spark.read.parquet(path)
    assert sorted(collect_dicts(written_df.drop("shard")), key=str) == sorted(
        collect_dicts(docs_df), key=str
    )
    assigned_df = assign_shards(docs_df, shards=4, group_by="source")
    assert collect_sorted_tuples(
        written_df, "doc_id", "shard"
    ) == collect_sorted_tuples(assigned_df, "doc_id", "shard")
    assert len(set(collect_sorted_tuples(written_df, "source", "shard"))) == 12


def test_append_uses_group_shard_or_best_fit_and_preserves_existing_files(
    spark, tmp_path
):
    def make_text(size):
        return "x" * (size - 16)

    path = str(tmp_path / "shards")
    write_shards(
        make_documents_df(
            spark, [(1, make_text(70)), (2, make_text(60)), (3, make_text(55))]
        ),
        path,
        100,
    )
    original_files = set(spark.read.parquet(path).inputFiles())
    new_rows = [
        (4, make_text(55)),
        (5, make_text(29)),
        (6, make_text(38)),
        (7, make_text(44)),
        (None, None),
        (None, None),
    ]
    append_shards(make_documents_df(spark, new_rows), path, 100)
    append_shards(make_documents_df(spark, []), path, 100)
    written_df = spark.read.parquet(path)
    assert original_files < set(written_df.inputFiles())
    assert [
        shard for _, shard in collect_sorted_tuples(written_df, "doc_id", "shard")
    ] == [0, 1, 2, 2, 0, 1, 3, 3, 3]


def test_empty_table_has_no_shards(spark):
    assert not collect_dicts(assign_shards(make_documents_df(spark, []), shards=40))


@pytest.mark.parametrize("options", [{}, {"shards": 0}, {"capacity": 100, "shards": 2}])
def test_requires_exactly_one_positive_limit(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), **options)
