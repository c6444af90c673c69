"""Tests that the shared skew-aware operators match naive reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from tenderscreen.operators.common import graphs, ordering, pairing
from tenderscreen.operators.common.skew import HotGroups, lookup_join, with_totals
from tenderscreen.session import (
    materialize,
    materialize_all,
    get_checkpoint_dir,
    temporary_steps,
)
from tests.building import collect_by_key, make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 2 + list("abcd")
    return [(rng.choice(keys), n, rng.choice([None, *range(6)])) for n in range(120)]


def test_window_measures(any_spark, skewed_rows):
    result_df = ordering.with_window_measures(
        make_df(any_spark, "key string, n int, value int", skewed_rows),
        ["key"],
        ["n"],
        place=ordering.running_row_number(),
        size=ordering.group_size(),
        total=ordering.running_sum("value"),
        least=ordering.running_min("value"),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
    )
    expected = []
    for key in {row[0] for row in skewed_rows}:
        group = [row for row in skewed_rows if row[0] == key]
        values = [None, *[row[2] for row in group], None]
        for row_number, row in enumerate(group, start=1):
            frame_values = [
                value for value in values[: row_number + 1] if value is not None
            ]
            running_stats = (
                (sum(frame_values), min(frame_values)) if frame_values else (None, None)
            )
            expected.append(
                (
                    *row,
                    row_number,
                    len(group),
                    *running_stats,
                    values[row_number - 1],
                    values[row_number + 1],
                )
            )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=str)


def test_exact_quantiles(any_spark, skewed_rows):
    df = make_df(any_spark, "key string, n int, value double", skewed_rows)
    quantiles = {"low": 0.0, "odd": 0.37, "high": 1.0}
    for key, row in collect_by_key(
        ordering.exact_quantiles(df, ["key"], "value", quantiles), "key"
    ).items():
        values = [
            value for k, _, value in skewed_rows if k == key and value is not None
        ]
        expected = np.quantile(values, list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(expected)


def test_detects_all_hot_groups_when_many_keys_are_hot(splitting_spark):
    df = splitting_spark.range(5000).select((col("id") % 500).alias("key"))
    hot_groups = HotGroups.find(df, ["key"])
    assert hot_groups.sizes.count() == 500
    assert (hot_groups.inside(df).count(), hot_groups.outside(df).count()) == (5000, 0)
    assert not HotGroups.find(df, ["key"], above=10)


def test_with_totals_uses_skew_join_in_external_session(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 30)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = greatest(col("id") % 1500 - 500, lit(0)).cast("string").try_cast("long")
    df = session.range(60_000, numPartitions=6).select(key.alias("key"), xxhash64("id"))
    result_df = with_totals(df, ["key"], rows=F.count("*"))
    assert result_df.toArrow().num_rows == 60_000
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), (None,)])
    lookup_df = make_df(spark, "key string, name string", [("a", "A"), (None, "none")])
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key")) == [
        ("a", "A"),
        (None, None),
    ]
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", match_nulls=True)
    ) == [("a", "A"), (None, "none")]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    firms = [f"{i:02d}" for i in range(40)]
    return {
        n: sorted(rng.sample(firms, size))
        for n, size in enumerate([30, 12, 9, *[3] * 20, 1])
    }


def make_memberships_df(spark, groups):
    return make_df(
        spark, "group int, inn string", [(g, inn) for g in groups for inn in groups[g]]
    )


def get_pairs_within_groups(groups):
    return {
        (g, *pair)
        for g, firms in groups.items()
        for pair in itertools.combinations(firms, 2)
    }


def test_group_pairs_are_generated_exactly_once(any_spark, groups):
    pairs_df = pairing.generate_group_pairs(
        make_memberships_df(any_spark, groups), ["group"]
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        get_pairs_within_groups(groups), key=str
    )


def test_recurring_pairs_avoid_pair_explosion_in_large_groups(splitting_spark, groups):
    actual = collect_sorted_tuples(
        pairing.generate_recurring_pairs(
            make_memberships_df(splitting_spark, groups), ["group"]
        )
    )
    expected_counts = Counter(row[1:] for row in get_pairs_within_groups(groups))
    actual_counts = Counter(row[1:] for row in actual)
    assert set(actual) <= get_pairs_within_groups(groups)
    assert all(
        actual_counts[pair] == count
        for pair, count in expected_counts.items()
        if count > 1 or pair in actual_counts
    )
    assert len(actual_counts) < len(expected_counts) / 3


def test_top_partners_include_single_cooccurrences_in_large_groups(any_spark, groups):
    partners = defaultdict(list)
    for (a, b), count in Counter(
        row[1:] for row in get_pairs_within_groups(groups)
    ).items():
        partners[a].append((-count, b))
        partners[b].append((-count, a))
    expected = [
        (firm, partner, -count, rank)
        for firm, candidates in partners.items()
        for rank, (count, partner) in enumerate(sorted(candidates)[:3], start=1)
    ]
    top_partners_df = pairing.find_top_partners(
        make_memberships_df(any_spark, groups), ["group"], 3
    )
    assert collect_sorted_tuples(top_partners_df) == sorted(expected, key=str)


def test_connected_components_of_long_path_star_and_cycle(any_spark):
    path_nodes = random.Random(3).sample(range(100, 300), 200)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(50, leaf) for leaf in range(20, 50)],
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    rows = [("old", *edge) for edge in edges] + [
        ("new", 2, 3),
        ("new", 3, 2),
        ("new", 2, 2),
    ]
    result_df = graphs.connected_components(
        make_df(any_spark, "year string, a int, b int", rows), ["year"]
    )
    components = [
        ("old", path_nodes),
        ("old", range(20, 51)),
        ("old", [1, 2, 3]),
        ("new", [2, 3]),
    ]
    expected = [
        (year, node, min(nodes)) for year, nodes in components for node in nodes
    ]
    assert collect_sorted_tuples(result_df) == sorted(expected, key=str)


def test_transitive_closure_returns_shortest_path_lengths(spark):
    edges = [*itertools.pairwise(range(21)), (3, 9), (12, 10), (5, 5), (0, 1)]
    expected = []
    for source in range(21):
        hops, queue = {source: 0}, [source]
        for node in queue:
            for target in (b for a, b in edges if a == node and b not in hops):
                hops[target] = hops[node] + 1
                queue.append(target)
        expected += [(source, target, count) for target, count in hops.items() if count]
    result_df = graphs.compute_transitive_closure(
        make_df(spark, "source int, target int", edges)
    )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=str)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]


def test_temporary_steps_deletes_only_checkpoints_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        inner_dfs = materialize_all(outer_df.limit(1), outer_df.limit(2))
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in inner_dfs]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert (outer_df.count(), materialize(outer_df).count()) == (3, 3)
