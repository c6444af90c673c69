"""Loads select exactly the stored rows that match their keys, without shuffling the rest."""

import pytest
from pyspark.sql.functions import lit

from tenderscreen.operators.common import sieve
from tenderscreen.sources.warehouse import Upsert, Warehouse
from tests.building import make_df, collect_sorted_tuples
from tests.traffic import each_step, count_shuffled_rows, create_no_broadcast_session


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_key_filter_matches_plain_join_even_when_saturated(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    rows = [(n % 90 or None, str(n % 2), n) for n in range(200)]
    stored_df = make_df(spark, "id long, part string, value int", rows)
    keys_df = make_df(
        spark, "id int, part string", [(n % 60 or None, "0") for n in range(70)]
    )
    for filter_fn, join_type in (
        (sieve.having_keys, "left_semi"),
        (sieve.lacking_keys, "left_anti"),
    ):
        assert collect_sorted_tuples(
            filter_fn(stored_df, keys_df)
        ) == collect_sorted_tuples(stored_df.join(keys_df, keys_df.columns, join_type))


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    spark = create_no_broadcast_session(spark)

    def make_upsert(step, value):
        return {
            "rows": Upsert(
                spark.range(0, 5000, step).withColumn("v", lit(value)), ["id"]
            )
        }

    before = Warehouse.open(spark, str(tmp_path)).publish(make_upsert(1, "old"))
    with each_step(lambda df, _: count_shuffled_rows(df)) as shuffled_row_counts:
        after = before.publish(make_upsert(100, "new"))
    assert sum(shuffled_row_counts) < 500
    assert collect_sorted_tuples(after["rows"].groupBy("v").count()) == [
        ("new", 50),
        ("old", 4950),
    ]
