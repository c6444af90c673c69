"""Identify the supplier of a customer's next contract after a termination or refusal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, isnull, lit, struct, when

from tenderscreen.operators.common.ordering import (
    lag_value,
    with_window_measures,
    running_sum,
)
from tenderscreen.operators.common.skew import HotGroups, lookup_join, union_all
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, SERIES_KEY
from tenderscreen.operators.contracts.execution import BREACH_TYPES
from tenderscreen.session import materialize

_SIGNING_ORDER = ["contract_date", "contract_id"]


def find_successor_contracts(
    contracts: DataFrame,
    events: DataFrame,
    procurements: DataFrame,
    participations: DataFrame,
) -> DataFrame:
    """Find the successor of each terminated or refused contract and its supplier's ``relation``.

    The successor is the first contract for the same customer and product, from a different
    procurement, signed on or after the termination or refusal date. An award to the same supplier
    or to a former rival may indicate collusion.
    """
    enriched_df = lookup_join(
        contracts, procurements.select(*PROCUREMENT_KEY, "okpd2"), PROCUREMENT_KEY
    )
    enriched_df = materialize(
        enriched_df.select(
            *_SIGNING_ORDER, *SERIES_KEY, *PROCUREMENT_KEY, "supplier_inn"
        )
    )
    breaches_by_contract = events.filter(col("event_type").isin(*BREACH_TYPES)).groupBy(
        "contract_id"
    )
    ended_df = enriched_df.join(
        breaches_by_contract.agg(F.min("event_date").alias("day")).dropna(),
        "contract_id",
    )

    signed_df = _with_run_ids(enriched_df.dropna(subset=[*SERIES_KEY, "contract_date"]))
    ended_df = lookup_join(
        ended_df, _first_contract_on_or_after(signed_df, ended_df), [*SERIES_KEY, "day"]
    )
    prev_run_id = (col("signed.run") - 1).alias("run")
    run_starts_df = signed_df.filter("opens_run").select(
        *SERIES_KEY, prev_run_id, col("signed").alias("later")
    )
    is_same_procurement = col("first.procurement_id") == col("procurement_id")
    successors_df = (
        lookup_join(
            ended_df.withColumn("run", col("first.run")),
            run_starts_df,
            [*SERIES_KEY, "run"],
        )
        .withColumn(
            "next", when(is_same_procurement, col("later")).otherwise(col("first"))
        )
        .withColumn("next_supplier_inn", col("next.supplier_inn"))
    )

    bidder_inn = col("participant_inn").alias("next_supplier_inn")
    bidders_df = participations.select(
        *PROCUREMENT_KEY, bidder_inn, lit(True).alias("took_part")
    )
    relation = (
        when(isnull("next"), "none")
        .when(isnull("supplier_inn") | isnull("next_supplier_inn"), "unknown")
        .when(col("supplier_inn") == col("next_supplier_inn"), "same_supplier")
        .when(col("took_part"), "former_rival")
        .otherwise("other")
    )
    return lookup_join(
        successors_df, bidders_df, [*PROCUREMENT_KEY, "next_supplier_inn"]
    ).select(
        "contract_id",
        "customer_inn",
        "supplier_inn",
        col("day").alias("ended_on"),
        col("next.contract_id").alias("next_contract_id"),
        "next_supplier_inn",
        datediff("next.contract_date", "day").alias("gap_days"),
        relation.alias("relation"),
    )


def _with_run_ids(contracts: DataFrame) -> DataFrame:
    """Assign a run ID to consecutive contracts from the same procurement within each series.

    If the first contract after a termination or refusal belongs to the same procurement, the
    successor is the first contract of the next run.
    """
    hot_groups = HotGroups.find(contracts, SERIES_KEY)
    prev_procurement_id = lag_value("procurement_id")
    ordered_df = with_window_measures(
        contracts, SERIES_KEY, _SIGNING_ORDER, hot_groups, before=prev_procurement_id
    )
    ordered_df = ordered_df.withColumn(
        "opens_run", ~col("before").eqNullSafe(col("procurement_id"))
    )
    run_id = running_sum(col("opens_run").cast("int"))
    contract_struct = struct(
        *_SIGNING_ORDER, *PROCUREMENT_KEY, "supplier_inn", "run"
    ).alias("signed")
    numbered_df = with_window_measures(
        ordered_df, SERIES_KEY, _SIGNING_ORDER, hot_groups, run=run_id
    )
    return materialize(numbered_df.select(*SERIES_KEY, "opens_run", contract_struct))


def _first_contract_on_or_after(signed_df: DataFrame, ended_df: DataFrame) -> DataFrame:
    """Return the ``first`` contract signed on or after each date in each series.

    Window partitions hold at most one row per day, so their size is bounded by the date range.
    """
    signings_df = signed_df.select(
        *SERIES_KEY, col("signed.contract_date").alias("day"), "signed"
    )
    grouped_by_day = union_all(
        [signings_df, ended_df.select(*SERIES_KEY, "day")]
    ).groupBy(*SERIES_KEY, "day")
    next_contract = F.min("first").over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("day"))
    )
    return grouped_by_day.agg(F.min("signed").alias("first")).withColumn(
        "first", next_contract
    )
