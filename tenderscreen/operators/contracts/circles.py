"""Detect payment cycles between firms across any number of contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, posexplode, when

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.operators.common.cycles import (
    ENDPOINT_COLUMNS,
    filter_same_label_edges,
    strong_components,
    timed_returns,
)
from tenderscreen.operators.common.pairing import count_cooccurring_firms
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, entries
from tenderscreen.operators.contracts.execution import HAND_OVER_TYPES, hand_overs
from tenderscreen.session import materialize, materialize_all


def find_payment_cycles(events: DataFrame, participations: DataFrame) -> DataFrame:
    """Return each firm in a circle (a strongly connected component of the payment graph).

    ``paid`` and ``received`` total the firm's transfers within the component, and ``rivals`` counts
    the members it has bid against. Components ignore time, but money can only return along a cycle
    with non-decreasing dates: ``return_hops`` is the length of the shortest such cycle and
    ``returned_on`` is the earliest date on which any of them completed. Cycle length is unbounded.
    """
    edges_df = hand_overs(events, *HAND_OVER_TYPES)
    edges_df = edges_df.select(
        "event_id", "payer_inn", "payee_inn", "event_date", "amount"
    ).distinct()
    edges_df = materialize(
        edges_df.drop("event_id").toDF(*ENDPOINT_COLUMNS, "day", "amount")
    )
    members_df = strong_components(edges_df)
    # These tables all grow with the graph, so use sort-merge joins instead of broadcasting.
    components_df = members_df.select(col("node").alias("inn"), "component").hint(
        "merge"
    )
    internal_edges_df, member_entries_df = materialize_all(
        filter_same_label_edges(edges_df, members_df, "component"),
        lookup_join(entries(participations), components_df, "inn", "inner"),
    )

    is_payer = col("end") == 0
    amount = col("amount")
    endpoints_df = internal_edges_df.select(
        amount, posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "node")
    )
    totals_df = endpoints_df.groupBy("node").agg(
        F.sum(when(is_payer, amount)).alias("paid"),
        F.sum(when(~is_payer, amount)).alias("received"),
    )
    member_entries_df = member_entries_df.hint("merge")
    node_entries_df = member_entries_df.withColumnRenamed("inn", "node")
    cobidder_counts_df = count_cooccurring_firms(
        node_entries_df, "node", member_entries_df, ["component", *PROCUREMENT_KEY]
    )
    for metrics_df in (totals_df, cobidder_counts_df, timed_returns(internal_edges_df)):
        members_df = members_df.join(metrics_df.hint("merge"), "node", "left")
    return members_df.select(
        col("node").alias("inn"),
        col("component").alias("circle_id"),
        col("size").alias("circle_size"),
        "paid",
        "received",
        coalesce_zero(col("firms") - 1).alias("rivals"),
        col("hops").alias("return_hops"),
        col("day").alias("returned_on"),
    )


def trace_payment_cycles(events: DataFrame) -> DataFrame:
    """Return the events of one shortest time-ordered cycle for each firm that has one.

    These are the payments whose bank records a reviewer would request to verify a result of
    :func:`find_payment_cycles`. ``step`` runs from 1 (the firm's outgoing payment) to
    ``return_hops`` (its incoming payment). ``returnable`` is the smallest amount in the cycle, an
    upper bound on how much could have returned through it; it is null if any amount is unknown.
    """
    detail_cols = ["contract_id", "payer_inn", "payee_inn", "event_date", "amount"]
    transfers_df = hand_overs(events, *HAND_OVER_TYPES).filter(isnotnull("event_date"))
    transfers_df = materialize(transfers_df.select("event_id", *detail_cols).distinct())
    edges_df = transfers_df.drop("contract_id", "amount").toDF(
        "event_id", *ENDPOINT_COLUMNS, "day"
    )
    internal_edges_df = materialize(
        filter_same_label_edges(edges_df, strong_components(edges_df), "component")
    )
    steps_df = timed_returns(internal_edges_df, label="event_id").select(
        "node", "hops", posexplode("trail").alias("index", "event_id")
    )
    cycle_window = Window.partitionBy("node")
    all_amounts_known = count("amount").over(cycle_window) == col("hops")
    return lookup_join(steps_df, transfers_df, "event_id", "inner").select(
        col("node").alias("inn"),
        (col("index") + 1).alias("step"),
        col("hops").alias("return_hops"),
        "event_id",
        *detail_cols,
        when(all_amounts_known, F.min("amount").over(cycle_window)).alias("returnable"),
    )
