"""Screens that update incrementally as bids, participations and execution events arrive.

Logs and registers arrive months late, so the streams use no watermark and never drop late rows.
State is stored in bucketed warehouse tables. Each micro-batch reads only the buckets for its own
keys and applies its changes to the results. Redelivered rows are deduplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    some,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tenderscreen.functions.columns import is_true
from tenderscreen.operators.bidding import timing
from tenderscreen.operators.common.dedup import dedup_first
from tenderscreen.operators.common.pairing import (
    PAIR_KEY,
    suffix_non_key_columns,
    canonicalize_pairs,
)
from tenderscreen.operators.common.skew import (
    HotGroups,
    lookup_join,
    tiled_join,
    union_all,
)
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, entries
from tenderscreen.operators.competition.repeats import RECURRING_MEETINGS, pair_record
from tenderscreen.operators.contracts.execution import (
    BREACH_TYPES,
    event_amount,
    event_count,
)
from tenderscreen.session import materialize
from tenderscreen.sources.warehouse import Append, Upsert, Warehouse
from tenderscreen.streaming.deliveries import publish_stream


def watch_near_bids(
    bids: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    delta_seconds: float = timing.DELTA_SECONDS,
) -> StreamingQuery:
    """Maintain ``near_bids``: pairs of competitors in a procurement that bid close in time."""
    timed_bids = timing.timed_bids(bids, *PROCUREMENT_KEY, "bid_id")
    process_batch = partial(add_bids, delta_seconds=delta_seconds)
    return publish_stream(timed_bids, warehouse, "near_bids", process_batch, every)


def watch_pair_repeats(
    participations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_meetings: int = RECURRING_MEETINGS,
) -> StreamingQuery:
    """Maintain ``recurring_pairs``: firm pairs sharing at least ``min_meetings`` procurements."""
    entry_stream = entries(participations, "final_price")
    process_batch = partial(add_entries, min_meetings=min_meetings)
    return publish_stream(
        entry_stream, warehouse, "recurring_pairs", process_batch, every
    )


def watch_contracts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``contract_alerts``: contracts with a termination, refusal or penalty."""
    is_alert_event = isnotnull("contract_id") & col("event_type").isin(
        *BREACH_TYPES, "penalty"
    )
    alert_events = events.filter(is_alert_event).select(
        "contract_id", "event_id", "event_date", "event_type", "amount"
    )
    return publish_stream(alert_events, warehouse, "contract_alerts", add_events, every)


def _union_with_history(
    current: Warehouse,
    history_table: str,
    delivery: DataFrame,
    group_key: str,
    id_column: str,
) -> DataFrame:
    """Union a micro-batch with its groups' history, deduplicate and flag new rows as ``is_new``."""
    groups = delivery.select(group_key).distinct()
    history = lookup_join(
        current.near(history_table, groups), groups, group_key, "left_semi"
    )
    combined = history.withColumn("is_new", lit(False))
    combined = combined.unionByName(delivery.withColumn("is_new", lit(True)))
    return materialize(dedup_first(combined, [group_key, id_column], ["is_new"]))


def _filter_new_rows(df: DataFrame) -> DataFrame:
    return df.filter("is_new").drop("is_new")


def _union_with_stored_totals(
    current: Warehouse, table: str, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Union the increments with the stored totals for the same keys, ready for re-aggregation."""
    increments = materialize(increments)
    return increments.unionByName(
        current.near(table, increments).join(increments, keys, "left_semi")
    )


def add_bids(
    current: Warehouse, delivery: DataFrame, delta_seconds: float
) -> Warehouse:
    """Update ``near_bids`` with the near-simultaneous bid pairs that include a new bid."""
    keys = [*PROCUREMENT_KEY, *PAIR_KEY]
    bids = _union_with_history(
        current, "bids_seen", delivery, *PROCUREMENT_KEY, "bid_id"
    )
    bid_counts = bids.groupBy(*PROCUREMENT_KEY, "inn", "at", "is_new").agg(
        count("*").alias("bids")
    )
    increments = timing.near_records(bid_counts, PROCUREMENT_KEY, delta_seconds)
    grouped = _union_with_stored_totals(current, "near_bids", increments, keys).groupBy(
        *keys
    )
    return current.publish(
        {
            "bids_seen": Append(_filter_new_rows(bids), *PROCUREMENT_KEY),
            "near_bids": Upsert(materialize(grouped.agg(*timing.near_totals())), keys),
        }
    )


def add_entries(
    current: Warehouse, delivery: DataFrame, min_meetings: int
) -> Warehouse:
    """Pair new entries with the others in their procurements and update the co-occurrence counts.

    A firm with fewer than ``min_meetings`` entries cannot be in a recurring pair. Its entries are
    buffered until it reaches the threshold, which avoids pairing many occasional bidders.
    """
    firm_state, emitted = _update_state_and_emit_entries(
        current, delivery, min_meetings
    )
    all_entries = _union_with_history(
        current, "entries_paired", emitted, *PROCUREMENT_KEY, "inn"
    )
    join_sides = suffix_non_key_columns(
        all_entries.filter("is_new"), PROCUREMENT_KEY, "a"
    ), suffix_non_key_columns(all_entries, PROCUREMENT_KEY, "b")
    pairs = tiled_join(
        *join_sides, PROCUREMENT_KEY, HotGroups.crowded(all_entries, PROCUREMENT_KEY)
    )
    unique_pairs = pairs.filter(~col("is_new_b") | (col("inn_a") < col("inn_b")))
    increments = (
        canonicalize_pairs(unique_pairs, "inn").groupBy(*PAIR_KEY).agg(*pair_record())
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in PAIR_KEY
    ]
    counts = materialize(
        _union_with_stored_totals(current, "pair_counts", increments, PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(*sum_exprs)
    )
    return current.publish(
        {
            "entries_held": Upsert(firm_state, ["inn"]),
            "entries_paired": Append(_filter_new_rows(all_entries), *PROCUREMENT_KEY),
            "pair_counts": Upsert(counts, PAIR_KEY),
            "recurring_pairs": Upsert(
                counts.filter(col("meetings") >= min_meetings), PAIR_KEY
            ),
        }
    )


def _update_state_and_emit_entries(
    current: Warehouse, delivery: DataFrame, min_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Return the updated state of the micro-batch's firms and the entries ready for pairing."""
    stored_state = current.near("entries_held", delivery)
    stored_state = stored_state.join(
        delivery.select("inn").distinct(), "inn", "left_semi"
    )
    pending = delivery.unionByName(stored_state.select("inn", inline("held")))
    is_active = is_true(some("is_active")) | (count("procurement_id") >= min_entries)
    by_firm = union_all([pending, stored_state.drop("held")]).groupBy("inn")
    pending = materialize(
        lookup_join(pending, by_firm.agg(is_active.alias("is_active")), "inn")
    )
    buffered_entry = when(~col("is_active"), struct(*delivery.drop("inn").columns))
    firm_state = pending.groupBy("inn", "is_active").agg(
        collect_set(buffered_entry).alias("held")
    )
    return firm_state, pending.filter("is_active").drop("is_active")


def add_events(current: Warehouse, delivery: DataFrame) -> Warehouse:
    """Re-aggregate the events of the contracts in a micro-batch and look up their suppliers."""
    events = _union_with_history(
        current, "alarming_events", delivery, "contract_id", "event_id"
    )
    latest = F.max(struct("event_date", "event_id", "event_type"))
    totals = events.groupBy("contract_id").agg(
        *map(event_count, ("terminations", "refusals", "penalties")),
        event_amount("penalty_amount"),
        latest["event_type"].alias("latest_type"),
        latest["event_date"].alias("latest_on"),
    )
    contracts = current.near("contracts", events).join(
        totals, "contract_id", "left_semi"
    )
    suppliers = contracts.select(
        "contract_id", lit(True).alias("known_contract"), "supplier_inn"
    )
    alerts = suppliers.join(totals, "contract_id", "right").fillna(
        {"known_contract": False}
    )
    return current.publish(
        {
            "alarming_events": Append(_filter_new_rows(events), "contract_id"),
            "contract_alerts": Upsert(materialize(alerts), ["contract_id"]),
        }
    )
