"""Load staged rows continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.operators.loading.cleaning import with_typed_values
from tenderscreen.operators.loading.load import PreparedLoad
from tenderscreen.operators.loading.merge import (
    PARTICIPANTS,
    PROCUREMENTS,
    find_orphan_rows,
)
from tenderscreen.session import materialize
from tenderscreen.sources.warehouse import Upsert, Warehouse
from tenderscreen.streaming.deliveries import publish_stream


def load_delivery(warehouse: Warehouse, staged: DataFrame) -> Warehouse:
    """Merge a micro-batch and retry the buffered orphan rows whose parent keys it contains."""
    parent_keys = union_all(
        parent.accepted_keys(with_typed_values(staged, parent.keys)).toDF("awaited")
        for parent in (PROCUREMENTS, PARTICIPANTS)
    ).distinct()
    orphan_rows = warehouse.near("waiting_rows", parent_keys)
    retry_rows = materialize(
        lookup_join(orphan_rows, parent_keys, "awaited", "left_semi")
    )
    load = PreparedLoad.prepare(
        warehouse, staged.unionByName(retry_rows.drop("awaited"))
    )
    keys = ["awaited", "batch_id", "row_id"]
    return load.publish(
        waiting_rows=Upsert(find_orphan_rows(load.checked), keys, removed=retry_rows)
    )


def load_stream(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of staged rows into the five target tables.

    A row that arrives before its procurement or firm is logged once, buffered in ``waiting_rows``
    and loaded when the parent arrives. Each stored row carries its batch and row id, so conflicts
    resolve to the same row regardless of how the micro-batches are split or ordered.
    """
    return publish_stream(staged, warehouse, "load", load_delivery, every)
