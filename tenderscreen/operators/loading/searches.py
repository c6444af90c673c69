"""Reconcile exported search results before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, when

from tenderscreen.functions.cleaning import to_text
from tenderscreen.functions.columns import map_lookup
from tenderscreen.functions.prices import reduction_pct
from tenderscreen.operators.common.dedup import dedup_exact
from tenderscreen.operators.common.skew import lookup_join, with_totals
from tenderscreen.operators.loading.cleaning import clean_fields
from tenderscreen.operators.loading.quality import require_unique
from tenderscreen.schemas import EXPORT_KEYS

NUMBERED_ENTITIES = ("procurements", "contracts")


def union_searches(staged_df: DataFrame) -> DataFrame:
    """Label procurements and contracts from independent searches with a deduplication ``outcome``.

    The first row per registry number is ``kept``. Later rows are duplicates, labeled
    ``same_search`` or ``other_search``. Rows without a registry number are labeled ``no_number``.
    Names are never used for matching. All staged columns are preserved.
    """
    keys = ["entity", "registry_number"]
    registry_number = map_lookup(
        "entity", {name: to_text(EXPORT_KEYS[name]) for name in NUMBERED_ENTITIES}
    )
    results_df = staged_df.filter(col("entity").isin(*NUMBERED_ENTITIES))
    results_df = results_df.withColumn("registry_number", registry_number)
    per_search_df = results_df.groupBy(*keys, "source_query").agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    per_number_df = per_search_df.groupBy(*keys).agg(
        F.min("row_id").alias("kept_row_id"),
        min_by("source_query", "row_id").alias("kept_query"),
        F.sum("copies").alias("copies"),
        count("source_query").alias("searches"),
    )
    outcome = (
        when(isnull("registry_number"), "no_number")
        .when(col("row_id") == col("kept_row_id"), "kept")
        .when(col("source_query").eqNullSafe(col("kept_query")), "same_search")
        .otherwise("other_search")
    )
    return (
        lookup_join(results_df, per_number_df, keys)
        .withColumn("outcome", outcome)
        .drop("kept_query")
    )


def enrich_participations(
    staged_df: DataFrame, procurements_df: DataFrame
) -> DataFrame:
    """Deduplicate exported participations and add procurement details and the price reduction.

    Rows that conflict on role or price are all kept and counted in ``versions``, so no conflict is
    resolved silently. Fails on duplicate procurement ids, which would cause join fan-out.
    """
    require_unique(procurements_df, ["procurement_id"])
    keys = ["procurement_id", "participant_inn"]
    fields = [*keys, "role", "final_price"]
    participations_df = clean_fields(
        staged_df.filter(col("entity") == "participants"), fields
    )
    deduped_df = dedup_exact(participations_df.dropna(subset=keys), fields)
    details_df = procurements_df.select(
        "procurement_id", "customer_inn", "published_at", "nmck"
    )
    enriched_df = lookup_join(
        with_totals(deduped_df, keys, versions=count("*")), details_df, "procurement_id"
    )
    return enriched_df.withColumn("reduction_pct", reduction_pct("nmck", "final_price"))
