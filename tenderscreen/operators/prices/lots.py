"""Screen awards at lot level, since procurement-level prices can mask anomalies in single lots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct, when

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.functions.prices import ratio
from tenderscreen.operators.common.dedup import dedup_first
from tenderscreen.operators.common.pairing import (
    PAIR_KEY,
    symmetrize_pairs,
    generate_recurring_pairs,
    suffix_non_key_columns,
)
from tenderscreen.operators.common.skew import lookup_join, with_totals
from tenderscreen.operators.competition.controls import with_price_band
from tenderscreen.operators.competition.entries import MARKET_KEY, PROCUREMENT_KEY
from tenderscreen.operators.prices.markets import flag_outliers
from tenderscreen.operators.prices.reductions import lot_reductions
from tenderscreen.session import materialize

LOT_KEY = [*PROCUREMENT_KEY, "lot_index"]


def lot_screening(
    procurements_df: DataFrame,
    contracts_df: DataFrame,
    market_keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Compare each lot from :func:`lot_reductions` with its market and find its supplier's partner.

    ``flag`` comes from applying :func:`flag_outliers` to lots. ``controls`` counts lots of other
    procurements in the same market with half to twice the start price. ``supplier_inn`` is set when
    the lot's contracts have a single supplier. ``partner_inn`` is the other supplier in this
    procurement that shares the most procurements with it, a possible sign of lot allocation.
    """
    min_inn = F.min("supplier_inn")
    max_inn = F.max("supplier_inn")
    lots_df = lot_reductions(
        procurements_df, contracts_df, supplier_inn=when(min_inn == max_inn, min_inn)
    )
    lots_df = materialize(
        lookup_join(
            lots_df,
            procurements_df.select(*PROCUREMENT_KEY, *market_keys),
            PROCUREMENT_KEY,
        )
    )
    priced_df = (
        lots_df.filter(col("nmck") > 0)
        .select(*LOT_KEY, *market_keys, "nmck", "reduction_pct")
        .dropna()
    )
    flags_df = flag_outliers(priced_df, market_keys).select(*LOT_KEY, "flag")

    def compute_band_totals(keys: Sequence[str], *aliases: str) -> DataFrame:
        banded_df = with_price_band(
            priced_df.withColumn("lot", struct(*LOT_KEY)), keys, "lot"
        )
        return banded_df.select(*LOT_KEY, "controls", "control_sum").toDF(
            *LOT_KEY, *aliases
        )

    for metrics_df in (
        flags_df,
        compute_band_totals(market_keys, "all", "all_sum"),
        compute_band_totals(PROCUREMENT_KEY, "own", "own_sum"),
    ):
        priced_df = priced_df.join(metrics_df, LOT_KEY)
    control_count = col("all") - col("own")
    control_mean = ratio(col("all_sum") - col("own_sum"), control_count)
    comparison_df = priced_df.select(
        *LOT_KEY,
        "flag",
        control_count.alias("controls"),
        control_mean.alias("control_mean"),
    )
    screened_df = lots_df.join(comparison_df, LOT_KEY, "left")
    return lookup_join(
        screened_df, _find_holder_partners(lots_df), [*PROCUREMENT_KEY, "supplier_inn"]
    ).select(
        *LOT_KEY,
        "reduction_pct",
        coalesce("flag", lit("not_assessed")).alias("flag"),
        coalesce_zero("controls").alias("controls"),
        "control_mean",
        "supplier_inn",
        "partner_inn",
        coalesce_zero("shared").alias("shared_procurements"),
    )


def _find_holder_partners(lots_df: DataFrame) -> DataFrame:
    """Find each supplier's most frequent co-supplier among those in the same procurement.

    Ties go to the smallest id, so one-off pairs need only the two smallest ids per procurement.
    """
    suppliers_df = (
        lots_df.select(*PROCUREMENT_KEY, col("supplier_inn").alias("inn"))
        .dropna()
        .distinct()
    )
    recurring_pairs_df = symmetrize_pairs(
        with_totals(
            generate_recurring_pairs(suppliers_df, PROCUREMENT_KEY),
            PAIR_KEY,
            shared=count("*"),
        )
    )
    inn_rank = row_number().over(Window.partitionBy(*PROCUREMENT_KEY).orderBy("inn"))
    smallest_inns_df = (
        suppliers_df.withColumn("seat", inn_rank).filter(col("seat") <= 2).drop("seat")
    )
    fallback_pairs_df = lookup_join(
        suffix_non_key_columns(suppliers_df, PROCUREMENT_KEY, "a"),
        suffix_non_key_columns(smallest_inns_df, PROCUREMENT_KEY, "b"),
        PROCUREMENT_KEY,
    )
    fallback_pairs_df = fallback_pairs_df.filter(
        col("inn_a") != col("inn_b")
    ).withColumn("shared", lit(1))
    top_partners_df = dedup_first(
        recurring_pairs_df.unionByName(fallback_pairs_df),
        [*PROCUREMENT_KEY, "inn_a"],
        [-col("shared"), "inn_b"],
    )
    return top_partners_df.withColumnsRenamed(
        {"inn_a": "supplier_inn", "inn_b": "partner_inn"}
    )
