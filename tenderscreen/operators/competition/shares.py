"""Win distribution across customers and regions, and the share of uncontested procurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.functions.prices import ratio
from tenderscreen.functions.times import utc_year
from tenderscreen.operators.common.skew import lookup_join, with_totals
from tenderscreen.operators.competition.entries import MARKET_KEY, PROCUREMENT_KEY
from tenderscreen.session import materialize


def customer_supplier_matrix(
    participations: DataFrame, procurements: DataFrame
) -> DataFrame:
    """Aggregate entries and wins by firm, customer, region and year to show favoured suppliers."""
    won = col("rank") == 1
    pair_keys = ["participant_inn", "customer_inn"]
    customer_year_keys = ["customer_inn", "region", "year"]
    matrix_df = materialize(
        participations.join(
            procurements.filter(isnotnull("customer_inn")), PROCUREMENT_KEY
        )
        .groupBy(*pair_keys, "region", utc_year("published_at").alias("year"))
        .agg(
            count("*").alias("entries"),
            count_if(won).alias("wins"),
            F.sum(when(won, col("final_price"))).alias("won_amount"),
        )
    )
    shares_df = with_totals(matrix_df, customer_year_keys, all_wins=F.sum("wins"))
    shares_df = shares_df.withColumn("win_share", ratio("wins", "all_wins")).drop(
        "all_wins"
    )
    pair_totals_df = matrix_df.groupBy(*pair_keys).agg(
        F.sum("entries").alias("pair_entries"), F.sum("wins").alias("pair_wins")
    )
    return lookup_join(shares_df, pair_totals_df, pair_keys)


def compute_uncontested_share(
    participations: DataFrame,
    procurements: DataFrame,
    market_keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Compute the share of uncontested procurements by market and year.

    A procurement is uncontested if it has fewer than two admitted bidders with a final price.
    """
    is_active = col("admitted") & isnotnull("final_price")
    bidder_counts_df = participations.groupBy(*PROCUREMENT_KEY).agg(
        count_if(is_active).alias("active")
    )
    return (
        procurements.join(bidder_counts_df, PROCUREMENT_KEY, "left")
        .groupBy(*market_keys, utc_year("published_at").alias("year"))
        .agg(
            count("*").alias("procurement_count"),
            count_if(coalesce_zero("active") < 2).alias("uncontested"),
            count_if(isnull("active")).alias("no_bidders"),
        )
        .withColumn("uncontested_share", ratio("uncontested", "procurement_count"))
    )


def compute_market_division(
    participations: DataFrame, procurements: DataFrame
) -> DataFrame:
    """Measure the regional and customer concentration of each firm's wins per product.

    Concentration is the Herfindahl-Hirschman index (HHI), the sum of the firm's squared win shares.
    High values combined with dominance of its top region are consistent with market allocation.
    """
    firm_keys = ["okpd2", "participant_inn"]
    wins_df = materialize(
        participations.filter(col("rank") == 1)
        .join(
            procurements.dropna(subset=["okpd2", "region", "customer_inn"]),
            PROCUREMENT_KEY,
        )
        .groupBy(*firm_keys, "region", "customer_inn")
        .agg(count("*").alias("wins"))
    )

    def sum_wins_by(column: str) -> DataFrame:
        return wins_df.groupBy(*firm_keys, column).agg(F.sum("wins").alias("wins"))

    def compute_hhi() -> Column:
        return F.sum(F.pow("wins", 2)) / F.pow(F.sum("wins"), 2)

    region_sort_key = struct(-col("wins"), "region")
    region_wins_df = with_totals(
        sum_wins_by("region"), ["okpd2", "region"], all_wins=F.sum("wins")
    )
    region_stats = region_wins_df.groupBy(*firm_keys).agg(
        F.sum("wins").alias("wins"),
        count("*").alias("regions"),
        compute_hhi().alias("region_concentration"),
        min_by("region", region_sort_key).alias("top_region"),
        min_by(ratio("wins", "all_wins"), region_sort_key).alias(
            "top_region_dominance"
        ),
    )
    customer_stats = sum_wins_by("customer_inn").groupBy(*firm_keys)
    customer_stats = customer_stats.agg(
        count("*").alias("customers"), compute_hhi().alias("customer_concentration")
    )
    return region_stats.join(customer_stats, firm_keys).select(
        *firm_keys,
        "wins",
        "regions",
        "customers",
        "region_concentration",
        "customer_concentration",
        "top_region",
        "top_region_dominance",
    )
