"""Build a summary report with one row per supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tenderscreen.functions.columns import coalesce_zero
from tenderscreen.functions.evidence import NEEDS_REVIEW, is_official
from tenderscreen.functions.prices import ratio, reduction_pct
from tenderscreen.operators.bidding.activity import get_start_prices
from tenderscreen.operators.common.ordering import exact_quantiles
from tenderscreen.operators.common.pairing import find_top_partners
from tenderscreen.operators.common.skew import HotGroups
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, entries
from tenderscreen.operators.contracts.execution import with_breach
from tenderscreen.operators.review.views import Tables, named_firms
from tenderscreen.schemas import MONEY_TOTAL_TYPE

FIRM_COLUMN = "participant_inn"


def _aggregate_bidding_stats(participations: DataFrame) -> DataFrame:
    wins = count_if(col("rank") == 1)
    return participations.groupBy(FIRM_COLUMN).agg(
        count("*").alias("entries"), wins.alias("wins")
    )


def _compute_median_reduction(
    participations: DataFrame, procurements: DataFrame
) -> DataFrame:
    with_start_prices = participations.join(
        get_start_prices(procurements), PROCUREMENT_KEY
    )
    return exact_quantiles(
        with_start_prices.withColumn("reduction", reduction_pct("nmck", "final_price")),
        [FIRM_COLUMN],
        "reduction",
        {"median_reduction_pct": 0.5},
        HotGroups.find(participations, [FIRM_COLUMN]),
    )


def _find_top_rival(participations: DataFrame) -> DataFrame:
    top_rivals = find_top_partners(entries(participations), PROCUREMENT_KEY, 1).drop(
        "partner_rank"
    )
    return top_rivals.withColumnsRenamed(
        {
            "inn_a": FIRM_COLUMN,
            "inn_b": "top_rival_inn",
            "meetings": "top_rival_meetings",
        }
    )


def _aggregate_contract_stats(contracts: DataFrame, events: DataFrame) -> DataFrame:
    per_customer = (
        with_breach(contracts, events)
        .groupBy(col("supplier_inn").alias(FIRM_COLUMN), "customer_inn")
        .agg(
            count("*").alias("contracts"),
            count("customer_inn").alias("with_customer"),
            F.sum("contract_price").alias("total"),
            count_if("broken").alias("broken"),
        )
    )
    return per_customer.groupBy(FIRM_COLUMN).agg(
        F.sum("contracts").alias("contract_count"),
        F.sum("total").cast(MONEY_TOTAL_TYPE).alias("contract_total"),
        F.sum("broken").alias("broken_contracts"),
        ratio(F.max("with_customer"), F.sum("with_customer")).alias(
            "top_customer_share"
        ),
    )


def _count_open_indicators(indicators: DataFrame) -> DataFrame:
    open_indicators = named_firms(
        indicators.filter(col("status") == NEEDS_REVIEW), "indicator_id"
    )
    return open_indicators.groupBy(FIRM_COLUMN).agg(count("*").alias("open_indicators"))


def _count_links(links: DataFrame) -> DataFrame:
    links_by_firm = named_firms(links, "link_id", "evidence_level").groupBy(FIRM_COLUMN)
    return links_by_firm.agg(
        count_if(is_official()).alias("official_links"),
        count_if(~is_official()).alias("unverified_links"),
    )


def build_supplier_report(tables: Tables) -> DataFrame:
    """Return each supplier's facts, indicators and evidence, in that order, with no overall score."""
    participations = tables["participations"]
    report = tables["participants"].select(FIRM_COLUMN)
    for metrics_df in (
        _aggregate_bidding_stats(participations),
        _aggregate_contract_stats(tables["contracts"], tables["execution_events"]),
        _compute_median_reduction(participations, tables["procurements"]),
        _find_top_rival(participations),
        _count_open_indicators(tables["technical_indicators"]),
        _count_links(tables["corporate_links"]),
    ):
        report = report.join(metrics_df, FIRM_COLUMN, "left")

    def fill_null_counts(*names: str) -> list[Column]:
        return [coalesce_zero(name).alias(name) for name in names]

    return report.select(
        FIRM_COLUMN,
        *fill_null_counts("entries", "wins", "contract_count"),
        "contract_total",
        *fill_null_counts("broken_contracts"),
        "median_reduction_pct",
        "top_rival_inn",
        *fill_null_counts("top_rival_meetings"),
        "top_customer_share",
        *fill_null_counts("open_indicators", "official_links", "unverified_links"),
    )
