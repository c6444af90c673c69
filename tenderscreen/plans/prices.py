"""Price analysis jobs: reductions and their distribution, price ladders, outliers and clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit

from tenderscreen.functions.cleaning import to_amount
from tenderscreen.functions.times import utc_year
from tenderscreen.operators.common.skew import union_all
from tenderscreen.operators.competition.entries import MARKET_KEY
from tenderscreen.operators.prices import lots, markets, reductions
from tenderscreen.schemas import MONEY_TYPE
from tenderscreen.session import new_checkpoint_path, materialize, run_concurrently
from tenderscreen.sources.flat_files import read_csv
from tenderscreen.sources.reports import write_csv, write_json
from tenderscreen.sources.warehouse import read_tables

ENTRY_KEY = ("procurement_id", "participant_inn")


def _entries_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    participations, procurements = read_tables(
        spark, data_dir, "participations", "procurements"
    )
    year = utc_year("published_at").alias("year")
    rows = participations.join(procurements, "procurement_id", "left").select(
        *ENTRY_KEY, year, "customer_name", "region", "nmck", "final_price", "role"
    )
    return reductions.flag_winner(reductions.price_metrics(rows)).drop("role")


def _report_prices(
    rows: DataFrame, ids: Sequence[str], source: str, out: str | None
) -> DataFrame:
    """Write priced rows by descending reduction, plus a summary grouped by ``ids[-1]``."""
    spark = rows.sparkSession
    out = out or new_checkpoint_path(spark, "report")
    rows = materialize(rows)
    run_concurrently(
        spark,
        lambda: write_csv(
            reductions.rank_by_reduction(rows, *ids), f"{out}/reductions.csv"
        ),
        lambda: write_json(
            reductions.reduction_summary(rows, ids[-1]),
            f"{out}/summary.json",
            source=source,
        ),
    )
    return rows.filter(isnotnull("reduction_rub"))


def price_analysis(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each firm's final price reduction and write the ranking and summary."""
    return _report_prices(
        _entries_with_metrics(spark, data_dir), ENTRY_KEY, data_dir, out
    )


def price_analysis_of_csv(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    initial: str = "nmck",
    final: str = "final_price",
    role: str = "role",
    by: str = "participant_inn",
    loser_role: str = reductions.LOSER_ROLE,
    multi_line: bool = True,
) -> DataFrame:
    """Run the price analysis on a manually maintained CSV, treating unparseable prices as null.

    If the ``by`` column is missing, the summary contains only the overall row. If no field
    contains a newline, disable ``multi_line`` to split a large file across tasks.
    """
    rows = read_csv(
        spark, path, ["procurement_id", initial, final, role], multiLine=multi_line
    )
    if by not in rows.columns:
        rows = rows.withColumn(by, lit(None).cast("string"))
    for price in (initial, final):
        rows = rows.withColumn(
            price, coalesce(to_amount(price), rows[price].try_cast(MONEY_TYPE))
        )
    rows = reductions.price_metrics(rows, initial, final)
    rows = reductions.flag_winner(rows, role, exclude=loser_role)
    return _report_prices(rows, ["procurement_id", by], path, out)


def price_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Summarize the distribution of reductions and count wins, per firm and overall."""
    participations = _entries_with_metrics(spark, data_dir)
    rows = materialize(
        participations.select(*ENTRY_KEY, "reduction_rub", "reduction_pct", "won")
    )
    out = out or new_checkpoint_path(spark, "report")
    summary = reductions.reduction_summary(rows, "participant_inn")
    return write_json(summary, f"{out}/summary.json", source=data_dir)


def lot_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price reductions per lot."""
    return reductions.lot_reductions(
        *read_tables(spark, data_dir, "procurements", "contracts")
    )


def lot_screening(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Flag outlier reductions per lot and find suppliers that repeatedly split lots among them."""
    return lots.lot_screening(
        *read_tables(spark, data_dir, "procurements", "contracts"), market
    )


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bidder's price at every stage, from the start price to the executed amount."""
    table_names = (
        "participations",
        "procurements",
        "bids",
        "contracts",
        "execution_events",
    )
    return reductions.price_ladder(*read_tables(spark, data_dir, *table_names))


def price_outliers(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Flag winning reductions that are unusually high or low for their market."""
    tables = read_tables(spark, data_dir, "participations", "procurements")
    return markets.price_outliers(*tables, market)


def price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-equal start prices per customer and near-equal final prices per procurement."""
    procurements, participations = read_tables(
        spark, data_dir, "procurements", "participations"
    )
    prices = union_all(
        table.select(lit(kind), scope_col, price_col).toDF(
            "price_kind", "scope_id", "price"
        )
        for kind, table, scope_col, price_col in (
            ("start", procurements, "customer_inn", "nmck"),
            ("final", participations, "procurement_id", "final_price"),
        )
    )
    return markets.price_clusters(prices, ["price_kind", "scope_id"], "price")


def approx_market_profile(
    spark: SparkSession, data_dir: str, market: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Estimate bidder and procurement counts and bid reduction quartiles by market, with totals."""
    return markets.market_profile(
        *read_tables(spark, data_dir, "bids", "procurements"), market
    )
