"""Detect the changes a load made to the affiliation view and attach related data quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tenderscreen.functions.columns import sorted_set
from tenderscreen.operators.common.skew import lookup_join, union_all
from tenderscreen.operators.loading.quality import incomplete_bids
from tenderscreen.operators.review.views import Tables, affiliation_view

VIEW_KEY = ["procurement_id", "contract_id", "participant_inn"]
# Inputs to the view. Loads modify the source tables but not the register tables.
SOURCE_TABLES = ("procurements", "participants", "participations", "contracts")
REGISTER_TABLES = ("corporate_links", "technical_indicators", "source_documents")
# Data quality checks, grouped by the join key of their findings.
CHECKS_BY_KEY = {
    "procurement_id": ("bad_start_price", "duplicate_procurement"),
    "contract_id": ("orphan_contract", "unlinked_contract"),
}


def find_affected_procurements(
    before: Tables, after: Tables, last_batch_id: int
) -> DataFrame:
    """Return the IDs of procurements whose view rows may have changed after ``last_batch_id``."""
    changed = {
        name: after[name].filter(col("source_batch_id") > last_batch_id)
        for name in SOURCE_TABLES
    }
    superseded_contracts = before["contracts"].join(
        changed["contracts"], "contract_id", "left_semi"
    )
    changed_firms = changed.pop("participants").select("participant_inn")
    affected_participations = lookup_join(
        after["participations"], changed_firms, "participant_inn", "left_semi"
    )
    tables = [*changed.values(), superseded_contracts, affected_participations]
    return union_all(table.select("procurement_id") for table in tables).distinct()


def diff_incremental_refresh(
    before: Tables, new_view: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Run :func:`diff_views` on the old and new views, limited to the affected procurements."""

    def filter_affected(table: DataFrame) -> DataFrame:
        return lookup_join(table, affected_ids, "procurement_id", "left_semi")

    tables = {name: before[name] for name in (*SOURCE_TABLES, *REGISTER_TABLES)}
    filtered_tables = {
        name: filter_affected(df)
        for name, df in tables.items()
        if "procurement_id" in df.columns
    }
    return diff_views(
        affiliation_view(tables | filtered_tables), filter_affected(new_view)
    )


def diff_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key, listing the changed columns.

    Keys and values use null-safe equality. ``reduction_pct`` is derived from the prices, so it is
    reported for both versions but excluded from the comparison.
    """
    value_cols = [name for name in after.columns if name not in VIEW_KEY]
    old, new = col("old"), col("new")

    def to_key_value(view: DataFrame, alias: str) -> DataFrame:
        return view.select(
            struct(*VIEW_KEY).alias("key"), struct(*value_cols).alias(alias)
        )

    compare_cols = sorted(set(value_cols) - {"reduction_pct"})
    diff_exprs = [when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols]
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = when(
        change_kind == "changed", array_compact(array(*diff_exprs))
    ).otherwise(array())
    return (
        to_key_value(before, "old")
        .join(to_key_value(after, "new"), "key", "full")
        .filter((change_kind != "changed") | (size(changed_cols) > 0))
        .select(
            "key.*",
            change_kind.alias("change_kind"),
            changed_cols.alias("changed_columns"),
            old["reduction_pct"].alias("old_reduction_pct"),
            new["reduction_pct"].alias("new_reduction_pct"),
        )
    )


def with_findings(df: DataFrame, findings: DataFrame, bids: DataFrame) -> DataFrame:
    """Add a ``findings`` array of failed checks for each row's procurement, contract or firm's bids."""
    failure_dfs = [
        findings.filter(col("check_name").isin(*checks)).select(
            col("row_key").alias(key), "check_name"
        )
        for key, checks in CHECKS_BY_KEY.items()
    ]
    incomplete_check = lit("incomplete_bid").alias("check_name")
    failure_dfs.append(
        incomplete_bids(bids).select(
            "procurement_id", "participant_inn", incomplete_check
        )
    )

    df = df.withColumn("findings", array().cast("array<string>"))
    for failure_df in failure_dfs:
        join_keys = failure_df.drop("check_name").columns
        failed_checks = failure_df.groupBy(*join_keys).agg(
            sorted_set("check_name").alias("names")
        )
        merged_findings = sort_array(concat("findings", coalesce("names", array())))
        df = (
            lookup_join(df, failed_checks, join_keys)
            .withColumn("findings", merged_findings)
            .drop("names")
        )
    return df
