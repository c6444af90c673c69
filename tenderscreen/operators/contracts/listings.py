"""List contracts by party and find procurements by address."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    every,
    get,
    inline,
    isnotnull,
    lit,
    some,
    struct,
    when,
)

from tenderscreen.functions.columns import is_true
from tenderscreen.functions.evidence import is_official, latest_first_key
from tenderscreen.functions.text import contains_any, normalize_for_search
from tenderscreen.functions.times import floor_div, utc_date
from tenderscreen.operators.common.ordering import (
    group_size,
    running_row_number,
    with_window_measures,
)
from tenderscreen.operators.common.skew import HotGroups, union_all

PARTY_ROLES = ("supplier", "customer")

# Address match sources, from highest to lowest priority: title, place of execution,
# specification, attachment, customer name.
TITLE, EXECUTION_PLACE, SPECIFICATION, ATTACHMENT, CUSTOMER = MATCH_PLACES = (
    "название",
    "место исполнения",
    "техническое задание",
    "приложение",
    "заказчик",
)
UNCONFIRMED = "не подтверждено"


def select_contracts(
    contracts: DataFrame,
    procurements: DataFrame,
    law: str,
    party_inn: str | None = None,
    party_role: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Return contracts under the given law for one or all parties, paginated newest first.

    A firm's contracts as a supplier and as a customer are paginated separately.
    """
    if party_role not in (None, *PARTY_ROLES):
        raise ValueError(f"Unknown role {party_role!r}; expected one of {PARTY_ROLES}")
    party_keys = ["party_role", "party_inn"]
    role_structs = [
        struct(lit(role).alias("party_role"), col(f"{role}_inn").alias("party_inn"))
        for role in ([party_role] if party_role else PARTY_ROLES)
    ]
    party_filter = (
        isnotnull("party_inn") if party_inn is None else col("party_inn") == party_inn
    )
    party_contracts_df = contracts.select("*", inline(array(*role_structs))).filter(
        party_filter
    )
    filtered_df = party_contracts_df.join(
        procurements.filter(col("law") == law), "procurement_id", "left_semi"
    )
    detail_cols = ["contract_date", "contract_price"]
    numbered_df = with_window_measures(
        filtered_df.select(
            *party_keys,
            "contract_id",
            *detail_cols,
            latest_first_key("contract_date").alias("age"),
        ),
        party_keys,
        ["age", "contract_id"],
        HotGroups.find(party_contracts_df, party_keys),
        row_no=running_row_number(),
        total_rows=group_size(),
    )
    page_no = (floor_div(col("row_no") - 1, page_size) + 1).alias("page_no")
    return numbered_df.select(
        "party_role",
        "contract_id",
        "party_inn",
        "row_no",
        page_no,
        "total_rows",
        *detail_cols,
    )


def classify_address_relevance(
    procurements: DataFrame,
    contracts: DataFrame,
    documents: DataFrame,
    town: str,
    street_variants: Sequence[str],
    since: date,
) -> DataFrame:
    """Classify procurements that mention the town and report where a street variant matched.

    The ``core`` layer requires both town and street in the same reliable text. Matches found only
    in attachments are marked ``review``. Everything else, including anything published before
    ``since``, is ``context``.
    """

    def find_mentions(
        df: DataFrame, id_col: Column | str, text_col: str, source: str
    ) -> DataFrame:
        is_reliable = is_official() if "evidence_level" in df.columns else lit(True)
        matches_street = contains_any(text_col, street_variants)
        town_matches_df = df.withColumn(
            text_col, normalize_for_search(text_col)
        ).filter(contains_any(text_col, [town]))
        return town_matches_df.select(
            id_col,
            when(matches_street, MATCH_PLACES.index(source)).alias("place"),
            (matches_street & is_reliable).alias("reliable"),
        )

    def find_document_mentions(
        document_type: str, id_col: str, source: str
    ) -> DataFrame:
        filtered_df = documents.filter(col("document_type") == document_type)
        return find_mentions(
            filtered_df, col("entity_id").alias(id_col), "body", source
        )

    attachment_mentions_df = find_document_mentions(
        "attachment", "contract_id", ATTACHMENT
    )
    mentions_df = union_all(
        [
            find_mentions(procurements, "procurement_id", "subject", TITLE),
            find_mentions(
                contracts, "procurement_id", "execution_address", EXECUTION_PLACE
            ),
            find_document_mentions("specification", "procurement_id", SPECIFICATION),
            attachment_mentions_df.join(
                contracts.select("contract_id", "procurement_id"), "contract_id"
            ),
            find_mentions(procurements, "procurement_id", "customer_name", CUSTOMER),
        ]
    )
    matched_df = mentions_df.groupBy("procurement_id").agg(
        F.min("place").alias("best_place"),
        every(col("place") == MATCH_PLACES.index(ATTACHMENT)).alias("only_attached"),
        some("reliable").alias("reliable"),
    )
    match_type = coalesce(get(lit(list(MATCH_PLACES)), "best_place"), lit(UNCONFIRMED))
    layer = (
        when(~col("reliable") | is_true(utc_date("published_at") < since), "context")
        .when(col("only_attached"), "review")
        .otherwise("core")
    )
    return matched_df.join(procurements, "procurement_id").select(
        "procurement_id", match_type.alias("address_match_type"), layer.alias("layer")
    )
