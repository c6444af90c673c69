"""Verify the manually maintained register of corporate links against dated firm records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_extract,
    some,
    when,
)

from tenderscreen.functions.columns import is_true, map_lookup, coalesce_zero
from tenderscreen.functions.evidence import is_official, validate_level
from tenderscreen.operators.affiliation.firms import firm_details
from tenderscreen.operators.affiliation.links import normalize_firm_pairs
from tenderscreen.operators.affiliation.ties import DETAIL
from tenderscreen.operators.common.pairing import (
    PAIR_KEY,
    find_shared_groups,
    canonicalize_pairs,
)
from tenderscreen.operators.common.periods import lasting, may_overlap, merged_periods
from tenderscreen.operators.common.skew import lookup_join, with_totals
from tenderscreen.session import materialize

# Maps each attribute type to the link type implied when two firms share it.
LINK_TYPES = {
    "director": "director",
    "founder": "founder",
    "address": "address",
    "phone": "contact",
    "email": "contact",
}
LINK_KEYS = [*PAIR_KEY, "link_type"]
PERIOD_COLUMNS = ["valid_from", "valid_to"]


def get_recorded_links(links: DataFrame) -> DataFrame:
    """Return the distinct links that can be checked against firm records, regardless of status."""
    verifiable = normalize_firm_pairs(links).filter(
        col("link_type").isin(*LINK_TYPES.values())
    )
    detail_cols = "source_document_id", "evidence_level", "status"
    return verifiable.select(
        *LINK_KEYS, "link_id", *PERIOD_COLUMNS, *detail_cols
    ).distinct()


def match_firm_records(firm_records: DataFrame) -> DataFrame:
    """Pair records of different firms that share an attribute value in overlapping periods.

    Each match has the overlap period, both sources, and the weaker of the two evidence levels
    (null if either is unknown).
    """
    records = lasting(firm_details(firm_records, list(LINK_TYPES)))
    records = records.select(
        "inn", *DETAIL, *PERIOD_COLUMNS, "source", validate_level().alias("level")
    )
    attributes = records.groupBy(*DETAIL).agg(
        (F.min("inn") < F.max("inn")).alias("is_shared")
    )
    candidates = lookup_join(
        records, attributes.filter("is_shared"), DETAIL, "left_semi"
    ).distinct()
    start = greatest("valid_from_a", "valid_from_b")
    end = least("valid_to_a", "valid_to_b")
    weaker_level = when(
        isnotnull("level_a") & isnotnull("level_b"), greatest("level_a", "level_b")
    )
    pairs = canonicalize_pairs(
        may_overlap(candidates, DETAIL).filter(~is_true(start >= end)), "inn"
    )
    return pairs.select(
        *PAIR_KEY,
        map_lookup("attribute_type", LINK_TYPES).alias("link_type"),
        *DETAIL,
        start.alias("valid_from"),
        end.alias("valid_to"),
        "source_a",
        "source_b",
        weaker_level.alias("evidence_level"),
    ).distinct()


def link_verdicts(
    links: DataFrame, matches: DataFrame, firm_records: DataFrame
) -> DataFrame:
    """Reconcile :func:`get_recorded_links` with :func:`match_firm_records` per pair and link type.

    The ``verdict`` is ``unrecorded`` without a link and ``unsupported`` without a match. Otherwise
    it is ``confirmed`` if an official match overlaps a link by at least a day, ``unofficial`` if
    only unofficial matches do, and ``other_period`` if none does. A low ``domain_holders`` count
    means that both firms have used the same rare email domain.
    """
    link_counts = links.groupBy(*LINK_KEYS).agg(
        count_distinct("link_id").alias("link_count")
    )
    periods = merged_periods(links, LINK_KEYS).toDF(*LINK_KEYS, "link_from", "link_to")
    start = greatest("valid_from", "link_from")
    end = least("valid_to", "link_to")
    overlaps_link = is_true("is_claimed") & ~is_true(start >= end)
    match_flags = lookup_join(
        matches, periods.withColumn("is_claimed", lit(True)), LINK_KEYS
    ).groupBy(*LINK_KEYS)
    match_flags = match_flags.agg(
        some(is_official()).alias("official"),
        F.max(when(overlaps_link, is_official())).alias("officially_backed"),
    )
    verdict = (
        when(isnull("link_count"), "unrecorded")
        .when(isnull("official"), "unsupported")
        .when(col("officially_backed"), "confirmed")
        .when(~col("officially_backed"), "unofficial")
        .otherwise("other_period")
    )
    verdicts = materialize(
        link_counts.join(match_flags, LINK_KEYS, "full").select(
            *LINK_KEYS,
            coalesce_zero("link_count").alias("link_count"),
            is_true("official").alias("official"),
            verdict.alias("verdict"),
        )
    )
    firm_domains = (
        firm_details(firm_records, ["email"])
        .select("inn", _extract_email_domain())
        .dropna()
    )
    domains = materialize(
        with_totals(firm_domains.distinct(), ["domain"], holders=count("*"))
    )
    shared_domains = find_shared_groups(
        verdicts.select(*PAIR_KEY).distinct(), domains, ["domain"]
    ).groupBy(*PAIR_KEY)
    return lookup_join(
        verdicts,
        shared_domains.agg(F.min("holders_a").alias("domain_holders")),
        PAIR_KEY,
    )


def _extract_email_domain() -> Column:
    return nullif(regexp_extract("value", r"@([^@]*)\z", 1), lit("")).alias("domain")
