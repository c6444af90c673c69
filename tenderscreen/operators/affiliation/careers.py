"""Track the tenures of directors and founders across firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    posexplode,
    struct,
    when,
)

from tenderscreen.functions.columns import coalesce_zero, sorted_set
from tenderscreen.operators.affiliation.firms import firm_details
from tenderscreen.operators.common.pairing import (
    PAIR_KEY,
    find_cooccurring_member_pairs,
    suffix_non_key_columns,
)
from tenderscreen.operators.common.periods import as_date, day_numbers, lasting
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.competition.entries import PROCUREMENT_KEY, entries
from tenderscreen.session import materialize

OFFICER_ROLES = ("director", "founder")
PERSON_KEYS = ["person"]


def officer_careers(firm_records: DataFrame, participations: DataFrame) -> DataFrame:
    """Return one row per person and firm (a *tenure*), compared with the person's other tenures.

    Each row counts the other tenures, those that overlap it and those whose firm ever bid against
    this firm, and identifies the most recently ended tenure as of its start. People are matched by
    name only, so different people with the same name are treated as one.
    """
    start, end = day_numbers()
    tenures = materialize(
        lasting(firm_details(firm_records, OFFICER_ROLES))
        .groupBy(col("value").alias("person"), "inn")
        .agg(
            sorted_set("attribute_type").alias("roles"),
            F.min(start).alias("day_joined"),
            F.max(end).alias("day_left"),
        )
    )
    rivals = find_cooccurring_member_pairs(
        tenures, PERSON_KEYS, entries(participations), PROCUREMENT_KEY
    )
    rivals = rivals.select(*PERSON_KEYS, explode(array(*PAIR_KEY)).alias("inn"))
    enriched = tenures.join(
        rivals.groupBy(*PERSON_KEYS, "inn").count(), [*PERSON_KEYS, "inn"], "left"
    )
    timeline = _build_tenure_timeline(tenures)
    for event in ("joined", "left"):
        enriched = lookup_join(
            enriched,
            suffix_non_key_columns(timeline, PERSON_KEYS, event),
            [*PERSON_KEYS, f"day_{event}"],
        )
    return enriched.select(
        *PERSON_KEYS,
        "inn",
        "roles",
        as_date(col("day_joined")).alias("joined_on"),
        as_date(col("day_left")).alias("left_on"),
        (col("tenures_joined") - 1).alias("other_firms"),
        (col("begun_before_left") - col("ended_by_joined") - 1).alias(
            "concurrent_firms"
        ),
        coalesce_zero("count").alias("rival_firms"),
        col("last_end_joined.inn").alias("previous_inn"),
        (col("day_joined") - col("last_end_joined.day")).alias("gap_days"),
    )


def _build_tenure_timeline(tenures: DataFrame) -> DataFrame:
    """Compute cumulative tenure counts for each day on which a person joined or left a firm.

    This avoids pairwise tenure comparisons. Each window partition has at most one row per day, so
    its size stays bounded even for a nominee director.
    """
    event_days = posexplode(array("day_joined", "day_left")).alias("is_end", "day")
    is_end = col("is_end") == 1
    person_window = Window.partitionBy(*PERSON_KEYS)
    cumulative_window = person_window.orderBy("day")
    return (
        tenures.select(*PERSON_KEYS, "inn", event_days)
        .groupBy(*PERSON_KEYS, "day")
        .agg(
            count_if(~is_end).alias("begun"),
            count_if(is_end).alias("ended"),
            F.min(when(is_end, struct("day", "inn"))).alias("end"),
        )
        .select(
            *PERSON_KEYS,
            "day",
            F.sum("begun").over(person_window).alias("tenures"),
            (F.sum("begun").over(cumulative_window) - col("begun")).alias(
                "begun_before"
            ),
            F.sum("ended").over(cumulative_window).alias("ended_by"),
            F.max("end").over(cumulative_window).alias("last_end"),
        )
    )
