"""Base views of the participations table used by the competition screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from tenderscreen.functions.columns import is_true
from tenderscreen.operators.common.skew import lookup_join

# Default grouping keys for comparable procurements.
MARKET_KEY = ("region", "okpd2")
SERIES_KEY = ("customer_inn", "okpd2")

PROCUREMENT_KEY = ["procurement_id"]


def entries(participations: DataFrame, *columns: str) -> DataFrame:
    """Return each procurement's participants (``inn``) with a ``won`` flag for rank 1."""
    won = is_true(col("rank") == 1).alias("won")
    return participations.select(
        *PROCUREMENT_KEY, col("participant_inn").alias("inn"), won, *columns
    )


def get_eligible_entries(participations: DataFrame) -> DataFrame:
    """Return the :func:`entries` that were not explicitly refused admission."""
    return entries(participations.filter(~col("admitted").eqNullSafe(False)))


def bidder_set_fingerprint() -> Column:
    """Return an aggregate expression that fingerprints a procurement's set of bidders.

    The fingerprint combines the bidder count with an order-independent 128-bit hash, so identical
    sets can be matched without collecting a procurement's bidders in one place.
    """
    hash_parts = [
        bit_xor(xxhash64(lit(part), "inn")).alias(part) for part in ("high", "low")
    ]
    return struct(count("*").alias("size"), *hash_parts).alias("line_up")


def get_decided_procurements(participations: DataFrame) -> DataFrame:
    """Return procurements with multiple eligible ``entrants`` and exactly one ``winner``."""
    outcomes = get_eligible_entries(participations).groupBy(*PROCUREMENT_KEY)
    outcomes = outcomes.agg(
        count("*").alias("entrants"),
        count_if("won").alias("winners"),
        F.max(when(col("won"), col("inn"))).alias("winner"),
        bidder_set_fingerprint(),
    )
    return outcomes.filter((col("entrants") > 1) & (col("winners") == 1)).drop(
        "winners"
    )


def get_procurement_entrants(
    participations: DataFrame, procurements: DataFrame
) -> DataFrame:
    """Inner-join the result of :func:`get_eligible_entries` to the given procurements."""
    return lookup_join(
        get_eligible_entries(participations), procurements, PROCUREMENT_KEY, "inner"
    )


def win_aggregates() -> list[Column]:
    """Return aggregates for a firm's entries, wins and expected wins assuming equal chances."""
    return [
        count("*").alias("entries"),
        count_if("won").alias("wins"),
        F.sum(1 / col("entrants")).alias("expected_wins"),
    ]
