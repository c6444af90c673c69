"""Exact tail probabilities of the sum of squared counts in a uniform multinomial distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tenderscreen.functions.statistics import binomial_chance
from tenderscreen.operators.common.skew import union_all
from tenderscreen.session import keeps_only_result, materialize, get_task_count

DISTRIBUTION_KEY = ["cells", "draws", "squares"]

# Probabilities below this, even summed, are within rounding error of any tail worth reporting.
_NEGLIGIBLE_PROBABILITY = 1e-32


@keeps_only_result
def squared_count_tails(cases: DataFrame) -> DataFrame:
    """For each distinct case, compute the probabilities that the sum of squared cell counts is
    ``at_least`` and ``at_most`` ``squares``, given ``draws`` uniform draws over ``cells`` cells.

    The distribution is convolved one cell at a time, using a state table of the remaining draws
    (``left``) and the partial sum (``so_far``). The next cell is always that of the first remaining
    draw, so there are at most ``min(cells, draws)`` iterations. A state is resolved and removed as
    soon as its final sum is known to be below, equal to or above ``squares``.
    """
    draws_left, cells_left, partial_sum, squares = map(
        col, ("left", "free", "so_far", "squares")
    )
    per_cell = call_function("div", draws_left, cells_left)
    min_sum = (
        partial_sum
        + per_cell * per_cell * cells_left
        + draws_left % cells_left * (2 * per_cell + 1)
    )
    max_sum = partial_sum + draws_left * draws_left
    tail_side = (
        when(min_sum > squares, 1)
        .when(max_sum < squares, -1)
        .when(min_sum == max_sum, 0)
    )

    distinct_cases = cases.select(
        *[col(name).cast("long") for name in DISTRIBUTION_KEY]
    ).distinct()
    states = distinct_cases.withColumns(
        {
            "free": col("cells"),
            "left": col("draws"),
            "so_far": lit(0),
            "chance": lit(1.0),
        }
    )
    resolved_states = []
    while True:
        states = materialize(states.withColumn("side", tail_side))
        resolved_states.append(states.filter(isnotnull("side")))
        if states.filter(isnull("side")).isEmpty():
            break
        states = _fill_next_cell(states.filter(isnull("side")))

    p_below, p_equal, p_above = (
        F.sum(when(col("side") == sign, col("chance")).otherwise(0))
        for sign in (-1, 0, 1)
    )
    return (
        union_all(resolved_states)
        .groupBy(*DISTRIBUTION_KEY)
        .agg(
            ((p_equal + p_above) / (p_equal + p_above + p_below)).alias("at_least"),
            ((p_equal + p_below) / (p_equal + p_below + p_above)).alias("at_most"),
        )
    )


def _fill_next_cell(states: DataFrame) -> DataFrame:
    """Expand each state by the binomial count of other draws in the first remaining draw's cell.

    By Bernstein's inequality, counts more than ``max_deviation`` from the mean have a total
    probability below 1e-25, so they are skipped.
    """
    other_draws = col("left") - 1
    probability = 1 / col("free")
    mean = other_draws * probability
    max_deviation = 11 * sqrt(mean) + 40
    likely_counts = sequence(
        greatest(floor(mean - max_deviation), lit(0)),
        least(ceil(mean + max_deviation), other_draws),
    )
    cell_count = col("more") + 1
    return (
        states.repartition(
            get_task_count(states.sparkSession), *DISTRIBUTION_KEY, "left"
        )
        .withColumn("more", explode(likely_counts))
        .withColumn(
            "chance",
            col("chance") * binomial_chance(col("more"), other_draws, probability),
        )
        .groupBy(
            *DISTRIBUTION_KEY,
            (col("free") - 1).alias("free"),
            (col("left") - cell_count).alias("left"),
            (col("so_far") + cell_count * cell_count).alias("so_far"),
        )
        .agg(F.sum("chance").alias("chance"))
        .filter(col("chance") > _NEGLIGIBLE_PROBABILITY)
    )
