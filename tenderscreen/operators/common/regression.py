"""Least squares with any number of fixed effects, and standard errors clustered by any column.

By the Frisch-Waugh-Lovell theorem, the effects can be partialled out of the outcome and every term
instead of being included as regressors. The effect with the most levels is removed by demeaning.
The others form a sparse linear system with one row per level, which stays distributed as a
DataFrame. This leaves a regression on a few columns, whose Gram matrix is computed in Spark.
Low-cardinality effects are cheaper to keep as dummy variables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    struct,
    transform,
    zip_with,
)

from tenderscreen.operators.common.incidence import Incidence
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.operators.common.vectors import (
    compute_gram_matrix,
    multiply_by_matrix,
    vector_sum,
)
from tenderscreen.session import keeps_only_result, materialize, run_concurrently

FEW_LEVELS = 32
# Limits the size of the matrices collected to the driver and sent to tasks.
MAX_COLUMNS = 400
MAX_STEPS = 500
# The solver converges when the per-level mean residuals shrink by this factor in every column.
TOLERANCE = 1e-9
# A column is collinear if the others leave less than this share of its sum of squares unexplained.
RANK_TOLERANCE = 1e-11

_VALUES_COLUMN = "_values"
_TERMS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "absorbed": pa.bool_(),
        "coefficient": pa.float64(),
        "std_error": pa.float64(),
        "observations": pa.int64(),
    }
)


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not reach its tolerance."""


@dataclass(frozen=True)
class FitResult:
    """Per-term estimates, and the observations used with their ``fitted`` and ``residual``."""

    terms: DataFrame
    observations: DataFrame


@dataclass(frozen=True)
class _Design:
    """Effects to partial out (``swept``, largest first), ``controls`` for the rest, and terms."""

    rows: int
    swept: list[str]
    controls: list[Column]
    terms: dict[str, Column]


def fit_fixed_effects(
    df: DataFrame,
    outcome: str,
    effects: Sequence[str],
    covariates: Sequence[str],
    cluster_col: str,
) -> FitResult:
    """Regress ``outcome`` on an intercept, a dummy per level of each effect, and the covariates.

    A numeric covariate is one term. A string covariate yields a ``name=value`` term per distinct
    value, in code point order. A term that is collinear with the effects and earlier terms is
    ``absorbed`` and has no ``coefficient``. ``std_error`` is the sandwich estimate clustered by
    ``cluster_col``, without a small-sample correction. Rows with a missing value in any of the
    named columns are dropped; singleton levels are kept.
    """
    rows = materialize(df.dropna(subset=[outcome, *effects, *covariates, cluster_col]))
    design = _build_design(rows, effects, covariates)
    columns = [*design.controls, *design.terms.values(), col(outcome)]
    columns = [column.cast("double") for column in columns]
    raw_gram = compute_gram_matrix(rows, array(*columns), len(columns))
    # Columns collinear with earlier ones are absorbed anyway, so drop them before partialling out.
    selected = [
        *_find_independent_columns(raw_gram[:-1, :-1], raw_gram.diagonal()),
        len(columns) - 1,
    ]
    width = len(selected)
    assembled = rows.withColumn(
        _VALUES_COLUMN, array(*[columns[index] for index in selected])
    )
    demeaned = _sweep(assembled, design, width) if design.swept else assembled

    gram = compute_gram_matrix(demeaned, _VALUES_COLUMN, width)
    independent = _find_independent_columns(
        gram[:-1, :-1], raw_gram.diagonal()[selected]
    )
    bread = np.zeros_like(gram)
    bread[np.ix_(independent, independent)] = np.linalg.inv(
        gram[np.ix_(independent, independent)]
    )
    coefficients = bread @ gram[:, -1]

    residual_weights = np.append(-coefficients[:-1], 1)[:, None]
    fitted = demeaned.withColumn(
        "residual", multiply_by_matrix(_VALUES_COLUMN, residual_weights)[0]
    )
    score = vector_sum(_VALUES_COLUMN, width, col("residual")).alias("_score")
    meat = compute_gram_matrix(fitted.groupBy(cluster_col).agg(score), "_score", width)
    std_errors = np.sqrt((bread @ meat @ bread).diagonal().clip(0))

    estimates_by_index = {
        selected[n]: {"coefficient": coefficients[n], "std_error": std_errors[n]}
        for n in independent
    }
    estimates = []
    for index, term in enumerate(design.terms, start=len(design.controls)):
        term_info = {
            "term": term,
            "absorbed": index not in estimates_by_index,
            "observations": design.rows,
        }
        estimates.append(term_info | estimates_by_index.get(index, {}))
    prediction = (col(outcome) - col("residual")).alias("fitted")
    return FitResult(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(estimates, _TERMS_SCHEMA)),
        fitted.select(*rows.columns, prediction, "residual"),
    )


def _build_design(
    rows: DataFrame, effects: Sequence[str], covariates: Sequence[str]
) -> _Design:
    numeric_cols = [name for name in covariates if dict(rows.dtypes)[name] != "string"]
    num_rows, cardinalities, min_values = rows.agg(
        count("*"),
        struct(*[approx_count_distinct(name).alias(name) for name in effects]),
        struct(*[F.min(name).alias(name) for name in numeric_cols]),
    ).first()
    dummy_effects = [name for name in effects if cardinalities[name] <= FEW_LEVELS]
    dummies = _build_dummy_columns(
        rows,
        [*dummy_effects, *(name for name in covariates if name not in numeric_cols)],
    )
    terms = {}
    for name in covariates if num_rows else ():
        # Subtract the minimum so that values such as years keep their precision when squared.
        terms |= (
            {name: col(name) - min_values[name]}
            if name in numeric_cols
            else dummies[name]
        )
    controls = [
        lit(1),
        *(dummy for name in dummy_effects for dummy in dummies[name].values()),
    ]
    swept_effects = sorted(
        (name for name in effects if name not in dummy_effects),
        key=lambda name: -cardinalities[name],
    )
    return _Design(num_rows, swept_effects, controls, terms)


def _level_labels(names: Sequence[str]) -> Column:
    """Return an array of ``name=value`` labels, one for each of the given columns."""
    labels = [concat(lit(f"{name}="), col(name).cast("string")) for name in names]
    return array(*labels).cast("array<string>")


def _build_dummy_columns(
    rows: DataFrame, names: Sequence[str]
) -> dict[str, dict[str, Column]]:
    """One-hot encode each of the given columns, with one dummy per level."""
    distinct_levels = (
        rows.select(posexplode(_level_labels(names)))
        .distinct()
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(distinct_levels) > MAX_COLUMNS:
        raise ValueError(
            f"Over {MAX_COLUMNS} terms; make a covariate of many values an effect"
        )
    dummies = {name: {} for name in names}
    for index, level in sorted(distinct_levels):
        name = names[index]
        dummies[name][level] = col(name).cast("string") == level.removeprefix(
            f"{name}="
        )
    return dummies


def _find_independent_columns(gram: np.ndarray, scales: np.ndarray) -> list[int]:
    """Return the indices of columns not collinear with earlier ones, by Gaussian elimination."""
    reduced, independent = gram.copy(), []
    for index in range(len(reduced)):
        if reduced[index, index] > RANK_TOLERANCE * scales[index]:
            independent.append(index)
            reduced -= np.outer(reduced[index], reduced[index] / reduced[index, index])
    return independent


@keeps_only_result
def _sweep(rows: DataFrame, design: _Design, width: int) -> DataFrame:
    """Partial out the fixed effects from each row's values."""
    inner, *outer = design.swept
    if outer:
        means, incidence = run_concurrently(
            rows.sparkSession,
            lambda: materialize(_compute_level_means(rows, design.swept, width)),
            lambda: Incidence.of(
                rows, _level_labels([inner])[0], _level_labels(outer), design.rows
            ),
        )
        thresholds = (
            TOLERANCE**2
            * compute_gram_matrix(means, "_effect", width, col("rows")).diagonal()
        )
        residual_means = _compute_level_means(
            _subtract_effect(rows, inner, means), outer, width
        )
        solution = _solve_effects(
            materialize(residual_means.join(incidence.places(), "_level")),
            incidence,
            thresholds,
        )
        for effect in outer:
            rows = _subtract_effect(rows, effect, solution)
    return _subtract_effect(rows, inner, _compute_level_means(rows, [inner], width))


def _mean_vector() -> Column:
    return transform("sums", lambda total: total / col("rows"))


def _compute_level_means(
    rows: DataFrame, effects: Sequence[str], width: int
) -> DataFrame:
    """Compute the row count (``rows``) and mean vector (``_effect``) of each effect ``_level``."""
    exploded = rows.select(
        explode(_level_labels(effects)).alias("_level"), _VALUES_COLUMN
    )
    totals = exploded.groupBy("_level").agg(
        count("*").alias("rows"), vector_sum(_VALUES_COLUMN, width).alias("sums")
    )
    return totals.select("_level", "rows", _mean_vector().alias("_effect"))


def _subtract_effect(rows: DataFrame, effect: str, levels: DataFrame) -> DataFrame:
    labelled = rows.withColumn("_level", _level_labels([effect])[0])
    labelled = lookup_join(labelled, levels.select("_level", "_effect"), "_level")
    residuals = zip_with(_VALUES_COLUMN, "_effect", lambda a, b: a - b)
    return labelled.withColumn(_VALUES_COLUMN, residuals).drop("_level", "_effect")


def _solve_effects(
    levels: DataFrame, incidence: Incidence, thresholds: np.ndarray
) -> DataFrame:
    """Solve for each level's ``_effect`` per column by block conjugate gradients (O'Leary, 1980).

    ``levels`` must include the output of :func:`_compute_level_means`. A level's ``state``
    concatenates its current effect estimates, its mean residuals, the search directions and their
    mean responses. All columns share their search directions, which takes far fewer iterations than
    solving one column at a time.
    """
    width = len(thresholds)
    is_unconverged = (
        compute_gram_matrix(levels, "_effect", width, col("rows")).diagonal()
        > thresholds
    )
    init_matrix = np.hstack(
        [np.zeros((width, width)), np.eye(width), np.diag(is_unconverged)]
    )
    levels = levels.select(
        "_level",
        "rows",
        "blocks",
        multiply_by_matrix("_effect", init_matrix).alias("state"),
    )
    for _ in range(MAX_STEPS):
        responses = incidence.responses(
            levels, F.slice("state", 2 * width + 1, width), width
        )
        # Use a sort-merge join: a broadcast would collect all vectors to the driver each iteration.
        joined = responses.join(levels.hint("merge"), "_level")
        levels = materialize(
            joined.withColumn("state", concat("state", _mean_vector())).drop("sums")
        )
        gram = compute_gram_matrix(
            levels, F.slice("state", width + 1, 3 * width), 3 * width, col("rows")
        )
        if (gram.diagonal()[:width] <= thresholds).all():
            return levels.select("_level", F.slice("state", 1, width).alias("_effect"))
        levels = levels.withColumn(
            "state", multiply_by_matrix("state", _compute_step_matrix(gram, thresholds))
        )
    raise ConvergenceError(
        f"The fixed effects have not settled after {MAX_STEPS} steps"
    )


def _compute_step_matrix(gram: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Compute the matrix that maps a state to its next effects, residuals and search directions.

    A column that converges in this step gets no new direction, as it would only be rounding noise.
    """
    effects, residuals, directions, responses = np.hsplit(
        np.eye(4 * len(thresholds)), 4
    )
    noise_floor = RANK_TOLERANCE * gram.diagonal()[: len(thresholds)]
    gram = np.pad(gram, (len(thresholds), 0))
    scaled_directions = directions @ _pseudo_inverse(directions.T @ gram @ responses)
    step_sizes = scaled_directions.T @ gram @ residuals
    next_residuals = residuals - responses @ step_sizes
    is_unconverged = (next_residuals.T @ gram @ next_residuals).diagonal() > np.maximum(
        thresholds, noise_floor
    )
    next_directions = next_residuals - scaled_directions @ (
        responses.T @ gram @ next_residuals
    )
    return np.hstack(
        [
            effects + directions @ step_sizes,
            next_residuals,
            next_directions * is_unconverged,
        ]
    )


def _pseudo_inverse(curvature: np.ndarray) -> np.ndarray:
    """Compute a diagonally scaled pseudoinverse, dropping dependent directions of any magnitude."""
    norms = np.sqrt(curvature.diagonal().clip(0))
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    scaling = np.outer(scales, scales)
    return np.linalg.pinv(curvature * scaling, RANK_TOLERANCE, hermitian=True) * scaling
