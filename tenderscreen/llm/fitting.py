"""Shared classifier training utilities: bounded stratified sampling and an Rprop optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tenderscreen.operators.common.dedup import dedup_first

_SAMPLING_RANGE = 2**40


def training_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_classes: int = 512
) -> DataFrame:
    """Sample up to ``max_examples`` full texts and their ``label``, with an equal quota per class.

    ``labels`` has ``doc_id`` and ``label``. Rows are selected by ``draw``, a hash of the id, so the
    sample is deterministic. Rows with a null id, label or text are dropped, and ids are
    deduplicated. Raises ``ValueError`` if the number of classes exceeds ``max_classes`` or
    ``max_examples``.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(max_classes + 1).collect()
    if len(class_counts) > min(max_classes, max_examples):
        raise ValueError(
            f"Cannot learn more than {min(max_classes, max_examples)} classes"
        )
    quota = max_examples // max(len(class_counts), 1)

    # Downsample first to limit each collect_set to about twice the quota, regardless of class size.
    scaled_target = _SAMPLING_RANGE * (2 * quota + 20)
    thresholds = [
        when(col("label") == label, scaled_target // size)
        for label, size in class_counts
    ]
    sorted_candidates = sort_array(collect_set(struct("draw", "doc_id")))
    sampled_labels = (
        labels.withColumn("draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)))
        .filter(col("draw") < coalesce(*thresholds, lit(0)))
        .groupBy("label")
        .agg(F.slice(sorted_candidates, 1, quota).alias("drawn"))
        .select("label", inline("drawn"))
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    return dedup_first(texts, ["doc_id"], ["label", "text"])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    lowest: float = -np.inf,
) -> np.ndarray:
    """Minimise a convex function by resilient propagation (Rprop), which needs no learning rate.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and
    halves when the sign flips. Parameters are clipped to the lower bound ``lowest``.
    """
    params = initial_params.astype(np.float64)
    step_sizes = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))
    for _ in range(steps):
        signs = np.sign(gradient_fn(params))
        signs[(params <= lowest) & (signs > 0)] = 0
        sign_product = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_signs = np.where(sign_product < 0, 0, signs)
        params = np.maximum(params - prev_signs * step_sizes, lowest)
    return params
