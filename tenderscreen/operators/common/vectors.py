"""Linear algebra on DataFrame columns containing fixed-length arrays of doubles."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from tenderscreen.functions.columns import ColumnOrName, as_column

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vector_sum(vector_col: str, dim: int, weight: Column | int = 1) -> Column:
    """Return the element-wise sum of vectors, each multiplied by its row's ``weight``."""
    return array(*[F.sum(col(vector_col)[index] * weight) for index in range(dim)])


def multiply_by_matrix(vector_col: ColumnOrName, matrix: np.ndarray) -> Column:
    """Right-multiply each row's vector by a small matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(
            offsets, (_to_numpy_matrix(vectors, len(matrix)) @ matrix).ravel()
        )

    return multiply(vector_col)


def compute_gram_matrix(
    df: DataFrame, vector_col: ColumnOrName, dim: int, weight: Column | int = 1
) -> np.ndarray:
    """Compute the weighted sum of the vectors' outer products, collecting only the result."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_numpy_matrix(batch["vector"], dim)
            gram += (vectors.T * batch["weight"].to_numpy()) @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    weighted_df = df.select(
        as_column(vector_col).alias("vector"), lit(weight).alias("weight")
    )
    partial_sums_df = weighted_df.mapInArrow(
        compute_partition_gram, "cell long, value double"
    )
    cells = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return gram.reshape(dim, dim)


def _to_numpy_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)
