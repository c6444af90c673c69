"""Process Arrow batches of texts with NumPy in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tenderscreen.llm.shipping import prepare_python_tasks

SLICE_BYTES = 2**19
SLICE_ROWS = 2**13


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``max_bytes`` each. Nulls become ``""``."""
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        offset = end_offsets[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(end_offsets, offset + max_bytes)) + 1,
            start + SLICE_ROWS,
        )
        yield texts[start:stop]
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column in an Arrow UDF, sliced by :func:`iter_text_slices`."""
    prepare_python_tasks()

    @arrow_udf(result_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, max_bytes)]
        )

    return map_slices("text")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_lists(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
