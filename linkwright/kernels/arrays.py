"""Conversions between Arrow lists and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterator[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split ``weights`` into contiguous slices. Excluding its last element, each sums to less than ``target_weight``."""
    starts = np.flatnonzero(
        np.diff(start_offsets(weights) // target_weight, prepend=-1)
    )
    return starmap(slice, pairwise([*starts.tolist(), len(weights)]))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_columns(rows: pa.StructArray) -> np.ndarray:
    """Convert numeric structs to a matrix with one row per field, mapping nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in rows.flatten()], np.float64
    )


def to_lists(values: np.ndarray | pa.Array, width: int) -> pa.ListArray:
    """Group flat values into lists of length ``width``."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )
