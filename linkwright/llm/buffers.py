"""Serialization of NumPy arrays as Spark binary values, which cost a few bytes per element and no row overhead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

COUNTS_TYPE = "struct<small: binary, large: binary>"

_OVERFLOW_MARKER = 255


def pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_slices(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and their slice bounds. Inverse of ``pack_slices``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.cast(column, pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
    """Like ``pack_slices``, for mostly small 64-bit counts: one byte each, with large counts stored separately."""
    overflow = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    fields = pack_slices(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), bounds
    ), pack_slices(counts[overflow], np.searchsorted(overflow, bounds))
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    small, large = column.flatten()
    counts = unpack_slices(small, np.uint8)[0].astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = unpack_slices(large, np.int64)[0]
    return counts


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, grouping bytes by significance (byte shuffle) so small values compress well."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_ints(compressed: pa.BinaryScalar, dtype: DTypeLike) -> np.ndarray:
    data = compressed.as_buffer()
    byte_planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
