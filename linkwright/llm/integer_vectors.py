"""Utilities for representing embeddings as int64 vectors, so that inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, raise_error, transform, when

_INT64_LIMIT = 2**63


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component of an embedding to ``floor(scale * x)``.

    A vector becomes null only if a component is null or not finite. Otherwise, a scaled component that
    overflows int64 raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -float(_INT64_LIMIT)) & (scaled < float(_INT64_LIMIT))
        return when(in_range, floor(scaled)).otherwise(
            raise_error("a scaled component does not fit 64 bits")
        )

    return when(
        forall(embedding, lambda x: F.abs(x) < float("inf")),
        transform(embedding, quantize_component),
    )


def select_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_cols``, dropping rows with a null value or vector component."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>"), *extra_cols
    )
    return typed.dropna(subset=["vec_id", *extra_cols]).filter(
        forall("vector", lambda x: x.isNotNull())
    )


def longest(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def pad_vectors(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding the shorter vectors."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), max(longest(vectors), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def check_product_overflow(
    left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> None:
    """Raise ``OverflowError`` if the inner product of two rows with different ids overflows int64.

    Intermediate overflow is harmless because wraparound still gives the correct final sum. The vector norms
    rule out overflow for nearly all pairs, and the rest are checked with arbitrary-precision integers.
    """
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    for row in np.flatnonzero(
        left_norms * right_norms.max(initial=0) >= _INT64_LIMIT / 2
    ):
        may_overflow = (left_norms[row] * right_norms >= _INT64_LIMIT / 2) & (
            right_ids != left_ids[row]
        )
        for right_id, product in zip(
            right_ids[may_overflow],
            right[may_overflow].astype(object) @ left[row].astype(object),
        ):
            if not -_INT64_LIMIT <= product < _INT64_LIMIT:
                raise OverflowError(
                    f"the inner product of vectors {left_ids[row]} and {right_id} does not fit 64 bits"
                )
