"""Strassen's recursive matrix multiplication (1969) for 64-bit integers.

Uses seven half-size multiplications instead of eight, at the cost of extra additions. This loses precision
with floats but not with integers: the result is exact whenever it fits, even if an intermediate sum overflows.
"""

from __future__ import annotations

import numpy as np

# At or below this dimension, the extra additions cost more than the multiplication they save.
LEAF_SIZE = 16


def strassen_product(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for any compatible shapes, zero-padding odd dimensions before splitting."""
    if min(*left.shape, right.shape[1]) <= leaf_size:
        return np.einsum("ik,kj->ij", left, right)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        _pad_to_even(left)
    ), _split_quadrants(_pad_to_even(right))
    m1 = strassen_product(a11 + a22, b11 + b22, leaf_size)
    m2 = strassen_product(a21 + a22, b11, leaf_size)
    m3 = strassen_product(a11, b12 - b22, leaf_size)
    m4 = strassen_product(a22, b21 - b11, leaf_size)
    m5 = strassen_product(a11 + a12, b22, leaf_size)
    m6 = strassen_product(a21 - a11, b11 + b12, leaf_size)
    m7 = strassen_product(a12 - a22, b21 + b22, leaf_size)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: left.shape[0], : right.shape[1]]


def _pad_to_even(matrix: np.ndarray) -> np.ndarray:
    rows, columns = matrix.shape
    return (
        np.pad(matrix, ((0, rows % 2), (0, columns % 2)))
        if rows % 2 or columns % 2
        else matrix
    )


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
