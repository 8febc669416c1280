"""Similarity metrics for strings, token sets and vectors. A null string yields a null similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    col,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from linkwright.functions.text import is_ascii
from linkwright.kernels.arrays import coalesce_batches
from linkwright.kernels.strings import compare_strings

# Long strings are rare and slow to compare; large batches let them be processed together.
BATCH_BYTES = 32 << 20


class Comparison(NamedTuple):
    """Two string columns and a mapping from metric ('jaro_winkler' or 'distance') to output field name."""

    left: str
    right: str
    fields: dict[str, str]


def compare_bytes(comparisons: Sequence[Comparison]) -> Column:
    """Return a struct of Jaro-Winkler similarities and Levenshtein distances over UTF-8 bytes.

    Jaro-Winkler is 0 when no byte matches, even for two empty strings. All comparisons run in a single
    Python UDF. Spark has no Jaro-Winkler, and its ``levenshtein`` only operates on code points.
    """
    metrics = [tuple(comparison.fields) for comparison in comparisons]
    field_names = [
        name for comparison in comparisons for name in comparison.fields.values()
    ]

    @arrow_udf(", ".join(f"{name} double" for name in field_names))
    def compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in coalesce_batches(batches, BATCH_BYTES):
            texts = batch.flatten()
            results = map(compare_strings, texts[::2], texts[1::2], metrics)
            yield pa.StructArray.from_arrays(
                [column for result in results for column in result], field_names
            )

    columns = [
        column
        for comparison in comparisons
        for column in (comparison.left, comparison.right)
    ]
    return compare(
        struct(*(col(column).alias(f"text{i}") for i, column in enumerate(columns)))
    )


def character_distance(left: str, right: str, byte_distance: str) -> Column:
    """Compute Levenshtein distance over code points, reusing ``byte_distance`` when both strings are ASCII."""
    return when(is_ascii(left) & is_ascii(right), col(byte_distance)).otherwise(
        levenshtein(left, right)
    )


def edit_similarity(left: str, right: str, distance: Column) -> Column:
    """Return 1 - distance / max length in code points. The result can be negative if the distance is in bytes."""
    return 1.0 - distance / greatest(length(left), length(right), lit(1))


def shared_count(left: Column | str, right: Column | str) -> Column:
    """Count the distinct elements common to both arrays."""
    return size(array_intersect(left, right))


def jaccard(intersection_size: str, left_size: str, right_size: str) -> Column:
    """Compute Jaccard similarity from set sizes; 0 for two empty sets."""
    return expr(
        f"{intersection_size} / greatest({left_size} + {right_size} - {intersection_size}, 1)"
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
