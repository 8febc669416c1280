"""A size-bounded Bloom filter that drops most non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

KEYS_PER_WORD = 4

# Cap the filter at 32 MB. Beyond that, additional keys only increase the false positive rate.
MAX_WORDS = 1 << 22

# A key sets one bit in its word for each of these hash offsets. The remaining hash bits select the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


def might_contain(build_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for all rows whose ``keys`` occur in ``build_df``, with about 1% false positives.

    The ``keys`` must have the same types on both sides.
    """
    num_words = min(build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_masks = (
        build_df.select(xxhash64(*keys).alias("hash"))
        .groupBy(
            expr(f"int(pmod(shiftright(hash, {_WORD_SHIFT}), {num_words})) AS word")
        )
        .agg(expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    broadcast_words = build_df.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("boolean")
    def probe_filter(hashes: pa.Array) -> pa.Array:
        values = hashes.to_numpy()
        word = broadcast_words.value[(values >> _WORD_SHIFT) % num_words]
        return pa.array(
            np.all(
                [word >> (values >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
            )
        )

    return probe_filter(xxhash64(*keys))
