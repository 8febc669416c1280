"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# Caps the filter at 32 MB. Exceeding its capacity only increases the false positive rate.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4

# A key's low bits select a 64-bit word, and its six-bit fields at these offsets select three bits in that word.
_SHIFTS = (24, 30, 36)


@dataclass(frozen=True)
class KeyFilter:
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int) -> KeyFilter:
        """Build a filter from the ``key`` column, sized for ``num_keys`` values."""
        words = np.zeros(
            min(1 << (num_keys // _KEYS_PER_WORD).bit_length(), MAX_WORDS), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        nonzero_words = (
            keys.groupBy(col("key").bitwiseAND(len(words) - 1))
            .agg(bit_or(expr(bitmask_sql)))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with occasional false positives but no false negatives."""
        words = self.words[keys.view(np.int64) & (len(self.words) - 1)]
        matches = np.ones(len(keys), np.uint64)
        for shift in _SHIFTS:
            matches &= words >> ((keys >> np.uint64(shift)) & np.uint64(63))
        return matches.astype(bool)
