"""N-gram keys and shard assignment for language models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftright, shiftrightunsigned

from linkwright.kernels.arrays import spans, start_offsets
from linkwright.llm.words import extend

# Sentinel hashes that mark the start and end of a text.
START, END = np.uint64(1), np.uint64(2)


def ngram_keys(
    words: np.ndarray, counts: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each position, for each length up to ``order``, and the token positions.

    A text's tokens are its words and one end marker. They are left-padded with start markers, so the context of the
    n-gram at a token's position is the (n-1)-gram at the previous position.
    """
    text_starts = start_offsets(counts + order) + order - 1
    padded = np.full(len(words) + len(counts) * order, START)
    padded[spans(text_starts, counts)] = words
    padded[text_starts + counts] = END
    keys = [padded]
    while len(keys) < order:
        keys.append(extend(np.roll(keys[-1], 1), padded))
    return keys, spans(text_starts, counts + 1)


def shard_for_key(key: Column, shards: int) -> Column:
    """Return the key's shard id. Shards are equal ranges of unsigned keys, so sorting keys groups them by shard."""
    return shiftright(shiftrightunsigned(key, 32) * shards, 32).cast("int")


def shard_bounds(sorted_keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that ``sorted_keys`` map to, and the offsets that delimit each shard's keys."""
    shard_ids = (
        ((sorted_keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    ).astype(np.int32)
    run_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[run_starts], np.append(run_starts, len(shard_ids))
