"""Vectorized Jaro-Winkler similarity and edit distance over UTF-8 bytes, for batches of string pairs.

Both algorithms are bit-parallel: one string of a pair (the pattern) is encoded as 64-bit words with one bit
per byte, and the other (the text) is scanned one byte per step. Word ``w`` lags the first by ``w`` steps, so
its input from the previous word is already computed and strings of any length share one code path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkwright.kernels.arrays import spans

WORD_BITS = 64
PADDING_BYTE = 256

# Number of pattern words processed per step; keeps the working arrays in cache.
WORDS_PER_STEP = 16_384

# Winkler prefix boost: scale per common prefix byte, maximum prefix length, and the Jaro similarity to exceed.
PREFIX_SCALE = 0.1
MAX_PREFIX_BYTES = 4
BOOST_THRESHOLD = 0.7

_LOW_BITS = np.array([(1 << n_bits) - 1 for n_bits in range(WORD_BITS + 1)], np.uint64)

# One step: the active (word, pair) slices, the text position each reads, and that byte's match mask in the word.
_Step = tuple[tuple[slice, slice], np.ndarray, np.ndarray]


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def _concat_bytes(strings: pa.Array) -> np.ndarray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


class _Pairs:
    """A batch of similarly sized pairs, longest text first. Shorter texts start later so all end on the same step."""

    def __init__(self, patterns: pa.Array, texts: pa.Array):
        self.pattern_lengths = _byte_lengths(patterns)
        self.text_lengths = _byte_lengths(texts)
        self.words = max(-(-self.pattern_lengths.max() // WORD_BITS), 1)
        self.shape, self.word = (self.words, len(texts)), np.arange(self.words)[:, None]
        self.text = np.append(_concat_bytes(texts), PADDING_BYTE)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.first_step = self.text_lengths[0] - self.text_lengths

        encoded = patterns.dictionary_encode()
        self.pattern_of = encoded.indices.to_numpy()
        rows = np.arange(len(encoded.dictionary))
        positions = spans(
            rows * self.words * WORD_BITS, _byte_lengths(encoded.dictionary)
        )
        values = _concat_bytes(encoded.dictionary)
        self.patterns = np.zeros((len(rows), self.words * WORD_BITS), np.uint8)
        self.patterns.ravel()[positions] = values
        self.occurrences = np.zeros(
            len(rows) * self.words * (PADDING_BYTE + 1), np.uint64
        )
        np.add.at(
            self.occurrences,
            positions // WORD_BITS * (PADDING_BYTE + 1) + values,
            _LOW_BITS[positions % WORD_BITS] + 1,
        )

    def steps(self) -> Iterator[_Step]:
        max_length = int(self.text_lengths[0])
        table_offsets = (self.pattern_of * self.words + self.word) * (PADDING_BYTE + 1)
        text_offsets = self.text_starts - self.first_step - self.word
        active_counts = np.searchsorted(
            self.first_step, np.arange(max_length + self.words - 1), side="right"
        )
        for step, count in enumerate(active_counts.tolist()):
            active = (
                slice(max(step - max_length + 1, 0), min(step + 1, self.words)),
                slice(count),
            )
            positions = text_offsets[active] + step
            if self.words > 1:
                positions[positions < self.text_starts[:count]] = -1
            yield active, positions, self.occurrences.take(
                table_offsets[active] + self.text.take(positions)
            )


def _edit_distances(pairs: _Pairs, steps: Iterable[_Step]) -> np.ndarray:
    """Compute edit distances with Myers' algorithm, tracking the vertical deltas of a distance matrix column."""
    vertical_pos = np.full(pairs.shape, _LOW_BITS[WORD_BITS])
    vertical_neg = np.zeros(pairs.shape, np.uint64)
    hp_carry, hn_carry = np.zeros((2, pairs.words + 1, pairs.shape[1]), np.uint64)
    hp_carry[0] = 1
    for active, _, match_mask in steps:
        vp = vertical_pos[active]
        vn = vertical_neg[active]
        eq = match_mask | hn_carry[active]
        diagonal_zero = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = diagonal_zero & vp
        hp_shifted = (hp + hp) | hp_carry[active]
        np.bitwise_or(
            (hn + hn) | hn_carry[active], ~(diagonal_zero | hp_shifted), out=vp
        )
        np.bitwise_and(hp_shifted, diagonal_zero, out=vn)
        if pairs.words > 1:
            hp_carry[1:][active], hn_carry[1:][active] = hp >> (WORD_BITS - 1), hn >> (
                WORD_BITS - 1
            )
    pattern_mask = _LOW_BITS.take(
        pairs.pattern_lengths - WORD_BITS * pairs.word, mode="clip"
    )
    delta = np.bitwise_count(vertical_pos & pattern_mask).astype(
        np.int64
    ) - np.bitwise_count(vertical_neg & pattern_mask)
    return pairs.text_lengths + delta.sum(axis=0)


def _jaro_winkler_similarities(pairs: _Pairs, steps: Iterable[_Step]) -> np.ndarray:
    """Compute Jaro-Winkler, matching each text byte to the first unmatched equal pattern byte in a sliding window."""
    radius = np.maximum(
        np.maximum(pairs.pattern_lengths, pairs.text_lengths) // 2 - 1, 0
    )
    lag = (WORD_BITS + 1) * pairs.word
    windows = _LOW_BITS.take(
        radius - lag + np.maximum(pairs.word - pairs.first_step, 0), mode="clip"
    )
    window_start = pairs.first_step + lag - radius
    window_end = pairs.first_step + lag + radius
    pattern_unmatched = np.full(pairs.shape, _LOW_BITS[WORD_BITS])
    text_matched = np.zeros(len(pairs.text), bool)
    for step, (active, positions, match_mask) in enumerate(steps):
        window = windows[active]
        window += window
        window |= (window_start[active] <= step) & (step <= window_end[active])
        candidates = match_mask & window & pattern_unmatched[active]
        found = candidates != 0
        if pairs.words > 1:
            candidates[text_matched[positions]] = 0
            found |= text_matched[positions]
        pattern_unmatched[active] ^= candidates & -candidates
        text_matched[positions] = found

    pattern_matched = np.ascontiguousarray(~pattern_unmatched.T)
    patterns = pairs.patterns.take(pairs.pattern_of, axis=0)
    matches = np.bitwise_count(pattern_matched).sum(axis=1, dtype=np.int64)
    matched_bytes = patterns.compress(
        np.unpackbits(pattern_matched.view(np.uint8), bitorder="little").view(bool)
    )
    out_of_order = np.flatnonzero(matched_bytes != pairs.text.compress(text_matched))
    transpositions = (
        np.diff(np.searchsorted(out_of_order, np.cumsum(matches)), prepend=0) // 2
    )
    jaro = (
        matches / np.maximum(pairs.pattern_lengths, 1)
        + matches / np.maximum(pairs.text_lengths, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3

    prefix_length = 0
    eligible = jaro > BOOST_THRESHOLD
    for i in range(MAX_PREFIX_BYTES):
        eligible &= patterns[:, i] == pairs.text.take(
            pairs.text_starts + i, mode="clip"
        )
        prefix_length += eligible & (
            i < np.minimum(pairs.pattern_lengths, pairs.text_lengths)
        )
    return jaro + prefix_length * PREFIX_SCALE * (1 - jaro)


def compare_strings(
    left: pa.Array, right: pa.Array, measures: tuple[str, ...]
) -> list[pa.Array]:
    """Compute ``measures`` ('jaro_winkler', 'distance') for each pair, returning null if either side is null."""
    null_mask = np.asarray(pc.or_(left.is_null(), right.is_null()))
    strings = pa.concat_arrays([left, right]).cast(pa.binary()).fill_null(b"")
    lengths = _byte_lengths(strings)
    rows = np.flatnonzero(~null_mask)
    # Both measures are symmetric. Left strings repeat and so make cheap patterns, but a long text costs many steps.
    swap = lengths[rows + len(left)] > np.maximum(lengths[rows], 2 * WORD_BITS)
    pattern_indices = rows + swap * len(left)
    text_indices = rows + ~swap * len(left)
    size_class = np.ceil(
        np.log2(np.maximum(lengths[pattern_indices] / WORD_BITS, 1))
    ).astype(int)
    results = np.zeros((len(measures), len(left)))
    for size in np.unique(size_class):
        members = np.flatnonzero(size_class == size)
        for chunk in np.array_split(
            members, min((len(members) << size) // WORDS_PER_STEP + 1, len(members))
        ):
            chunk = chunk[np.argsort(-lengths[text_indices[chunk]])]
            pairs = _Pairs(
                strings.take(pattern_indices[chunk]), strings.take(text_indices[chunk])
            )
            shared_steps = list(pairs.steps()) if pairs.words <= 2 else None
            for result, measure in zip(results, measures):
                compute = {
                    "jaro_winkler": _jaro_winkler_similarities,
                    "distance": _edit_distances,
                }[measure]
                result[rows[chunk]] = compute(pairs, shared_steps or pairs.steps())
    return [pa.array(result, mask=null_mask) for result in results]
