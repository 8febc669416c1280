"""Batch kernels for extracting character trigrams, summing them into name embeddings, and computing gradients."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkwright.kernels.arrays import spans, start_offsets


def trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram packed into one integer (21 bits per code point), and the trigram count per text."""
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = np.asarray(pc.utf8_length(texts), dtype=np.int64)
    counts = np.maximum(lengths - 2, 0)
    starts = spans(start_offsets(lengths), counts)
    return (
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2],
        counts,
    )


def lookup_trigrams(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary index of each trigram occurrence found in the sorted ``vocabulary``."""
    codes, counts = trigram_codes(texts)
    vocab_indices = pc.index_in(codes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return (
        np.repeat(np.arange(len(texts)), counts)[vocab_indices >= 0],
        vocab_indices[vocab_indices >= 0],
    )


def sum_rows(
    group_ids: np.ndarray, table: np.ndarray, rows: np.ndarray, size: int
) -> np.ndarray:
    """Sum the selected ``rows`` of ``table`` by ``group_ids``, producing ``size`` output rows."""
    columns = [np.bincount(group_ids, column[rows], size) for column in table.T]
    return np.column_stack(columns).astype(np.float64)


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their divisors. Zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    norms[norms == 0] = 1
    return vectors / norms, norms


def contrastive_gradient(
    pairs: pa.RecordBatch,
    vocabulary: np.ndarray,
    weights: np.ndarray,
    temperature: float,
) -> np.ndarray:
    """Return the trigram weight gradient of the in-batch contrastive loss between noisy and master names."""
    masters = pairs["master_text"].dictionary_encode()
    texts = pa.concat_arrays([pairs["noisy_text"], masters.dictionary])
    text_indices, vocab_indices = lookup_trigrams(texts, vocabulary)
    vectors, norms = normalize_rows(
        sum_rows(text_indices, weights, vocab_indices, len(texts))
    )
    noisy = vectors[: len(pairs)]
    master = vectors[len(pairs) :]

    error = np.exp((noisy @ master.T - 1) / temperature)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(pairs)), masters.indices.to_numpy()] -= 1
    grad_vectors = np.vstack([error @ master, error.T @ noisy]) / temperature
    grad_sums = (
        grad_vectors - vectors * (grad_vectors * vectors).sum(axis=1, keepdims=True)
    ) / norms
    return sum_rows(vocab_indices, grad_sums, text_indices, len(vocabulary))
