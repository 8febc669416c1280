"""Estimate the load of each document in a batch from the posting lists of its terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The total load of a document's posting lists, and a key shared by documents with the same highest-load list.
LOAD_SCHEMA = "load bigint, heaviest bigint"

_LOW_32_MASK = (1 << 32) - 1


class PostingListLoads(NamedTuple):
    """Sorted term ``hashes`` and their posting list ``loads``. ``slack`` is added per term to cover omitted lists."""

    hashes: np.ndarray
    loads: np.ndarray
    slack: int


def aggregate_loads(
    hashes: np.ndarray, loads: np.ndarray, slack: int
) -> PostingListLoads:
    unique_hashes, term_idx = np.unique(hashes, return_inverse=True)
    return PostingListLoads(
        unique_hashes, np.bincount(term_idx, loads).astype(np.uint32), slack
    )


def estimate_document_loads(documents: pa.Array, known: PostingListLoads) -> pa.Array:
    """Return a ``LOAD_SCHEMA`` struct for each document's list of term hashes."""
    hashes = documents.flatten().to_numpy()
    doc_idx = pc.list_parent_indices(documents).to_numpy()
    loads = np.full(len(hashes), known.slack, np.int64)
    if len(known.hashes):
        term_idx = known.hashes.searchsorted(hashes).clip(max=len(known.hashes) - 1)
        loads += known.loads[term_idx] * (known.hashes[term_idx] == hashes)
    totals, max_load_keys = np.zeros((2, len(documents)), np.int64)
    np.add.at(totals, doc_idx, loads)
    np.maximum.at(max_load_keys, doc_idx, loads << 32 | hashes & _LOW_32_MASK)
    return pa.StructArray.from_arrays([totals, max_load_keys], ["load", "heaviest"])
