"""Split the terms of a batch of documents into rare terms and those too frequent to use as blocking keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A document's rare terms, its space-separated frequent terms, and its frequent term count.
SPLIT_SCHEMA = "rare array<string>, frequent string, carried bigint"


def split_terms(terms: pa.Array, units: pa.Array, frequent_keys: pa.Array) -> pa.Array:
    """Return a ``SPLIT_SCHEMA`` struct per document. ``frequent_keys`` holds ``"<term> <unit>"`` strings."""
    flat_terms = terms.flatten()
    doc_idx = pc.list_parent_indices(terms).to_numpy()
    is_frequent = np.asarray(
        pc.is_in(
            pc.binary_join_element_wise(flat_terms, units.take(doc_idx), " "),
            frequent_keys,
        )
    )

    def filter_terms(mask: np.ndarray) -> pa.ListArray:
        end_offsets = np.bincount(doc_idx[mask], minlength=len(terms)).cumsum()
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), flat_terms.filter(mask)
        )

    frequent = filter_terms(is_frequent)
    columns = [
        filter_terms(~is_frequent),
        pc.binary_join(frequent, " "),
        frequent.value_lengths().cast(pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["rare", "frequent", "carried"])
