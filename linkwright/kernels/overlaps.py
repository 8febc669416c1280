"""Row-wise intersection sizes of two list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def shared_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each row's two lists. Lists must not contain duplicates."""
    columns = [column.combine_chunks() for column in (left, right)]
    codes = (
        pa.concat_arrays([column.flatten() for column in columns])
        .dictionary_encode()
        .indices.to_numpy()
    )
    rows = np.concatenate(
        [pc.list_parent_indices(column).to_numpy() for column in columns]
    )
    keys = np.sort(rows << 32 | codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(left))
