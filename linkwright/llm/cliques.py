"""Linear-time verification that the near-duplicates in a cluster are all pairwise similar.

Take any n-gram set as a centre. Two sets with few missing and few extra n-grams relative to it must share most
of it, so their Jaccard similarity is at least ``(centre - total missing) / (centre + total extra)``. Sets that
use at most half of the allowed deviation form a clique: every pair meets the threshold and need not be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from linkwright.functions.ids import hash_bucket
from linkwright.llm.tables import store
from linkwright.llm.words import hash_shingles, rebatch_by_text_size
from linkwright.session import join_summary

# Approximate number of texts sampled per cluster centre. A poor centre only affects clique size, not correctness.
_CENTRE_SAMPLE_SIZE = 24


def find_cliques(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return ``set_key`` and ``clique`` for the (``set_key``, ``crowd``, ``text``) rows near their cluster centre.

    Each cluster (``crowd``) yields at most one clique, which reuses its id. Members are checked on full n-gram sets.
    """
    cluster_sizes = members.groupBy("crowd").count()
    is_sampled = hash_bucket(ceil(col("count") / _CENTRE_SAMPLE_SIZE), "set_key") == 0
    sample = (
        join_summary(members, cluster_sizes, "crowd")
        .filter(is_sampled)
        .select("crowd", "text")
    )
    centres = sample.groupBy("crowd").applyInArrow(
        lambda group: _compute_centre(group, n), "crowd long, centre binary"
    )
    with_centres = members.join(store(centres, "centres"), "crowd")
    filter_batches = partial(_filter_near_centre, n=n, threshold=threshold)
    return store(
        with_centres.mapInArrow(filter_batches, "set_key binary, clique long"),
        "cliques",
    )


def _ngram_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    grams, counts = hash_shingles(texts, n)
    return [
        np.unique(text_grams) for text_grams in np.split(grams, np.cumsum(counts)[:-1])
    ]


def _compute_centre(sample: pa.Table, n: int) -> pa.Table:
    """Return the n-grams that occur in more than half of the sampled texts."""
    grams, doc_freqs = np.unique(
        np.concatenate(_ngram_sets(sample["text"], n)), return_counts=True
    )
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": [grams[2 * doc_freqs > len(sample)].tobytes()],
        }
    )


def _filter_near_centre(
    batches: Iterator[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        centres = (
            np.frombuffer(centre.as_buffer(), np.uint64) for centre in batch["centre"]
        )
        lower_bounds = np.fromiter(
            map(_similarity_lower_bound, _ngram_sets(batch["text"], n), centres), float
        )
        yield pa.record_batch(
            {"set_key": batch["set_key"], "clique": batch["crowd"]}
        ).filter(lower_bounds >= threshold)


def _similarity_lower_bound(grams: np.ndarray, centre: np.ndarray) -> float:
    """Return the Jaccard lower bound for two sets that each differ from ``centre`` as much as ``grams`` does."""
    n_common = len(np.intersect1d(grams, centre, assume_unique=True))
    n_missing = len(centre) - n_common
    n_extra = len(grams) - n_common
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)
