"""BM25 in integer arithmetic, so that scores and ties do not depend on summation order."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, ln

from linkwright.llm.buffers import unpack_slices, unpack_counts
from linkwright.llm.inverted_index import POSITION_DTYPE
from linkwright.llm.max_score import Postings

WEIGHT_SORT_KEYS = [("weight", "ascending"), ("term", "ascending")]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` (term frequency saturation) in tenths and ``b`` (length normalization) in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )

    def dampings(
        self, doc_lengths: np.ndarray, n_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return ``k1`` times each document's length norm, in thousandths. The inner multiplication may exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // total_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def postings(
        self, segment_docs: pa.Table, posting_lists: pa.Table, totals: tuple[int, int]
    ) -> list[Postings]:
        """Decode a segment's weighted ``posting_lists`` and compute each impact using the index-wide ``totals``."""
        if not len(posting_lists):
            return []
        (positions, bounds), term_freqs = unpack_slices(
            posting_lists["places"], POSITION_DTYPE
        ), unpack_counts(posting_lists["counts"])
        positions, length_norms = positions.astype(np.intp), self.dampings(
            segment_docs["lengths"][0].values.to_numpy(), *totals
        )
        impacts = (
            1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms[positions])
        )
        impacts *= np.repeat(posting_lists["weight"].to_numpy(), np.diff(bounds))
        return [
            Postings(positions[start:end], impacts[start:end])
            for start, end in pairwise(bounds.tolist())
        ]


def term_weights(posting_lists: DataFrame, n_docs: int) -> DataFrame:
    """Return the IDF ``weight`` of each ``term`` in a corpus of ``n_docs`` documents, keeping only positive weights."""
    idf = floor(1000 * ln(lit(2.0 * n_docs + 2) / (2 * F.sum("documents") + 1)))
    return posting_lists.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
