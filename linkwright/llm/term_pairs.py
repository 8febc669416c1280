"""Precomputed posting list intersections for every pair of an index's most frequent terms.

These terms appear in most queries and have the long posting lists that MaxScore tries to skip. Each pair is
therefore intersected once, using only the corpus, and reused across searches.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from linkwright.llm.bm25 import WEIGHT_SORT_KEYS, Bm25, term_weights
from linkwright.llm.buffers import compress_ints, decompress_ints
from linkwright.llm.inverted_index import SEGMENT_KEYS, InvertedIndex, group_by_segment
from linkwright.llm.max_score import PairLists
from linkwright.session import eager_shuffle_cleanup
from linkwright.sources import files
from linkwright.sources.scratch import create_scratch_folder

PAIRED_TERMS = 128

# Capped because each task holds an impact score per paired term and segment document, and the terms are broadcast.
MAX_PAIRED_TERMS = 256

_SEGMENT_DOC_COLUMNS = [*SEGMENT_KEYS, "doc_ids", "lengths"]
_SCHEMA = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, paired_terms array<string>, "
    + ", ".join(f"{name} binary" for name in PairLists._fields)
)


@dataclass(frozen=True)
class TermPairs:
    """Document ids, lengths and pair lists, one row per segment. Valid only for one index and scoring configuration."""

    table: DataFrame
    origin: dict

    @classmethod
    def build(
        cls,
        index: InvertedIndex,
        scoring: Bm25 = Bm25(),
        folder: str | None = None,
        paired_terms: int = PAIRED_TERMS,
    ) -> TermPairs:
        """Build pair lists for the ``paired_terms`` terms with the lowest non-zero weights.

        Writes to a new ``folder``, or to a scratch folder by default. ``paired_terms`` affects how much a search
        prunes, never its results. An empty index produces no rows.
        """
        if not 0 <= paired_terms <= MAX_PAIRED_TERMS:
            raise ValueError(f"paired_terms must be from 0 to {MAX_PAIRED_TERMS}")
        spark = index.table.sparkSession
        totals = index.totals()
        frequent_terms = (
            term_weights(index.lists(), totals[0])
            .orderBy("weight", "term")
            .limit(paired_terms)
        )

        def intersect_postings(
            segment_docs: pa.Table, posting_lists: pa.Table
        ) -> pa.Table:
            posting_lists = posting_lists.sort_by(WEIGHT_SORT_KEYS)
            pairs = PairLists.of(
                len(segment_docs["doc_ids"][0]),
                scoring.postings(segment_docs, posting_lists, totals),
            )
            return pa.table(
                {
                    **{name: segment_docs[name] for name in _SEGMENT_DOC_COLUMNS},
                    "paired_terms": pa.array(
                        [posting_lists["term"].to_pylist()], pa.list_(pa.string())
                    ),
                    **{
                        name: [compress_ints(values)]
                        for name, values in pairs._asdict().items()
                    },
                }
            )

        segments = group_by_segment(index.rosters()).cogroup(
            group_by_segment(index.lists().join(broadcast(frequent_terms), "term"))
        )
        folder = folder or create_scratch_folder(spark, "term-pairs")
        with eager_shuffle_cleanup(spark):
            segments.applyInArrow(intersect_postings, _SCHEMA).write.parquet(
                f"{folder}/segments"
            )
        files.write_json(
            spark, f"{folder}/origin.json", _build_provenance(index, scoring)
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TermPairs:
        provenance = files.read_json(spark, f"{folder}/origin.json")
        return cls(spark.read.schema(_SCHEMA).parquet(f"{folder}/segments"), provenance)

    def segments_for(self, index: InvertedIndex, scoring: Bm25) -> DataFrame:
        """Return the segment rows after validating that they were built for ``index`` and ``scoring``.

        Bounds computed from different impact scores would silently drop documents.
        """
        if self.origin != _build_provenance(index, scoring):
            raise ValueError(
                "these term pairs were built from another index or for another scoring"
            )
        return self.table


def load_pair_lists(segment: pa.Table) -> PairLists:
    """Decompress the pair lists from one ``TermPairs`` row."""
    return PairLists(
        *(decompress_ints(segment[name][0], np.int64) for name in PairLists._fields)
    )


def _build_provenance(index: InvertedIndex, scoring: Bm25) -> dict:
    return {"index": index.stamp(), **asdict(scoring)}
