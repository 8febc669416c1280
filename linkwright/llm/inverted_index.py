"""A full-text inverted index, split into segments that each hold a bounded number of documents.

Each task indexes its own input partition, so no text is shuffled. The segment size bounds every posting list,
even for the most frequent term.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwright.functions.ids import hash_bucket
from linkwright.llm.buffers import COUNTS_TYPE, pack_slices, pack_counts
from linkwright.llm.words import rebatch_by_text_size, to_utf8_bytes
from linkwright.session import group_round_robin, num_shuffle_partitions
from linkwright.sources.scratch import create_scratch_folder

SEGMENT_KEYS = ["part", "segment"]
TEXT_BYTES_PER_SEGMENT = 16_000_000

# A posting identifies its document by a two-byte position within the segment.
POSITION_DTYPE = np.uint16
_POSITION_BITS = 16

# Sentinel term for the row holding a segment's document list. Real terms are never empty.
_DOC_LIST_TERM = ""

_SCHEMA = (
    f"part int, segment int, term string, documents long, places binary, counts {COUNTS_TYPE}, "
    "doc_ids array<long>, lengths array<long>"
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)


def split_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the index of each term's source text."""
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in to_utf8_bytes(texts)],
        pa.binary(),
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(normalized)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(non_empty),
        pc.list_parent_indices(tokens).to_numpy()[non_empty],
    )


@dataclass(frozen=True)
class InvertedIndex:
    """A persisted inverted index. Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        segment_bytes: int = TEXT_BYTES_PER_SEGMENT,
    ) -> InvertedIndex:
        """Index each row's ``doc_id`` and full ``text``, writing to a new ``folder`` (a scratch folder by default).

        Null or empty texts have no terms, and a very long text ends its segment. Duplicate rows and rows with a
        null id are indexed like any other. Other columns are ignored, and an empty input produces an empty index.
        """
        spark = documents.sparkSession
        schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            max_docs = 1 << _POSITION_BITS
            rebatched = rebatch_by_text_size(batches, segment_bytes)
            segments = (
                batch[start : start + max_docs]
                for batch in rebatched
                for start in range(0, len(batch), max_docs)
            )
            for segment_id, segment in enumerate(segments):
                for columns in _index_segment(segment.sort_by("doc_id")):
                    num_rows = len(columns["term"])
                    columns |= {
                        "part": np.full(num_rows, partition_id),
                        "segment": np.full(num_rows, segment_id),
                    }
                    yield pa.record_batch(
                        [
                            columns.get(f.name, pa.nulls(num_rows, f.type))
                            for f in schema
                        ],
                        schema=schema,
                    )

        index_df = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            index_partition, _SCHEMA
        )
        folder = folder or f"{create_scratch_folder(spark, 'inverted-index')}/segments"
        index_df.write.parquet(folder)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> InvertedIndex:
        return cls(spark.read.schema(_SCHEMA).parquet(folder))

    def rosters(self) -> DataFrame:
        """Return each segment's sorted ``doc_ids``, their ``lengths`` in terms and the count of ``documents`` with terms."""
        return self.table.where(col("term") == _DOC_LIST_TERM).select(
            *SEGMENT_KEYS, "documents", "doc_ids", "lengths"
        )

    def lists(self) -> DataFrame:
        """Return the posting list for each segment and ``term``.

        ``documents`` is the document frequency, ``places`` the documents' positions in the segment and ``counts``
        the term frequencies.
        """
        return self.table.where(col("term") != _DOC_LIST_TERM).select(
            *SEGMENT_KEYS, "term", "documents", "places", "counts"
        )

    def totals(self) -> tuple[int, int]:
        """Return the number of documents with at least one term and the total number of term occurrences."""
        num_terms = aggregate(
            "lengths", lit(0).cast("long"), lambda total, length: total + length
        )
        num_documents, num_terms = (
            self.rosters().agg(F.sum("documents"), F.sum(num_terms)).first()
        )
        return num_documents or 0, num_terms or 0

    def stamp(self) -> str:
        """Return a location-independent id for this index, relying on Spark's unique file names for each write."""
        return min(map(posixpath.basename, self.table.inputFiles()), default="")


def group_by_segment(index_df: DataFrame, *keys: str) -> GroupedData:
    """Group index rows by segment and any additional ``keys``, distributing the groups across all tasks."""
    num_partitions = num_shuffle_partitions(index_df.sparkSession)
    task = (
        col("part") + hash_bucket(num_partitions, "segment", *keys)
    ) % num_partitions
    return group_round_robin(
        index_df.withColumn("task", task), "task", num_partitions, *SEGMENT_KEYS, *keys
    )


def _index_segment(segment: pa.RecordBatch) -> Iterator[dict]:
    """Yield the columns of a segment's document list, then of its posting lists. Yield nothing if it has no terms."""
    terms, doc_positions = split_terms(segment["text"])
    if not len(terms):
        return
    lengths = np.bincount(doc_positions, minlength=len(segment))
    yield {
        "term": [_DOC_LIST_TERM],
        "documents": [np.count_nonzero(lengths)],
        "doc_ids": pa.ListArray.from_arrays([0, len(segment)], segment["doc_id"]),
        "lengths": [lengths],
    }
    terms = terms.dictionary_encode()
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << _POSITION_BITS | doc_positions
    )
    run_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
    postings = occurrences[run_starts]
    term_freqs = np.diff(run_starts, append=len(occurrences))
    doc_freqs = np.bincount(postings >> _POSITION_BITS)
    offsets = np.append(0, doc_freqs.cumsum())
    yield {
        "term": terms.dictionary,
        "documents": doc_freqs,
        "places": pack_slices(postings.astype(POSITION_DTYPE), offsets),
        "counts": pack_counts(term_freqs, offsets),
    }
