"""Serialise rows into compressed columnar bundles for shuffling, and look up the records they reference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from linkwright.kernels.arrays import spans, start_offsets

# A bundle for task ``_task`` contains either ``records`` for its lookup table, or ``pairs`` with any attached records.
BUNDLE_SCHEMA = pa.schema(
    [("_task", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())]
)

# Bytes of row data a task buffers before splitting the rows into bundles or looking up their records.
GATHERED_BYTES = 16 << 20


def serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    dictionary_columns = [
        field.name
        for field in rows.schema
        if pa.types.is_integer(field.type) or field.name == "s1_id"
    ]
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)


def bundle(
    task_id: int, pairs: pa.Table | None = None, records: pa.Table | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        [
            [task_id],
            *(
                [None if rows is None else serialize_table(rows)]
                for rows in (pairs, records)
            ),
        ],
        BUNDLE_SCHEMA,
    )


def split_by_task(rows: pa.Table, task_column: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield each task id in ``task_column`` with its rows, preserving row order and dropping that column."""
    task_ids = rows[task_column].to_numpy()
    payload = rows.drop_columns(task_column).combine_chunks()
    order = np.argsort(task_ids, kind="stable")
    unique_ids, starts = np.unique(task_ids[order], return_index=True)
    for task_id, indices in zip(unique_ids.tolist(), np.split(order, starts[1:])):
        yield task_id, payload.take(indices)


def batch_by_size(
    table_groups: Iterable[tuple[pa.Table, ...]],
) -> Iterator[list[tuple[pa.Table, ...]]]:
    """Yield the table groups in batches of about ``GATHERED_BYTES``."""
    buffer, buffered_bytes = [], 0
    for tables in table_groups:
        buffer.append(tables)
        buffered_bytes += sum(table.get_total_buffer_size() for table in tables)
        if buffered_bytes >= GATHERED_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


class RecordLookup:
    """In-memory lookup table of one task's ``rows``, indexed by ``key``."""

    def __init__(self, tables: list[pa.Table], key: str):
        self.rows = pa.concat_tables(tables).combine_chunks()
        encoded = self.rows[key].combine_chunks().dictionary_encode()
        self._keys = encoded.dictionary
        codes = encoded.indices.to_numpy()
        self._order, self._counts = np.argsort(codes), np.bincount(
            codes, minlength=len(self._keys) + 1
        )
        self._starts = start_offsets(self._counts)

    def find(self, keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Perform an inner join, returning the index into ``keys`` and the index into ``rows`` for each match."""
        codes = pc.index_in(keys, self._keys).fill_null(len(self._keys)).to_numpy()
        counts = self._counts[codes]
        return (
            np.repeat(np.arange(len(keys)), counts),
            self._order[spans(self._starts[codes], counts)],
        )


def read_task_bundles(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[RecordLookup, list[tuple[pa.Table, ...]]]]:
    """Build a lookup from a task's leading record bundles and yield it with each subsequent batch of pair bundles."""
    record_tables, lookup = [], None

    def iter_pair_bundles() -> Iterator[tuple[pa.Table, ...]]:
        for batch in batches:
            for pairs, records in zip(batch["pairs"], batch["records"]):
                if pairs.is_valid:
                    yield tuple(
                        deserialize_table(packed)
                        for packed in (pairs, records)
                        if packed.is_valid
                    )
                else:
                    record_tables.append(deserialize_table(records))

    for pair_bundles in batch_by_size(iter_pair_bundles()):
        if record_tables:
            lookup = RecordLookup(record_tables, key)
            record_tables.clear()
        if lookup is not None:
            yield lookup, pair_bundles
