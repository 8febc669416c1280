"""Write WARC archives, make them seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable, so one task must read it sequentially.
``normalize_archives`` decompresses it once and writes each record as a separate gzip member, with a sidecar
offset index. ``read_archives`` uses that index to distribute records across tasks. Executors access files
through Arrow filesystems, so folders must be on shared storage such as a shared mount, HDFS or S3.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwright.llm.expressions import text_or_empty
from linkwright.llm.tables import store
from linkwright.llm.warc_format import (
    BLANK_LINE,
    MalformedArchiveError,
    create_file,
    format_record,
    verify_digest,
    open_file,
    read_block,
    read_header,
)
from linkwright.session import join_summary, spread
from linkwright.sources.files import get_fs_and_path

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, page_id long, "
    "refers_to_record string, stated_digest string, intact boolean, payload binary"
)

# Compressed bytes per archive range assigned to a task, and target payload bytes per output batch.
_RANGE_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = 31


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the ``records`` count per ``archive``.

    Each task writes one archive as a single gzip stream into ``folder``, which must be new or empty.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record and the others become revisit records. A page with a null ID is never a revisit target.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Whitespace and control
    characters in URLs are percent-encoded. Duplicate rows produce separate records with unique record IDs.
    Other columns are ignored, empty input writes no files, and pages are never truncated.
    """
    folder = _ensure_empty_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    rows = _with_copy_numbers(rows).withColumn("digest", sha2("payload", 256))
    page_key = when(col("page_id").isNotNull(), struct("page_id", "copy"))
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    records = join_summary(rows, originals, "digest", "left").select(
        *("page_id", "copy", "url", "digest"),
        when(is_revisit, col("original")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        formatted = (
            _format_page_record(date=date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if first_record := next(formatted, None):
            name = f"part-{TaskContext.get().partitionId():05d}{ARCHIVE_SUFFIX}"
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            with create_file(f"{folder}/{name}") as archive:
                for count, record in enumerate(chain([first_record], formatted), 1):
                    archive.write(compressor.compress(record))
                archive.write(compressor.flush())
            yield pa.record_batch({"archive": [name], "records": [count]})

    return store(
        records.mapInArrow(write_partition, "archive string, records long"),
        "written-archives",
    )


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to a new or empty ``target`` with one gzip member per record.

    Record bytes and order are preserved regardless of the source's member boundaries. Each archive gets a
    sidecar ``NAME.idx`` with one JSON line per record. A task buffers one compressed record at a time.
    Returns one row per ``archive`` with ``records``, ``bytes`` and ``error``. For a corrupt archive, the
    complete records before the corruption are kept and ``error`` describes the failure.
    """
    target = _ensure_empty_folder(spark, target)
    schema = "archive string, records long, bytes long, error string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalize_archive(path, target, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(source)
        .select("path")
    )
    return store(
        spread(paths).mapInArrow(normalize_partition, schema), "normalized-archives"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of the normalised archives in ``folder``, one ``INDEX_SCHEMA`` row per record."""
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_archives(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read normalised archives as ``RECORD_SCHEMA`` rows, limited to the records in ``index`` if given.

    ``payload`` is the content block without its HTTP header, so it is empty for revisit records. ``intact``
    is whether the payload matches the declared digest; it is null for revisit records and when the digest
    is missing or uses an unsupported algorithm.
    """
    index = read_index(spark, folder) if index is None else index
    fs, fs_path = get_fs_and_path(spark, folder)
    folder, schema = fs.makeQualified(fs_path).toString(), to_arrow_schema(
        StructType.fromDDL(RECORD_SCHEMA)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, archive_entries in groupby(
            entries, key=lambda entry: entry["archive"]
        ):
            with open_file(f"{folder}/{name}") as archive:
                for entry in archive_entries:
                    buffer.append(
                        entry
                        | _parse_member(
                            archive.read_at(entry["length"], entry["offset"])
                        )
                    )
                    buffered_bytes += entry["length"] + len(buffer[-1]["payload"])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    ranges = spread(
        index.select("archive", "offset", "length"),
        "archive",
        floor(col("offset") / _RANGE_BYTES),
    )
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per record.

    The size and SHA-256 digest are computed from the bytes read. A revisit record takes its size, digest and
    ``refers_to`` page ID from the referenced response; these are null if that response is not in ``records``.
    A payload that failed digest verification raises an error.
    """
    error = raise_error(
        concat_ws(
            " ", "record_id", lit("in"), "archive", lit("lacks its stated digest")
        )
    )
    digest = when(~col("intact"), error).otherwise(sha2("payload", 256))
    payload_stats = records.select(
        *("record_id", "record_type", "page_id", "refers_to_record"),
        struct(
            F.length("payload").cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
        ).alias("own"),
    )
    payload_stats = store(payload_stats, "payloads")
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        payload_stats.where(~is_revisit)
        .select("record_id", "page_id", "own")
        .distinct()
    )
    responses = responses.toDF("refers_to_record", "refers_to", "theirs")
    revisits = join_summary(
        payload_stats.where(is_revisit), responses, "refers_to_record", "left"
    )
    non_revisits = payload_stats.where(~is_revisit).select(
        "page_id", "own.*", "record_type"
    )
    return non_revisits.unionByName(
        revisits.select("page_id", "theirs.*", "record_type", "refers_to"), True
    )


def _ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified path. Raise if it is not empty."""
    fs, fs_path = get_fs_and_path(spark, folder)
    fs.mkdirs(fs_path)
    if len(fs.listStatus(fs_path)):
        raise FileExistsError(f"{folder} is not empty")
    return fs.makeQualified(fs_path).toString()


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that distinguishes rows with the same ``page_id``.

    Only the duplicate rows are materialised, to keep their generated numbers stable.
    """
    dup_ids = df.groupBy(col("page_id").alias("repeated_id")).count().where("count > 1")
    dup_ids = store(dup_ids, "repeated-ids")
    same_id = expr("page_id <=> repeated_id")
    copies = df.join(dup_ids, same_id, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    return (
        df.join(dup_ids, same_id, "left_anti")
        .withColumn("copy", lit(0))
        .unionByName(store(copies, "copies"))
    )


def _record_id(digest: str, page_id: int | None, copy: int) -> str:
    """Build a deterministic record ID so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{copy}:{digest}').urn}>"


def _format_page_record(
    url: str | None,
    digest: str,
    original: dict | None,
    payload: bytes | None,
    date: str,
    **page_key: int | None,
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, **page_key),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(digest, **original) if is_revisit else None,
        "Page-ID": page_key["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
    )
    return format_record(fields, http_header + (payload or b""))


def _normalize_archive(path: str, target: str, level: int) -> dict:
    name = posixpath.basename(path)
    result = {"archive": name, "records": 0, "bytes": 0, "error": None}
    with (
        open_file(path) as source,
        gzip.GzipFile(fileobj=source) as decompressed,
        create_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
        create_file(f"{target}/{name}") as archive,
    ):
        try:
            while parsed_header := read_header(decompressed):
                header, fields = parsed_header
                length = _write_member(
                    chain([header], read_block(decompressed, fields), [BLANK_LINE]),
                    archive,
                    level,
                )
                entry = {
                    "archive": name,
                    "offset": result["bytes"],
                    "length": length,
                    **_extract_record_metadata(fields),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                result["records"] += 1
                result["bytes"] += length
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def _write_member(chunks: Iterator[bytes], archive: BinaryIO, level: int) -> int:
    """Append a gzip member and return its length. Nothing is appended unless all chunks can be read."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    member = [*map(compressor.compress, chunks), compressor.flush()]
    archive.writelines(member)
    return sum(map(len, member))


def _extract_record_metadata(fields: dict[str, str]) -> dict:
    column_to_header = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(header) for column, header in column_to_header.items()}


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = read_header(stream)
    block = b"".join(read_block(stream, fields))
    page_id = fields.get("page-id")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    expected_digest = fields.get("warc-payload-digest")
    return {
        **_extract_record_metadata(fields),
        "page_id": int(page_id) if page_id else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": expected_digest,
        "intact": (
            None
            if fields.get("warc-type") == "revisit"
            else verify_digest(payload, expected_digest)
        ),
        "payload": payload,
    }
