"""Test WARC archives with exact round trips and by reading the files independently of the library."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import lit

from linkwright.llm import warc
from linkwright.llm.tables import SCHEMAS
from linkwright.llm.warc_format import create_file, format_record
from linkwright.session import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id not in (None, page_id)
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def read_indexed_records(archive):
    """Return the records listed in the sidecar index, asserting that they cover the entire file."""
    data = archive.read_bytes()
    entries = map(json.loads, archive.with_name(f"{archive.name}.idx").open())
    gzip_members = [
        data[entry["offset"] : entry["offset"] + entry["length"]] for entry in entries
    ]
    assert b"".join(gzip_members) == data
    return [gzip.decompress(member) for member in gzip_members]


def make_external_record(block):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: goes\r\n on\r\ncontent-length:%d"
        % len(block)
    )
    return b"\r\n\r\n".join([header, block, b""])


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    # Synthetic pages; one payload mimics a WARC record header.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        generate_text(1, 300_000),
    ]
    htmls += ["é" * 50, "x" * 99, None, "hot " * 40] * 3 + ["hot " * 40] * 20
    pages = [(50 - i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    pages += [pages[-1], pages[-2], (None, None, "é" * 50), (None, "", "y" * 200)]
    pages += [(None, "", "y" * 200), (99, "http://é/a b\r\nPage-ID: 7", "")]
    pages_df = create_local_df(spark, pages, SCHEMAS["pages"]).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    stream_dir = tmp_path / "one stream 100%"
    seekable_dir = tmp_path / "seekable"

    written_df = warc.write_archives(
        pages_df.repartition(3), str(stream_dir), datetime(2020, 1, 2, tzinfo=UTC)
    )
    normalized_df = warc.normalize_archives(spark, str(stream_dir), str(seekable_dir))
    assert_same_rows(
        normalized_df.filter("error IS NULL").select("archive", "records"), written_df
    )
    for (name,) in written_df.select("archive").collect():
        records = read_indexed_records(seekable_dir / name)
        assert b"".join(records) == gzip.decompress((stream_dir / name).read_bytes())
        assert all(
            b"\r\nWARC-Date: 2020-01-02T00:00:00Z\r\n" in record for record in records
        )

    records = warc.read_archives(spark, str(seekable_dir))
    assert_same_rows(warc.describe_payloads(records), expected_records(pages))
    assert records.select("record_id").distinct().count() == len(pages)
    expected = [
        (
            page_id,
            url or "about:blank",
            f"sha256:{digest}",
            b"" if record_type == "revisit" else (html or "").encode(),
        )
        for (page_id, url, html), (_, _, digest, record_type, _) in zip(
            pages, expected_records(pages)
        )
    ]
    actual = collect_rows(records.select("page_id", "url", "stated_digest", "payload"))
    assert_same_rows(
        [(page_id, unquote(url), *rest) for page_id, url, *rest in actual], expected
    )

    index_entry_df = warc.read_index(spark, str(seekable_dir)).filter(
        "url = 'http://example.org/3'"
    )
    assert_same_rows(
        warc.read_archives(spark, str(seekable_dir), index_entry_df).select("payload"),
        [(b"One",)],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(stream_dir))


def test_recovers_complete_records_from_external_and_corrupt_archives(spark, tmp_path):
    # The corruption is simulated.
    records = [
        make_external_record(block)
        for block in (b"", b"first\r\n\r\n", random.Random(1).randbytes(3_000_000))
    ]
    archive_bytes = b"".join(records)
    files = {
        "whole": (gzip.compress(archive_bytes, 1), 3, False),
        "cut-anywhere": (
            gzip.compress(archive_bytes[:30]) + gzip.compress(archive_bytes[30:], 1),
            3,
            False,
        ),
        "empty": (gzip.compress(b""), 0, False),
        "truncated": (gzip.compress(archive_bytes, 1)[:-1000], 2, True),
        "short-block": (gzip.compress(archive_bytes[:-1000], 1), 2, True),
        "stray-text": (gzip.compress(records[0] + b"not a record"), 1, True),
        "not-gzip": (b"plain", 0, True),
    }
    (tmp_path / "in").mkdir()
    for name, (content, *_) in files.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    normalized_df = warc.normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [(f"{name}.warc.gz", *rest) for name, (_, *rest) in files.items()]
    assert_same_rows(
        normalized_df.selectExpr("archive", "records", "error IS NOT NULL"), expected
    )
    assert all(
        read_indexed_records(tmp_path / "out" / name) == records[:count]
        for name, count, _ in expected
    )
    assert (
        warc.read_archives(spark, f"{tmp_path}/out")
        .filter("length(payload) = 9")
        .count()
        == 4
    )


def test_validates_payloads_against_stated_digests(spark, tmp_path):
    # One payload is deliberately altered to cause a digest mismatch.
    hex_digest = f"sha256:{hashlib.sha256(b'text').hexdigest()}"
    base32_digest = f"SHA1:{base64.b32encode(hashlib.sha1(b'text').digest()).decode()}"
    cases = [
        (hex_digest, b"text", True),
        (base32_digest, b"text", True),
        (hex_digest, b"next", False),
    ]
    cases += [(None, b"text", None), ("unheard-of:00", b"text", None)]
    stream = b"".join(
        format_record({"WARC-Payload-Digest": digest}, payload)
        for digest, payload, _ in cases
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(stream))
    warc.normalize_archives(spark, str(tmp_path), f"{tmp_path}/out")
    records = warc.read_archives(spark, f"{tmp_path}/out")
    assert_same_rows(records.select("stated_digest", "payload", "intact"), cases)
    with pytest.raises(Exception, match="a.warc.gz lacks its stated digest"):
        warc.describe_payloads(records)


def test_failed_write_leaves_no_visible_file_and_can_be_retried(tmp_path):
    path = f"file:{tmp_path}/part.warc.gz"
    with pytest.raises(InterruptedError), create_file(path) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))
    for content in (b"first", b"again"):
        with create_file(path) as stream:
            stream.write(content)
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"again"]
