"""WARC 1.1 (ISO 28500) record serialisation and parsing, and executor-side file I/O."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

BLANK_LINE = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 24


class MalformedArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null ``fields`` and setting ``Content-Length`` from ``block``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or ``None`` at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedArchiveError("a record does not start with a version line")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise MalformedArchiveError("a header does not end")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    field_parts = (line.partition(":") for line in unfolded.split("\n")[1:-2])
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in field_parts}
    if not fields.get("content-length", "").isdecimal():
        raise MalformedArchiveError("a record has no length")
    return bytes(header), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of at most ``CHUNK_BYTES``."""
    remaining = int(fields["content-length"])
    while remaining:
        chunk = stream.read(min(remaining, CHUNK_BYTES))
        if not chunk:
            raise MalformedArchiveError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def verify_digest(payload: bytes, expected_digest: str | None) -> bool | None:
    """Check ``payload`` against an ``algorithm:value`` digest encoded in hex or Base32.

    Returns ``None`` if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    digest = hashlib.new(algorithm, payload, usedforsecurity=False).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (with a scheme, not percent-encoded) to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks never expose partial files."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)
