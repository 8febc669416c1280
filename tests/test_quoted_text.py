"""Tests for parallel parsing of files with multiline quoted fields. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from linkwright.sources.tsv import read_tsv
from tests.comparison import assert_same_rows

# Values that could be mistaken for a record boundary when a split starts mid-file.
EDGE_CASE_FIELDS = [
    "\n",
    "\n\n",
    '"',
    '"\n"',
    '\t"\n',
    "x\ty\nz\tw\n",
    '""\t""\n',
    "\r\n",
    "\r",
    "é🛒",
    "\uffff",
    "plain",
]


def session_with_split_size(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", size)
    return session


def to_tsv_text(rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def scan_raw_fields(text, state="start"):
    """Scan character by character and return the raw fields and whether the last has an unclosed quote."""
    fields = [""]
    for character in text:
        if character == "\t" and state != "inside":
            fields, state = [*fields, ""], "start"
            continue
        fields[-1] += character
        if character == '"':
            state = {
                "start": "inside",
                "inside": "shut",
                "shut": "inside",
                "plain": "plain",
            }[state]
        elif state != "inside":
            state = "plain"
    return fields, state == "inside"


def unquote_field(field):
    is_quoted = (
        len(field) > 1
        and field[0] == field[-1] == '"'
        and '"' not in field[1:-1].replace('""', "")
    )
    return (
        field[1:-1].replace('""', '"').encode() if is_quoted else field.encode() or None
    )


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    (tmp_path / "t.tsv").write_bytes(b'a\tb\nx\xff\t"\xc3\ny"\n')
    assert_same_rows(read_tsv(spark, str(tmp_path), ["a"]), [("x\ufffd", "\ufffd\ny")])


def test_splitting_after_every_line_matches_single_task_read(spark, tmp_path):
    padding = "-" * 50
    rows = [
        ("first\nheader", "second"),
        *((field, "x") for field in EDGE_CASE_FIELDS[:7]),
    ]
    text = to_tsv_text(
        [
            (first.replace("\n", f"{padding}\n"), second + padding)
            for first, second in rows
        ]
    )
    text += f'a 5" nail\t"left open{padding}\nand shut"\n'
    (tmp_path / "t.tsv").write_bytes(text.encode())
    assert min(map(len, text.splitlines()[:-1])) >= len(padding)
    single_task_df = spark.read.csv(
        str(tmp_path), sep="\t", escape='"', header=True, multiLine=True
    )
    parallel_df = read_tsv(
        session_with_split_size(spark, len(padding)), str(tmp_path), []
    )
    assert parallel_df.columns == single_task_df.columns
    assert_same_rows(parallel_df, single_task_df)


@pytest.mark.parametrize(
    ("size", "line_end"), [(701, "\n"), (997, "\r\n"), (10**6, "\n")]
)
def test_multi_file_read_is_independent_of_split_size(spark, tmp_path, size, line_end):
    rng = random.Random(size)
    session = session_with_split_size(spark, size)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        tuple(
            "".join(rng.choices(EDGE_CASE_FIELDS, k=rng.randint(1, 5)))
            for _ in range(3)
        )
        for _ in range(300)
    ]
    texts = [
        to_tsv_text([("a", "b", "c"), *part], line_end)
        for part in (rows[:150], rows[150:250], rows[250:])
    ]
    (tmp_path / "1.tsv").write_bytes((texts[0] + line_end).encode())
    (tmp_path / "2.tsv").write_bytes(texts[1].removesuffix(line_end).encode())
    (tmp_path / "3.tsv.gz").write_bytes(gzip.compress(texts[2].encode()))
    parsed = read_tsv(session, str(tmp_path), ["a"])
    # The second scan must reuse the first scan's split boundaries, even though Spark would now choose different ones.
    session.conf.set("spark.sql.files.maxPartitionBytes", size // 3)
    assert_same_rows(parsed, rows)


@pytest.mark.parametrize(
    ("ending", "size", "complaint"),
    [
        ('1\t"open\n', 60, "inside a quoted"),
        ('1\t"open\n', 999, "inside a quoted"),
        ("1\t2\t3\n", 999, "the fields"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, ending, size, complaint):
    (tmp_path / "t.tsv").write_text("a\tb\n" + "1\t2\n" * 30 + ending)
    with pytest.raises(Exception, match=complaint):
        read_tsv(session_with_split_size(spark, size), str(tmp_path), ["a"]).collect()
