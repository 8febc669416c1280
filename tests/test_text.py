"""Tests for normalisation and string metrics against hand-computed cases and reference implementations."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkwright.kernels.strings import compare_strings
from linkwright.operators.normalize import (
    normalize_addresses,
    normalize_names,
    normalize_records,
)
from linkwright.session import create_local_df
from tests.brute_force import strings
from tests.comparison import assert_same_rows

# The names and addresses in this file are synthetic test data.
NAMES = [
    (
        "Café Müller & Sons, Pvt. Ltd.",
        "cafe muller and sons pvt ltd",
        "cafe muller and sons",
        ["ltd", "pvt"],
    ),
    ("O'Brien-Smith (DBA)", "o brien smith dba", "o brien smith", ["dba"]),
    ("L.L.C. Acme", "l l c acme", "l l c acme", []),
    ("Co Co Ltd", "co co ltd", "", ["co", "co", "ltd"]),
    ("Acme™ Inc", "acme inc", "acme", ["inc"]),
    ("Straße Øst", "stra e st", "stra e st", []),
    ("ﬁne Ａrt", "fine art", "fine art", []),
    ("शर्मा Traders", "शरमा traders", "शरमा traders", []),
    ("", "", "", []),
    (None, None, None, []),
]
ADDRESSES = [
    ("#12, M.G. Road, Pune 411001", "12 m g road pune 411001", ["411001"]),
    ("12-B Main St, 94105-1234", "12-b main st 94105-1234", []),
    ("1234 12345 1234567 12345", "1234 12345 1234567 12345", ["12345", "12345"]),
    ("दिल्ली ११०००१", "दिलली ११०००१", ["११०००१"]),
    ("№ 5 Rue d'Été", "No 5 rue d'ete", []),
    (None, None, []),
]


def measure(pairs):
    left, right = (pa.array(side, pa.string()) for side in zip(*pairs))
    return [
        column.to_pylist()
        for column in compare_strings(left, right, ("jaro_winkler", "distance"))
    ]


def test_normalize_names_matches_known_values(spark):
    names = normalize_names(
        create_local_df(spark, [case[:1] for case in NAMES], "business_name string")
    )
    assert_same_rows(names.drop("name_tokens", "name_has_devanagari"), NAMES)


def test_normalize_addresses_matches_known_values(spark):
    addresses = normalize_addresses(
        create_local_df(
            spark, [case[:1] for case in ADDRESSES], "business_address string"
        )
    )
    assert_same_rows(addresses.drop("addr_tokens"), ADDRESSES)


def test_unicode_folding_matches_python_for_assigned_characters(spark):
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x30000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "x".join(assigned_chars[start : start + 50])
        for start in range(0, len(assigned_chars), 50)
    ]
    texts += [digit * 5 for digit in assigned_chars if digit.isdecimal()]
    raw_df = create_local_df(
        spark,
        [(text, text) for text in texts],
        "business_name string, business_address string",
    )
    expected = [
        (text, text, *strings.name_fields(text), *strings.address_fields(text))
        for text in texts
    ]
    assert_same_rows(normalize_records(raw_df), expected)


@pytest.mark.parametrize(
    ("left", "right", "similarity", "distance"),
    [
        ("martha", "marhta", 0.961111, 2),
        ("dixon", "dicksonx", 0.813333, 4),
        ("abcxxxxx", "abcyyyyy", 0.583333, 5),
        ("abcdef", "bcadef", 17 / 18, 2),
        ("क", "ख", 0.822222, 1),
        ("राम", "ram", 0, 9),
        ("", "", 0, 0),
        ("", "a" * 200, 0, 200),
        (None, "a", None, None),
    ],
)
def test_string_metrics_match_known_values(left, right, similarity, distance):
    assert measure([(left, right)]) == [
        [pytest.approx(similarity, abs=1e-6)],
        [distance],
    ]


word_boundary_lengths = st.sampled_from(
    [0, 1, 2, 3, 7, 63, 64, 65, 127, 128, 129, 200, 300]
)
repetitive_texts = word_boundary_lengths.flatmap(
    lambda size: st.text("ab\0", min_size=size, max_size=size)
)
texts = st.none() | st.text(max_size=12) | repetitive_texts


@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=8))
@settings(max_examples=100, deadline=None, derandomize=True)
def test_string_metrics_match_reference_implementations(pairs):
    similarities, distances = measure(pairs)
    assert similarities == pytest.approx(
        [strings.jaro_winkler(*pair) for pair in pairs], abs=1e-12
    )
    assert distances == [
        None if None in pair else strings.levenshtein(*map(str.encode, pair))
        for pair in pairs
    ]
