"""Pure-Python reference implementations of string normalization, similarity, hashing and parsing."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Sequence
from functools import cache

# Tokens that indicate a company's legal form.
LEGAL_MARKERS = set(
    "co company corp corporation dba inc incorporated limited llc llp ltd plc private pvt".split()
)


def is_devanagari(character: str) -> bool:
    return 0x900 <= ord(character) <= 0x97F


def fold_text(text: str) -> list[str]:
    return [
        character
        for character in unicodedata.normalize("NFKD", text.lower())
        if unicodedata.combining(character) == 0
    ]


def name_fields(name: str | None) -> tuple:
    if name is None:
        return None, None, [], False, []
    normalized_chars = (
        (
            " and "
            if c == "&"
            else c if "a" <= c <= "z" or "0" <= c <= "9" or is_devanagari(c) else " "
        )
        for c in fold_text(name)
    )
    words = "".join(normalized_chars).split()
    core = [word for word in words if word not in LEGAL_MARKERS]
    markers = sorted(word for word in words if word in LEGAL_MARKERS)
    return " ".join(words), " ".join(core), core, any(map(is_devanagari, name)), markers


def address_fields(address: str | None) -> tuple:
    if address is None:
        return None, [], []
    tokens = "".join(
        " " if character in ".,#" else character for character in fold_text(address)
    ).split()
    return (
        " ".join(tokens),
        tokens,
        [token for token in tokens if token.isdecimal() and len(token) in (5, 6)],
    )


def grams(text: str, size: int) -> list[str]:
    return [text[start : start + size] for start in range(len(text) - size + 1)]


def jaccard(left: Sequence | set, right: Sequence | set) -> float:
    return len(set(left) & set(right)) / max(len(set(left) | set(right)), 1)


@cache
def levenshtein(left: str | bytes, right: str | bytes) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
        prev_row = row
    return prev_row[-1]


def edit_similarity(
    left: str | None, right: str | None, by_bytes: bool = True
) -> float | None:
    if left is None or right is None:
        return None
    distance = (
        levenshtein(left.encode(), right.encode())
        if by_bytes
        else levenshtein(left, right)
    )
    return 1 - distance / max(len(left), len(right), 1)


@cache
def jaro_winkler(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    a, b = left.encode(), right.encode()
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched_indices, matched_bytes = set(), []
    for i, byte in enumerate(a):
        for j in range(max(i - match_window, 0), min(i + match_window + 1, len(b))):
            if b[j] == byte and j not in matched_indices:
                matched_indices.add(j)
                matched_bytes.append(byte)
                break
    if not matched_indices:
        return 0.0
    m = len(matched_indices)
    transpositions = (
        sum(byte != b[j] for byte, j in zip(matched_bytes, sorted(matched_indices)))
        // 2
    )
    jaro = (m / len(a) + m / len(b) + (m - transpositions) / m) / 3
    prefix_length = max(
        size for size in range(min(len(a), len(b), 4) + 1) if a[:size] == b[:size]
    )
    return jaro + prefix_length * 0.1 * (1 - jaro) if jaro > 0.7 else jaro


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def hash_bucket(text: str) -> int:
    return int(md5(text)[:8], 16) % 100


def split_line(line: str) -> list[str | None] | None:
    """Split a tab-separated line into fields, or return ``None`` if its quoting is malformed."""
    fields, remaining = [], line + "\t"
    while remaining:
        if remaining.startswith('"'):
            quoted = re.match(r'"((?:[^"]|"")*)"\t', remaining)
            if not quoted:
                return None
            field = quoted[1].replace('""', '"')
            remaining = remaining[quoted.end() :]
        else:
            literal, remaining = remaining.split("\t", 1)
            field = literal or None
        fields.append(field)
    return fields
