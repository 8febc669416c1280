"""Text expressions for names and addresses. All of them run in the JVM."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    when,
)

# Words that state a company's legal form rather than its name.
LEGAL_MARKERS = (
    "co",
    "company",
    "corp",
    "corporation",
    "dba",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "ltd",
    "plc",
    "private",
    "pvt",
)

# Regex patterns for a Devanagari character, a name token and an address token.
DEVANAGARI = r"[\x{0900}-\x{097F}]"
NAME_WORD = r"[a-z0-9\x{0900}-\x{097F}]+"
ADDRESS_TOKEN = r"(?U)[^\s\x1c-\x1f.,#]+"

# All combining characters and all digits lie in the first two Unicode planes.
_CODE_POINTS = range(0x20000)


@cache
def _character_class(holds: Callable[[str], object]) -> str:
    """Build a regex character class from a predicate, for Unicode properties that Java lacks or only partly supports."""
    runs = groupby(map(chr, _CODE_POINTS), key=lambda character: bool(holds(character)))
    spans = [list(run) for is_member, run in runs if is_member]
    return "[" + "".join(f"{span[0]}-{span[-1]}" for span in spans) + "]"


def is_ascii(text: Column | str) -> Column:
    return octet_length(text) == length(text)


def normalize_text(text: Column | str) -> Column:
    """Lowercase, decompose (NFKD) and drop combining characters. Devanagari vowel signs are preserved.

    Spark has no decomposition function, so non-ASCII text is passed to its bundled ICU library.
    """
    lowered = lower(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lowered, lit(True)
    )
    combining_pattern = r"(?=\P{ASCII})" + _character_class(unicodedata.combining)
    return when(
        ~is_ascii(text), regexp_replace(decomposed, combining_pattern, "")
    ).otherwise(lowered)


def tokenize_name(name: Column | str) -> Column:
    """Return a name's normalised tokens in order, replacing ``&`` with ``and``; null for a null name."""
    return regexp_extract_all(
        replace(normalize_text(name), lit("&"), lit(" and ")), lit(NAME_WORD), 0
    )


def tokenize_address(address: Column | str) -> Column:
    """Return an address's normalised tokens in order; null for a null address."""
    return regexp_extract_all(normalize_text(address), lit(ADDRESS_TOKEN), 0)


def is_postal_code(token: Column) -> Column:
    """Check whether a token is exactly five or six decimal digits, in any script."""
    return token.rlike(rf"\A(?![a-z]){_character_class(str.isdecimal)}{{5,6}}\z")


def has_devanagari(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(DEVANAGARI)), lit(False))


def pad_text(text: Column | str) -> Column:
    """Pad the text with a space on each side so that n-grams capture its boundaries."""
    return concat(lit(" "), text, lit(" "))


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return all n-grams of ``size`` code points in order, including duplicates."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
