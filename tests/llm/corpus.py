"""Small synthetic test corpora and reference tokenisation helpers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkwright.llm.tables import SCHEMAS
from linkwright.session import create_local_df

_SYLLABLES = (
    "an",
    "er",
    "in",
    "on",
    "re",
    "st",
    "th",
    "ble",
    "ing",
    "tion",
    "ña",
    "eau",
)
VOCABULARY = [first + second for first in _SYLLABLES for second in ("", *_SYLLABLES)]

# Covers null, empty and blank text, control characters, non-delimiting whitespace, non-ASCII text and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "nul\x00 nul \x00 \x1c",
    "no break thin space line separator ﻿mark",
    "ÉCOLE école İstanbul Kelvin नमस्ते 😀😀 😀",
    "x" * 5000 + " " + "x" * 4999 + "y",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "origin",
    "size",
    "statistics",
    "secrets",
    "copies",
    "set_key",
    "role",
    "kept",
    "dotted.name",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic sentences and lines from a small vocabulary with Zipf-like word frequencies."""
    rng = random.Random(str(seed))
    words = rng.choices(
        VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=num_words
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *(None, None, "en", "web")[len(row) :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"])


def make_labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, [(*row, 0) for row in rows], SCHEMAS["labels"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
