"""Normalise names and addresses into the fields used for blocking and feature computation.

Each output row depends only on its own input row, so normalisation also works on streaming DataFrames.
A null name or address produces null strings and empty arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    lit,
    sort_array,
)

from linkwright.defaults import MASTER_SOURCE
from linkwright.functions import text
from linkwright.session import spread
from linkwright.sources.scratch import materialize, materialize_bucketed

NAME_FIELDS = (
    "name_normalized_full",
    "name_normalized_core",
    "name_tokens",
    "name_has_devanagari",
    "name_legal_markers",
)
ADDRESS_FIELDS = ("addr_normalized_full", "addr_tokens", "addr_pin_candidates")
TOKEN_FIELDS = ("name_tokens", "addr_tokens")
TEXT_FIELDS = ("name_normalized_full", "name_normalized_core", "addr_normalized_full")


def normalize_names(
    records: DataFrame, markers: Sequence[str] = text.LEGAL_MARKERS
) -> DataFrame:
    """Add the ``NAME_FIELDS``. Legal markers are extracted from any position in the name."""
    known_markers = lit(list(markers))
    core_tokens = F.filter("_words", lambda word: ~array_contains(known_markers, word))
    legal_tokens = F.filter("_words", lambda word: array_contains(known_markers, word))
    return (
        records.withColumn("_words", text.tokenize_name("business_name"))
        .withColumn("_core", core_tokens)
        .withColumns(
            {
                "name_normalized_full": array_join("_words", " "),
                "name_normalized_core": array_join("_core", " "),
                "name_tokens": coalesce("_core", array()),
                "name_has_devanagari": text.has_devanagari("business_name"),
                "name_legal_markers": coalesce(sort_array(legal_tokens), array()),
            }
        )
        .drop("_words", "_core")
    )


def normalize_addresses(records: DataFrame) -> DataFrame:
    """Add the ``ADDRESS_FIELDS``."""
    postal_codes = F.filter("_tokens", text.is_postal_code)
    return (
        records.withColumn("_tokens", text.tokenize_address("business_address"))
        .withColumns(
            {
                "addr_normalized_full": array_join("_tokens", " "),
                "addr_tokens": coalesce("_tokens", array()),
                "addr_pin_candidates": coalesce(postal_codes, array()),
            }
        )
        .drop("_tokens")
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Add the normalised name and address fields, preserving all other columns."""
    return normalize_addresses(normalize_names(records))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Repartition by ``entity_id`` and drop duplicate rows. Duplicates share an id, so one shuffle is enough."""
    return spread(df, "entity_id").distinct()


def prepare_records(
    raw_records: DataFrame, fields: Sequence[str] = (*NAME_FIELDS, *ADDRESS_FIELDS)
) -> DataFrame:
    """Return deduplicated records with the given raw or normalised ``fields``, materialised for repeated reads."""
    normalized = normalize_records(deduplicate_rows(raw_records))
    return materialize(
        normalized.select("source", "entity_id", "country", *fields), "records"
    )


def prepare_for_features(raw_records: DataFrame) -> DataFrame:
    """Like ``prepare_records``, but bucketed by ``entity_id`` so that ``attach_records`` shuffles only the pairs.

    Spark cannot split skewed keys in a bucketed join, so use this with capped pairs, where each record has few pairs.
    """
    normalized = normalize_records(deduplicate_rows(raw_records))
    columns = "source", "entity_id", "country", *NAME_FIELDS, *ADDRESS_FIELDS
    return materialize_bucketed(normalized.select(*columns), ["entity_id"], "records")


def masters_of(records: DataFrame) -> DataFrame:
    return records.filter(col("source") == MASTER_SOURCE)


def noisy_of(records: DataFrame) -> DataFrame:
    return records.filter(col("source") != MASTER_SOURCE)


def split_record_sides(
    records: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into masters (``s1_id``, ``left_<column>``) and noisy records (``o_id``, ``right_<column>``)."""
    left = masters_of(records).selectExpr(
        "entity_id AS s1_id", *(f"{name} AS left_{name}" for name in columns)
    )
    right = noisy_of(records).selectExpr(
        "entity_id AS o_id", *(f"{name} AS right_{name}" for name in columns)
    )
    return left, right


def attach_records(
    pairs: DataFrame, records: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each pair to its two deduplicated records, adding ``left_<column>`` and ``right_<column>``.

    Masters are joined first: the pairs may be skewed towards one master, and the second join redistributes them.
    """
    left, right = split_record_sides(records, columns)
    return pairs.join(left, "s1_id", how).join(right, "o_id", how)
