"""Sorted-neighbourhood and n-gram blocking for the concatenated words and typos that token blocking misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    length,
    lit,
    replace,
    when,
)

from linkwright.defaults import (
    MASTER_SOURCE,
    MAX_TOKEN_FREQUENCY,
    NOISY_SOURCES,
    PAIR_KEYS,
    TOP_CANDIDATES,
)
from linkwright.functions.text import character_ngrams
from linkwright.kernels.ranking import NAME_TAG
from linkwright.operators.normalize import masters_of, noisy_of
from linkwright.operators.ordered import with_row_number
from linkwright.operators.token_index import (
    as_documents,
    as_terms,
    build_plain_index,
    search_index,
    term_frequencies,
)
from linkwright.sources.scratch import materialize

NEIGHBOURHOOD_RADIUS = 10
NGRAM_SIZE = 5


def _name_without_spaces() -> Column:
    return replace("name_normalized_core", lit(" "))


def sorted_neighbourhood(
    records: DataFrame, radius: int = NEIGHBOURHOOD_RADIUS
) -> DataFrame:
    """Return master-noisy pairs at most ``radius`` positions apart in name order, per noisy source and country."""
    unit_keys = ["source", "country"]
    is_master = col("source") == MASTER_SOURCE
    keyed = records.select(
        explode(
            when(is_master, lit(list(NOISY_SOURCES))).otherwise(array("source"))
        ).alias("source"),
        "country",
        _name_without_spaces().alias("key"),
        "entity_id",
        is_master.alias("is_master"),
    ).filter("country IS NOT NULL AND key != ''")
    ranked = with_row_number(keyed, unit_keys, ["key", "entity_id"])

    # A master's neighbours span at most two position buckets, which turns the range join into an equi-join.
    bucket_size = 2 * radius
    masters = ranked.filter("is_master").selectExpr(
        *unit_keys,
        "entity_id AS s1_id",
        "position AS centre",
        f"explode(sequence((position - {radius}) DIV {bucket_size}, (position + {radius}) DIV {bucket_size})) AS stretch",
    )
    noisy = ranked.filter("NOT is_master").selectExpr(
        *unit_keys,
        "entity_id AS o_id",
        "position",
        f"position DIV {bucket_size} AS stretch",
    )
    return (
        masters.join(noisy, [*unit_keys, "stretch"])
        .selectExpr(*PAIR_KEYS, "source", "int(abs(position - centre)) AS distance")
        .filter(col("distance") <= radius)
    )


def ngram_candidates(
    records: DataFrame,
    size: int = NGRAM_SIZE,
    max_frequency: int = MAX_TOKEN_FREQUENCY,
    top_k: int = TOP_CANDIDATES,
) -> DataFrame:
    """Return the ``top_k`` candidates per master record and source, ranked by number of shared rare name n-grams."""
    name = _name_without_spaces()
    ngrams = (
        when(length(name) >= size, array_distinct(character_ngrams(name, size)))
        .when(name != "", array(name))
        .otherwise(array())
    )
    documents = as_documents(records, as_terms(ngrams, NAME_TAG))
    frequent_terms = term_frequencies(documents).filter(col("freq") > max_frequency)
    index = materialize(build_plain_index(noisy_of(documents), frequent_terms), "index")
    return search_index(masters_of(documents), index, top_k).selectExpr(
        "owner_id AS s1_id",
        "partner_id AS o_id",
        "source",
        "name_ov AS shared_grams",
        "pair_rank",
    )
