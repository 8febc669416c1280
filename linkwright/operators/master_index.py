"""Index master records to look up candidates for incoming records and detect duplicate masters."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, least, split

from linkwright.defaults import MAX_TOKEN_FREQUENCY, TOP_CANDIDATES
from linkwright.functions.similarity import jaccard
from linkwright.operators.blocking import RANKED_COLUMNS
from linkwright.operators.token_index import (
    as_documents,
    build_index,
    find_frequent_terms,
    search_index,
)
from linkwright.sources.scratch import materialize

DUPLICATE_JACCARD = 0.5


def index_masters(
    masters: DataFrame, max_frequency: int = MAX_TOKEN_FREQUENCY
) -> DataFrame:
    """Build an inverted index of the tokens that are rare among the normalised master records."""
    documents = as_documents(masters)
    return build_index(documents, find_frequent_terms(documents, max_frequency))


def candidates_for_changes(
    upserts: DataFrame, index: DataFrame, top_k: int = TOP_CANDIDATES
) -> DataFrame:
    """Return the ``top_k`` master records for each distinct normalised upsert, ranked as in batch blocking."""
    # A record may change more than once in a batch, so each version is looked up under its own composite id.
    versions = upserts.withColumn(
        "entity_id", concat_ws(" ", "change_id", "source", "entity_id")
    )
    id_parts = split("owner_id", " ", 3)
    return (
        search_index(as_documents(versions), index, top_k)
        .withColumnRenamed("partner_id", "s1_id")
        .withColumns(
            {
                "change_id": id_parts[0].cast("long"),
                "source": id_parts[1].cast("int"),
                "o_id": id_parts[2],
            }
        )
        .select("change_id", *RANKED_COLUMNS)
    )


def find_master_duplicates(
    masters: DataFrame, min_jaccard: float = DUPLICATE_JACCARD
) -> DataFrame:
    """Find pairs of master records that share a rare token and meet ``min_jaccard`` on both name and address tokens."""
    pair_filter = (
        (pc.field("owner_id") < pc.field("partner_id"))
        & (pc.field("name_ov") > 0)
        & (pc.field("addr_ov") > 0)
    )
    pairs = search_index(
        as_documents(masters),
        materialize(index_masters(masters), "index"),
        None,
        pair_filter,
    )
    pairs = pairs.withColumnsRenamed(
        {"owner_id": "first_id", "partner_id": "second_id"}
    )
    fields = ("name", "addr")
    for side in ("first", "second"):
        size_exprs = [
            f"size(array_distinct({field}_tokens)) AS {side}_{field}"
            for field in fields
        ]
        pairs = pairs.join(
            masters.selectExpr(f"entity_id AS {side}_id", *size_exprs), f"{side}_id"
        )
    scores = {
        f"{field}_tok_jaccard": jaccard(
            f"{field}_ov", f"first_{field}", f"second_{field}"
        )
        for field in fields
    }
    return (
        pairs.withColumns(scores)
        .filter(least(*scores) >= min_jaccard)
        .select("first_id", "second_id", "country", *scores)
    )
