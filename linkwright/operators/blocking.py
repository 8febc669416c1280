"""Token blocking: candidate pairs are records in the same country that share a rare name or address token.

``records`` always means the union of distinct normalised records from all sources, tagged with ``source``.
Token frequency is counted over the master list plus one noisy source, so each source is blocked
independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, row_number, when

from linkwright.defaults import (
    MAX_TOKEN_FREQUENCY,
    NOISY_SOURCES,
    PAIR_KEYS,
    TOP_CANDIDATES,
)
from linkwright.functions.similarity import shared_count
from linkwright.kernels.ranking import PAIR_COUNTS_SCHEMA, count_partners
from linkwright.operators.normalize import attach_records, masters_of, noisy_of
from linkwright.operators.token_index import (
    BLOCK_KEY,
    as_documents,
    as_plain_index,
    build_index,
    field_and_token,
    map_shards,
    is_name_term,
    search_index,
    postings,
    store_index,
    term_frequencies,
)
from linkwright.session import join_summary, spread
from linkwright.sources.scratch import materialize

FLAGS = ["by_name_token", "by_addr_token"]
CANDIDATE_COLUMNS = [*PAIR_KEYS, "source", *FLAGS]
RANKED_COLUMNS = [*CANDIDATE_COLUMNS, "name_ov", "addr_ov", "pair_rank"]

# Without a top-k cap, every posting can become an output row of its shard, so it gets a higher load weight.
LOAD_PER_KEPT_PAIR = 4


@dataclass(frozen=True)
class Blocking:
    """Frequency caps for name and address tokens, and the number of candidates to keep."""

    max_name_frequency: int = MAX_TOKEN_FREQUENCY
    max_address_frequency: int = MAX_TOKEN_FREQUENCY
    top_k: int = TOP_CANDIDATES

    def is_usable(self) -> Column:
        """Return a predicate for the ``term_frequencies`` rows that are within their field's frequency cap."""
        return col("freq") <= when(is_name_term(), self.max_name_frequency).otherwise(
            self.max_address_frequency
        )


def token_frequencies(records: DataFrame, blocking: Blocking = Blocking()) -> DataFrame:
    """Count token occurrences per noisy source, country and field, and flag the tokens usable for blocking."""
    return term_frequencies(as_documents(records)).select(
        "source",
        "country",
        *field_and_token(),
        "left_count",
        "right_count",
        "freq",
        blocking.is_usable().alias("usable"),
    )


def usable_blocks(documents: DataFrame, blocking: Blocking) -> DataFrame:
    """Return the usable terms that occur in both master and noisy records, with their ``freq``."""
    shared_terms = term_frequencies(documents).filter(
        "left_count > 0 AND right_count > 0"
    )
    return shared_terms.filter(blocking.is_usable()).select(*BLOCK_KEY, "freq")


def summarize_master_blocks(
    records: DataFrame, blocking: Blocking, agg_expr: Column
) -> DataFrame:
    """Return one row per master record (``s1_id``) and usable block, with ``agg_expr`` over its noisy records."""
    documents = as_documents(records)
    return _join_masters(documents, _aggregate_blocks(documents, blocking, agg_expr))


def _aggregate_blocks(
    documents: DataFrame, blocking: Blocking, agg_expr: Column
) -> DataFrame:
    noisy_postings = postings(noisy_of(documents)).join(
        usable_blocks(documents, blocking), BLOCK_KEY
    )
    return (
        spread(noisy_postings, "term", "country")
        .groupBy(*BLOCK_KEY, "freq")
        .agg(agg_expr)
    )


def _build_id_lists(documents: DataFrame, blocking: Blocking) -> DataFrame:
    """Materialise the usable blocks with their ``freq`` and noisy ``ids``. The frequency cap bounds the list size."""
    return materialize(
        _aggregate_blocks(documents, blocking, collect_list("entity_id").alias("ids")),
        "id-lists",
    )


def count_candidates(records: DataFrame, blocking: Blocking) -> DataFrame:
    """Return partial counts of distinct candidate ``pairs`` by source and ``rarest`` shared token frequency."""
    documents = as_documents(records)
    return map_shards(
        masters_of(documents),
        as_plain_index(_build_id_lists(documents, blocking)),
        count_partners,
        PAIR_COUNTS_SCHEMA,
    )


def _join_masters(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    master_postings = postings(masters_of(documents)).selectExpr(
        "entity_id AS s1_id", "country", "term"
    )
    return join_summary(master_postings, blocks, ["term", "country"])


def index_noisy_records(
    records: DataFrame,
    blocking: Blocking = Blocking(),
    sources: Sequence[int] = NOISY_SOURCES,
) -> DataFrame:
    """Build and store an inverted index of the usable tokens in ``sources``, for both blocking and top-k search."""
    documents = as_documents(records)
    frequent_terms = term_frequencies(documents, sources).filter(~blocking.is_usable())
    return store_index(
        build_index(documents.filter(col("source").isin(*sources)), frequent_terms)
    )


def token_candidates(
    records: DataFrame, blocking: Blocking = Blocking(), index: DataFrame | None = None
) -> DataFrame:
    """Return all pairs that share a usable token, with flags showing which fields matched.

    Pass ``index`` to reuse the output of ``index_noisy_records``.
    """
    documents = as_documents(records)
    posting_lists = (index or _build_id_lists(documents, blocking)).select(
        *BLOCK_KEY, "ids"
    )
    pairs = search_index(
        masters_of(documents), as_plain_index(posting_lists, LOAD_PER_KEPT_PAIR), None
    )
    return pairs.withColumnsRenamed({"owner_id": "s1_id", "partner_id": "o_id"}).select(
        *CANDIDATE_COLUMNS, "country"
    )


def top_candidates(
    records: DataFrame,
    blocking: Blocking = Blocking(),
    masters: DataFrame | None = None,
    sources: Sequence[int] = NOISY_SOURCES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_k`` token candidates per master record and source, with their overlaps and rank.

    Equivalent to ``cap_candidates(token_candidates(...))``, but shuffles posting lists instead of pairs.
    ``masters`` selects the master records to query; frequencies are always computed over all ``records``.
    """
    index = index or index_noisy_records(records, blocking, sources)
    queries = as_documents(masters or masters_of(records))
    ranked = search_index(queries, index, blocking.top_k).withColumnsRenamed(
        {"owner_id": "s1_id", "partner_id": "o_id"}
    )
    return ranked.select(*RANKED_COLUMNS, "country")


def token_overlaps() -> dict[str, Column]:
    """Return per-field expressions counting a pair's distinct shared tokens, including frequent ones.

    The token lists of both records must already be joined to the pair.
    """
    return {
        f"{field}_ov": shared_count(f"left_{field}_tokens", f"right_{field}_tokens")
        for field in ("name", "addr")
    }


def cap_candidates(
    pairs: DataFrame, records: DataFrame, top_k: int = TOP_CANDIDATES
) -> DataFrame:
    """Keep the ``top_k`` pairs per master record and source, ranked by flag count, then overlap, then lowest ID."""
    window = Window.partitionBy("s1_id", "source").orderBy(
        expr("by_name_token + by_addr_token").desc(),
        expr("name_ov + addr_ov").desc(),
        "o_id",
    )
    return (
        attach_records(pairs, records, ["name_tokens", "addr_tokens"])
        .withColumns(token_overlaps())
        .withColumn("pair_rank", row_number().over(window))
        .filter(col("pair_rank") <= top_k)
        .select(*RANKED_COLUMNS, "country")
    )
