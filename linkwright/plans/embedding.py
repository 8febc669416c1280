"""Embedding-based candidate generation as a persisted, resumable stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkwright.defaults import NOISY_SOURCES, PAIR_KEYS, UNIT_KEYS
from linkwright.operators.fingerprints import linkable_units, filter_records_by_units
from linkwright.operators.neighbours import (
    NeighbourSearch,
    approximate_neighbours,
    pool_of,
    queries_of,
)
from linkwright.plans.reporting import log_rows
from linkwright.plans.workspace import Workspace
from linkwright.session import spread
from linkwright.sources.scratch import materialize, materialize_small
from linkwright.sources.stages import UnitStore


class Encoder(Protocol):
    """Adds a unit-length ``embedding`` of ``business_name`` to records. ``fingerprint`` changes with the weights."""

    fingerprint: str

    def __call__(self, records: DataFrame) -> DataFrame: ...


def build_name_vectors(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Deduplicate ``rows``, add the name ``embedding`` and materialise the result so each record is encoded once."""
    key_columns = ["source", "entity_id", "country"]
    distinct_records = spread(
        rows.select(*key_columns, "business_name").distinct(), "entity_id"
    )
    return materialize(
        encoder(distinct_records).select(*key_columns, "embedding"), "vectors"
    )


def neighbour_units(
    rows: DataFrame, encoder: Encoder, search: NeighbourSearch
) -> DataFrame:
    """Return the work units of ``rows``, fingerprinted by their business names, the encoder and the search config."""
    return materialize_small(
        linkable_units(rows, ["business_name"], encoder.fingerprint, search), "units"
    )


def store_neighbours(
    workspace: Workspace,
    split: str,
    units: DataFrame,
    get_vectors: Callable[[], DataFrame],
    search: NeighbourSearch,
    sources: Sequence[int] = NOISY_SOURCES,
) -> UnitStore:
    """Find and store neighbours for pending ``neighbour_units``. ``get_vectors`` is called only if there are any."""

    def compute_neighbours(pending_units: DataFrame) -> DataFrame:
        queries, pool = (
            select_side(get_vectors()).join(pending_units, UNIT_KEYS, "left_semi")
            for select_side in (queries_of, pool_of)
        )
        return approximate_neighbours(queries, pool, search).drop("neighbour_rank")

    store = workspace.neighbours(split)
    store.complete(units, compute_neighbours, sources)
    log_rows(f"{split} embedding candidates", store.ledger())
    return store


def embed_candidates(
    workspace: Workspace,
    split: str,
    encoder: Encoder,
    sources: Sequence[int] = NOISY_SOURCES,
    search: NeighbourSearch = NeighbourSearch(),
    rows: DataFrame | None = None,
) -> DataFrame:
    """Store each master record's nearest neighbours by name, computing only incomplete or changed units.

    Names come from ``rows`` if given, otherwise from the stored normalised sources, all of which must exist.
    """
    rows = rows or workspace.rows(split, sources)
    is_requested_source = col("source").isin(*sources)
    units = neighbour_units(rows, encoder, search).filter(is_requested_source)

    @cache
    def get_vectors() -> DataFrame:
        return build_name_vectors(
            filter_records_by_units(rows, workspace.neighbours(split).pending(units)),
            encoder,
        )

    neighbours = store_neighbours(
        workspace, split, units, get_vectors, search, sources
    ).read()
    return neighbours.filter(is_requested_source).select(
        *PAIR_KEYS, *UNIT_KEYS, "embed_score"
    )
