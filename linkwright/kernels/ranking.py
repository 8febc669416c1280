"""Rank or count the candidate matches (partners) of one shard's records (owners), using posting lists from Spark."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkwright.kernels.arrays import spans, start_offsets

# A term is a token prefixed with its field tag, so a name token never matches an address token.
NAME_TAG = "n"
ADDRESS_TAG = "a"

# Prefixed to a record id to form the key of a list that holds only that record's frequent terms.
WORDY_TAG = "w"

# Posting entries expanded per batch, chosen to keep the working arrays in the CPU cache.
ENTRIES_PER_STEP = 1 << 15

_NAME, _ADDRESS = 1, 2
_LOW_32_MASK = (1 << 32) - 1

RANKED_SCHEMA = pa.schema(
    [
        ("owner_id", pa.string()),
        ("partner_id", pa.string()),
        ("source", pa.int32()),
        ("country", pa.string()),
        *(
            (name, pa.int32())
            for name in (
                "by_name_token",
                "by_addr_token",
                "name_ov",
                "addr_ov",
                "pair_rank",
            )
        ),
    ]
)

PAIR_COUNTS_SCHEMA = pa.schema(
    [("source", pa.int32()), ("rarest", pa.int64()), ("pairs", pa.int64())]
)


class _Partners:
    """The records in a shard's posting lists, indexed in id order so that the lower id wins ties."""

    def __init__(self, blocks: pa.Table):
        entries = pc.list_flatten(blocks["ids"]).combine_chunks().dictionary_encode()
        id_order = pc.sort_indices(entries.dictionary).to_numpy()
        self.ids = entries.dictionary.take(id_order)
        self.of_entry = np.argsort(id_order)[entries.indices.to_numpy()]

        # Parse one entry per record; any entry that includes its frequent terms will do.
        lines = pc.list_flatten(pc.split_pattern(blocks["frequent"], "\n"))
        non_empty_idx = np.flatnonzero(pc.binary_length(lines).to_numpy())
        entry_by_record = np.empty(len(self.ids), np.int64)
        entry_by_record[self.of_entry] = np.arange(len(entries))
        entry_by_record[self.of_entry[non_empty_idx]] = non_empty_idx
        term_lists = pc.split_pattern(lines.take(entry_by_record), " ")
        frequent = pc.list_flatten(term_lists).combine_chunks().dictionary_encode()
        self.vocabulary = frequent.dictionary
        self.frequent_terms = frequent.indices.to_numpy()
        self.frequent_sizes = pc.list_value_length(term_lists).to_numpy()
        self.frequent_starts = start_offsets(self.frequent_sizes)


class _Terms(NamedTuple):
    """Parallel arrays with one element per (owner, term), sorted by owner."""

    owner: np.ndarray
    field: np.ndarray
    list_start: np.ndarray
    list_size: np.ndarray
    vocabulary_place: np.ndarray


def _lookup_terms(
    owners: pa.RecordBatch, blocks: pa.Table, partners: _Partners
) -> _Terms:
    """Look up each term's posting list range (empty if it has none) and its index in the frequent-term vocabulary."""
    terms = owners["terms"].flatten()
    owner = pc.list_parent_indices(owners["terms"]).to_numpy()
    field = np.where(pc.starts_with(terms, NAME_TAG), _NAME, _ADDRESS)
    owner_keys = pc.binary_join_element_wise(terms, owners["country"].take(owner), " ")
    block_keys = pc.binary_join_element_wise(
        blocks["term"], blocks["country"], " "
    ).combine_chunks()
    block_idx = pc.index_in(owner_keys, block_keys).fill_null(len(blocks)).to_numpy()
    sizes = np.append(pc.list_value_length(blocks["ids"]).to_numpy(), 0)
    vocabulary_idx = (
        pc.index_in(terms, partners.vocabulary)
        .fill_null(len(partners.vocabulary))
        .to_numpy()
    )
    return _Terms(
        owner, field, start_offsets(sizes)[block_idx], sizes[block_idx], vocabulary_idx
    )


def _batch_terms(terms: _Terms, partners: _Partners) -> Iterator[_Terms]:
    """Batch terms by owner, limiting each batch's posting entries and the size of its frequent-term lookup table."""
    load = np.bincount(terms.owner, terms.list_size) + len(partners.vocabulary) / 64
    batch_idx = (start_offsets(load) // ENTRIES_PER_STEP)[terms.owner]
    for rows in np.split(
        np.arange(len(batch_idx)), np.flatnonzero(np.diff(batch_idx)) + 1
    ):
        if terms.list_size[rows].any():
            yield _Terms(*(column[rows] for column in terms))


def _count_by_field(
    pair_idx: np.ndarray, field: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Return per-pair counts in two rows, one for names and one for addresses. Field 0 is ignored."""
    return (
        np.bincount(pair_idx * 3 + field, minlength=3 * num_pairs).reshape(-1, 3).T[1:]
    )


def _shared_rare_terms(
    terms: _Terms, partners: _Partners
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the owner and partner indices of the sorted distinct pairs, and their shared rare term counts by field."""
    # Pack owner, partner and field into one integer so that a single sort groups them.
    partner = partners.of_entry[spans(terms.list_start, terms.list_size)]
    hits = np.sort(
        np.repeat(terms.owner << 34 | terms.field, terms.list_size) | partner << 2
    )
    is_new_pair = np.diff(hits >> 2, prepend=-1) > 0
    pairs = hits[is_new_pair] >> 2
    return (
        pairs >> 32,
        pairs & _LOW_32_MASK,
        _count_by_field(np.cumsum(is_new_pair) - 1, hits & 3, len(pairs)),
    )


def _shared_frequent_terms(
    terms: _Terms, partners: _Partners, owner: np.ndarray, partner: np.ndarray
) -> np.ndarray:
    """Count each pair's shared frequent terms by field. They are not blocking keys but still count as overlap."""
    first_owner = terms.owner[0]
    width = len(partners.vocabulary) + 1
    field_lookup = np.zeros((terms.owner[-1] - first_owner + 1) * width, np.uint8)
    field_lookup[(terms.owner - first_owner) * width + terms.vocabulary_place] = (
        terms.field
    )
    counts = partners.frequent_sizes[partner]
    partner_terms = partners.frequent_terms[
        spans(partners.frequent_starts[partner], counts)
    ]
    fields = field_lookup[
        np.repeat((owner - first_owner) * width, counts) + partner_terms
    ]
    return _count_by_field(np.repeat(np.arange(len(owner)), counts), fields, len(owner))


def _rank_pairs(
    owner: np.ndarray, flags: np.ndarray, overlap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the pairs by owner and rank, and the rank at each sorted position.

    The input must be sorted by owner and partner.
    """
    score = overlap[0] + overlap[1]
    position = np.arange(len(owner))
    score += (flags[0] & flags[1]) * score.max()
    order = np.sort((owner * score.max() - score) << 32 | position) & _LOW_32_MASK
    return order, position - start_offsets(np.bincount(owner))[owner] + 1


def _rank_source(
    owners: pa.RecordBatch, blocks: pa.Table, top_k: int | None
) -> Iterator[pa.RecordBatch]:
    partners = _Partners(blocks)
    for terms in _batch_terms(_lookup_terms(owners, blocks, partners), partners):
        owner, partner, rare_overlap = _shared_rare_terms(terms, partners)
        flags = rare_overlap > 0
        overlap = rare_overlap + _shared_frequent_terms(terms, partners, owner, partner)
        order, rank = _rank_pairs(owner - owner[0], flags, overlap)
        if top_k is not None:
            order = order[rank <= top_k]
            rank = rank[rank <= top_k]
        columns = [
            owners["entity_id"].take(owner[order]),
            partners.ids.take(partner[order]),
            pa.repeat(blocks["source"][0], len(order)),
            owners["country"].take(owner[order]),
            *np.vstack([flags[:, order], overlap[:, order], rank]).astype(
                np.int32, order="C"
            ),
        ]
        yield pa.record_batch(columns, RANKED_SCHEMA)


def rank_partners(
    owners: pa.Table,
    blocks: pa.Table,
    top_k: int | None,
    predicate: pc.Expression | None,
) -> pa.Table:
    """Rank each owner's partners per source: blocked on both fields first, then most shared terms, then lowest id."""
    results = [RANKED_SCHEMA.empty_table()]
    for owner_batch, source in product(
        owners.combine_chunks().to_batches(), pc.unique(blocks["source"])
    ):
        for batch in _rank_source(
            owner_batch, blocks.filter(pc.equal(blocks["source"], source)), top_k
        ):
            ranked = pa.Table.from_batches([batch])
            results.append(ranked if predicate is None else ranked.filter(predicate))
    return pa.concat_tables(results)


def _count_source(owners: pa.RecordBatch, blocks: pa.Table) -> pa.RecordBatch:
    partners = _Partners(blocks)
    frequencies, freq_idx = np.unique(blocks["freq"].to_numpy(), return_inverse=True)
    freq_idx_by_entry = np.repeat(
        freq_idx, pc.list_value_length(blocks["ids"]).to_numpy()
    )
    freq_bits = len(frequencies).bit_length()
    counts = np.zeros(len(frequencies), np.int64)
    for terms in _batch_terms(_lookup_terms(owners, blocks, partners), partners):
        entries = spans(terms.list_start, terms.list_size)
        pair_keys = (
            np.repeat(terms.owner * len(partners.ids), terms.list_size)
            + partners.of_entry[entries]
        )
        hits = np.sort(pair_keys << freq_bits | freq_idx_by_entry[entries])
        min_freq_idx = (
            hits[np.diff(hits >> freq_bits, prepend=-1) > 0] & (1 << freq_bits) - 1
        )
        counts += np.bincount(min_freq_idx, minlength=len(counts))
    return pa.record_batch(
        [pa.repeat(blocks["source"][0], len(counts)), frequencies, counts],
        PAIR_COUNTS_SCHEMA,
    )


def count_partners(owners: pa.Table, blocks: pa.Table) -> pa.Table:
    """Count distinct ``pairs`` by source and ``rarest``, the lowest ``freq`` among a pair's shared posting lists."""
    groups = product(owners.combine_chunks().to_batches(), pc.unique(blocks["source"]))
    counts = [
        _count_source(batch, blocks.filter(pc.equal(blocks["source"], source)))
        for batch, source in groups
    ]
    return pa.Table.from_batches(counts, PAIR_COUNTS_SCHEMA)
