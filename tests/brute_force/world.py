"""In-memory reference dataset: the input tables and the intermediate results shared by the reference queries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, namedtuple
from collections.abc import Callable, Iterable
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force.strings import (
    address_fields,
    hash_bucket,
    edit_similarity,
    jaccard,
    jaro_winkler,
    name_fields,
)

Record = namedtuple(
    "Record",
    "source id name address country full core words devanagari markers place tokens codes",
)
Pair = namedtuple("Pair", "left right by_name by_address name_ov addr_ov")

# Model features, in input order.
FEATURES = [
    "source",
    "by_name_token",
    "by_addr_token",
    "name_jw_full",
    "name_jw_core",
    "name_lev_sim",
    "name_tok_jaccard",
    "addr_jw_full",
    "addr_lev_sim",
    "addr_tok_jaccard",
    "pin_match",
    "legal_marker_match",
    "name_len_diff",
]

# Candidate thresholds for entity-level evaluation.
ENTITY_GRID = [
    0.5,
    0.6,
    0.7,
    0.75,
    0.8,
    0.85,
    0.88,
    0.9,
    0.92,
    0.93,
    0.94,
    0.95,
    0.96,
    0.97,
    0.98,
    0.99,
]


def grouped(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def ratio(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def mean(values: Iterable[float]) -> float | None:
    values = list(values)
    return ratio(math.fsum(values), len(values))


def log_loss(predictions: Iterable[tuple[float, int]]) -> float | None:
    return mean(
        -math.log(max(proba if label else 1 - proba, 1e-15))
        for proba, label in predictions
    )


def average_precision(predictions: list[tuple[float, int]]) -> float | None:
    scores, labels = np.array(predictions).reshape(-1, 2).T
    return mean(float(labels[scores >= score].mean()) for score in scores[labels == 1])


def f05(true_positives: int, num_predicted: int, num_actual: int) -> float:
    return (
        1.25 * true_positives / (0.25 * num_actual + num_predicted)
        if num_predicted or num_actual
        else 1.0
    )


def best_threshold(scores: dict[float, float]) -> float:
    return min(scores, key=lambda threshold: (-round(scores[threshold], 9), threshold))


def source_of(record_id: str | None) -> int | None:
    return {"S2-": 2, "S3-": 3}.get((record_id or "")[:3])


def in_training(master_id: str) -> bool:
    return hash_bucket(f"split:{master_id}") < 85


def make_record(
    source: int,
    record_id: str,
    name: str | None,
    address: str | None,
    country: str | None,
) -> Record:
    return Record(
        source,
        record_id,
        name,
        address,
        country,
        *name_fields(name),
        *address_fields(address),
    )


def get_blocking_keys(record: Record) -> list[tuple]:
    if record.country is None:
        return []
    tokens_by_field = {"name": record.words, "address": record.tokens}
    return [
        (record.country, field, token)
        for field, tokens in tokens_by_field.items()
        for token in tokens
    ]


def frequencies(records: Iterable[Record]) -> Counter:
    return Counter(key for record in records for key in get_blocking_keys(record))


def rank_candidate_pairs(
    left_records: list[Record],
    right_records: list[Record],
    key_counts: Counter,
    cap: int = 500,
) -> Iterable[list[Pair]]:
    """Yield each left record's candidate pairs, best first, ignoring blocking keys with a frequency above ``cap``."""
    blocking_index = defaultdict(list)
    for right in right_records:
        for key in get_blocking_keys(right):
            if key_counts[key] <= cap:
                blocking_index[key].append(right)
    for left in left_records:
        candidates, matched_fields = {}, defaultdict(set)
        for key in set(get_blocking_keys(left)):
            for right in blocking_index.get(key, ()):
                candidates[right.id] = right
                matched_fields[right.id].add(key[1])
        pairs = [
            Pair(
                left,
                right,
                int("name" in matched_fields[right.id]),
                int("address" in matched_fields[right.id]),
                len(set(left.words) & set(right.words)),
                len(set(left.tokens) & set(right.tokens)),
            )
            for right in candidates.values()
        ]
        yield sorted(
            pairs,
            key=lambda pair: (
                -pair.by_name - pair.by_address,
                -pair.name_ov - pair.addr_ov,
                pair.right.id,
            ),
        )


def compute_features(
    left: Record, right: Record, by_name: int, by_address: int
) -> tuple:
    return (
        right.source,
        by_name,
        by_address,
        jaro_winkler(left.full, right.full),
        jaro_winkler(left.core, right.core),
        edit_similarity(left.core, right.core),
        jaccard(left.words, right.words),
        jaro_winkler(left.place, right.place),
        edit_similarity(left.place, right.place),
        jaccard(left.tokens, right.tokens),
        int(jaccard(left.codes, right.codes) > 0),
        int(jaccard(left.markers, right.markers) > 0),
        (
            None
            if None in (left.core, right.core)
            else abs(len(left.core) - len(right.core))
        ),
    )


def predict_log_odds(nodes: list, features: np.ndarray | list) -> np.ndarray:
    """Return each feature row's log-odds by summing its leaf values over all trees. Nulls are NaN or ``None``."""
    matrix = (
        np.array(features, np.float64)
        .reshape(-1, len(FEATURES))
        .astype(np.float32)
        .astype(np.float64)
    )
    nodes_by_id = {node.node_id: node for node in nodes}
    log_odds = np.zeros(len(matrix))
    stack = [(node, np.arange(len(matrix))) for node in nodes if node.is_root]
    while stack:
        node, rows = stack.pop()
        if node.is_leaf:
            log_odds[rows] += node.leaf_value
        else:
            values = matrix[rows, FEATURES.index(node.split_feature)]
            low_mask = np.where(
                np.isnan(values), node.null_goes_low, values <= node.split_value
            )
            stack += [
                (nodes_by_id[node.low_node], rows[low_mask]),
                (nodes_by_id[node.high_node], rows[~low_mask]),
            ]
    return log_odds


class World:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    @cache
    def table(self, name: str) -> list:
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**values) for values in table.to_pylist()]

    @cache
    def rows(self, split: str, source: int) -> list[Record]:
        return [
            make_record(source, *row) for row in self.table(f"{split}_source{source}")
        ]

    @cache
    def records(self, *sources: int, split: str = "train") -> list[Record]:
        return list(
            {
                record.id: record
                for source in sources
                for record in self.rows(split, source)
            }.values()
        )

    @cached_property
    def masters(self) -> dict[str, Record]:
        return {record.id: record for record in self.records(1)}

    @cached_property
    def noisy(self) -> dict[str, Record]:
        return {record.id: record for record in self.records(2, 3)}

    def known(self, pairs: Iterable[tuple[str, str]]) -> list[tuple[Record, Record]]:
        return [
            (self.masters[a], self.noisy[b])
            for a, b in pairs
            if a in self.masters and b in self.noisy
        ]

    @cached_property
    def truth(self) -> Counter:
        """Count the occurrences of each ground-truth pair in the match lists."""
        rows = self.table("train_ground_truth")
        pairs = (
            (master_id, match_id.strip(" "))
            for master_id, ids in rows
            for match_id in (ids or "").split(",")
        )
        return Counter(pair for pair in pairs if pair[1])

    def truth_of(self, source: int) -> list[tuple[str, str]]:
        return [pair for pair in self.truth if source_of(pair[1]) == source]

    @cached_property
    def logged(self) -> dict[tuple[str, str], float]:
        rows = sorted(
            (row for row in self.table("score_log") if row.proba is not None),
            key=lambda row: row.proba,
        )
        return {(row.s1_id, row.o_id): row.proba for row in rows}

    @cached_property
    def matches(self) -> dict[tuple[str, str], float]:
        return {pair: proba for pair, proba in self.logged.items() if proba >= 0.8}

    def ranked(
        self, source: int, split: str = "train", cap: int = 500
    ) -> Iterable[list[Pair]]:
        masters = self.records(1, split=split)
        noisy = self.records(source, split=split)
        return rank_candidate_pairs(masters, noisy, frequencies(masters + noisy), cap)

    @cache
    def capped(self, split: str) -> dict[tuple[str, str], tuple[Pair, int]]:
        return {
            (pair.left.id, pair.right.id): (pair, rank)
            for source in (2, 3)
            for pairs in self.ranked(source, split)
            for rank, pair in enumerate(pairs[:40], 1)
        }

    @cache
    def features(self, split: str) -> dict[tuple[str, str], tuple]:
        return {
            ids: compute_features(*pair[:4])
            for ids, (pair, _) in self.capped(split).items()
        }

    def probabilities(self, features: np.ndarray | list) -> list[float]:
        return (
            1 / (1 + np.exp(-predict_log_odds(self.table("matcher_nodes"), features)))
        ).tolist()

    @cache
    def scored(self, split: str) -> dict[tuple[str, str], float]:
        return dict(
            zip(
                self.features(split),
                self.probabilities(list(self.features(split).values())),
            )
        )

    @cached_property
    def valid_changes(self) -> list:
        """Return the valid change events, deduplicated and in chronological order."""
        feed = set(self.table("record_feed"))
        valid_rows = (
            row
            for row in feed
            if source_of(row.entity_id)
            and row.change_kind in ("upsert", "delete")
            and row.changed_at
        )
        return sorted(valid_rows, key=lambda row: (row.changed_at, row.change_id))

    @cached_property
    def latest_changes(self) -> dict:
        return {change.entity_id: change for change in self.valid_changes}

    @cached_property
    def merged(self) -> list[Record]:
        unchanged = [
            record
            for record in self.noisy.values()
            if record.id not in self.latest_changes
        ]
        return unchanged + [
            record_of(change)
            for change in self.latest_changes.values()
            if change.change_kind == "upsert"
        ]


def record_of(change: tuple) -> Record:
    return make_record(
        source_of(change.entity_id),
        change.entity_id,
        change.business_name,
        change.business_address,
        change.country,
    )
