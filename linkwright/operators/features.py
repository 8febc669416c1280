"""Pairwise features for the matching models.

``source`` and the two flags record a pair's provenance. ``_jw_`` features are Jaro-Winkler similarities,
``_lev_sim`` edit similarities and ``_tok_jaccard`` token-set Jaccard similarities; a *core* name excludes legal
markers. ``pin_match`` and ``legal_marker_match`` are 1 if the records share a postal code or a marker. A null
name or address makes that field's string and length features null, and its set features 0.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, expr, when

from linkwright.defaults import MASTER_SOURCE, PAIR_KEYS
from linkwright.functions.similarity import (
    Comparison,
    character_distance,
    compare_bytes,
    edit_similarity,
    jaccard,
)
from linkwright.kernels.overlaps import shared_counts
from linkwright.kernels.strings import compare_strings
from linkwright.operators.blocking import FLAGS, token_overlaps
from linkwright.operators.normalize import TOKEN_FIELDS, attach_records
from linkwright.operators.pair_bundles import compute_in_bundles
from linkwright.operators.record_tiles import attach_in_tiles

# The model's inputs, in order.
FEATURES = (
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
)

# Maps each normalised text column to its string metrics and their output columns.
_STRING_METRICS = {
    "name_normalized_full": {"jaro_winkler": "name_jw_full"},
    "name_normalized_core": {
        "jaro_winkler": "name_jw_core",
        "distance": "name_distance",
    },
    "addr_normalized_full": {
        "jaro_winkler": "addr_jw_full",
        "distance": "addr_distance",
    },
}
_EDIT_DISTANCE_FIELDS = {"name": "name_normalized_core", "addr": "addr_normalized_full"}
_MATCH_FEATURE_FIELDS = {
    "pin_match": "addr_pin_candidates",
    "legal_marker_match": "name_legal_markers",
}

# Minimum size of the noisy records at which pairs are shuffled in bundles. Bundling costs two extra Python passes.
LEAST_BUNDLED_BYTES = 64 << 20


def _left_right_columns(field: str) -> tuple[str, str]:
    return f"left_{field}", f"right_{field}"


def _with_string_metrics(joined: DataFrame, *metrics: str) -> DataFrame:
    comparisons = [
        Comparison(*_left_right_columns(text_col), requested)
        for text_col, output_cols in _STRING_METRICS.items()
        if (
            requested := {
                metric: output_cols[metric]
                for metric in metrics
                if metric in output_cols
            }
        )
    ]
    return joined.withColumn("_measures", compare_bytes(comparisons)).select(
        *joined.columns, "_measures.*"
    )


def jaro_winkler_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute Jaro-Winkler similarity of full names, core names and addresses for pairs of known records."""
    with_metrics = _with_string_metrics(
        attach_records(pairs, records, list(_STRING_METRICS)), "jaro_winkler"
    )
    return with_metrics.select(
        *PAIR_KEYS, "name_jw_full", "name_jw_core", "addr_jw_full"
    )


def edit_similarity_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute byte-level and character-level edit similarity of core names and addresses."""
    byte_features, char_features = [], []
    for field, text_col in _EDIT_DISTANCE_FIELDS.items():
        pair_cols = _left_right_columns(text_col)
        distance_col = f"{field}_distance"
        byte_features.append(
            edit_similarity(*pair_cols, col(distance_col)).alias(f"{field}_lev_sim")
        )
        char_features.append(
            edit_similarity(
                *pair_cols, character_distance(*pair_cols, distance_col)
            ).alias(f"{field}_lev_sim_char")
        )
    with_metrics = _with_string_metrics(
        attach_records(pairs, records, list(_EDIT_DISTANCE_FIELDS.values())), "distance"
    )
    return with_metrics.select(*PAIR_KEYS, *byte_features, *char_features)


def _with_agreement_features(
    pairs: DataFrame, records: DataFrame, attach_fn: Callable = attach_records
) -> DataFrame:
    """Join pairs to both records and add the features that need no string metric.

    Ranked candidates already have token overlap columns, which avoids joining the token arrays.
    """
    with_sizes = records.selectExpr(
        "*",
        *(
            f"size(array_distinct({field}_tokens)) AS {field}_size"
            for field in _EDIT_DISTANCE_FIELDS
        ),
    )
    joined = attach_fn(
        pairs,
        with_sizes,
        [
            *_STRING_METRICS,
            *TOKEN_FIELDS,
            *_MATCH_FEATURE_FIELDS.values(),
            "name_size",
            "addr_size",
        ],
    )
    if "name_ov" not in pairs.columns:
        joined = joined.withColumns(token_overlaps())
    return joined.select(
        "*",
        *(
            jaccard(f"{field}_ov", *_left_right_columns(f"{field}_size")).alias(
                f"{field}_tok_jaccard"
            )
            for field in _EDIT_DISTANCE_FIELDS
        ),
        *(
            arrays_overlap(*_left_right_columns(array_col)).cast("int").alias(name)
            for name, array_col in _MATCH_FEATURE_FIELDS.items()
        ),
        expr(
            "bigint(abs(length(left_name_normalized_core) - length(right_name_normalized_core))) AS name_len_diff"
        ),
    )


def agreement_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute token overlap, Jaccard similarity, postal code and legal marker matches, and name length difference."""
    overlap_cols = ["name_ov", "addr_ov", "name_tok_jaccard", "addr_tok_jaccard"]
    return _with_agreement_features(pairs, records).select(
        *PAIR_KEYS, *overlap_cols, "pin_match", "legal_marker_match", "name_len_diff"
    )


def _estimate_record_bytes() -> Column:
    """Estimate a record's size in a join: fixed overhead plus its string bytes, doubled to account for its arrays."""
    return expr(f"240 + 2 * octet_length(concat_ws('', {', '.join(_STRING_METRICS)}))")


def _compute_batch_features(
    pairs: pa.Table, left: pa.Table, right: pa.Table
) -> dict[str, pa.Array]:
    """Compute the record comparison features for an Arrow batch of pairs, matching ``_compute_features_by_row``."""
    features = {}
    for text_col, output_cols in _STRING_METRICS.items():
        texts = (side[text_col].combine_chunks() for side in (left, right))
        features.update(
            zip(output_cols.values(), compare_strings(*texts, tuple(output_cols)))
        )
    for field, text_col in _EDIT_DISTANCE_FIELDS.items():
        lengths = [pc.utf8_length(side[text_col]) for side in (left, right)]
        max_length = pc.max_element_wise(*lengths, 1)
        features[f"{field}_lev_sim"] = pc.subtract(
            1.0, pc.divide(features[f"{field}_distance"], max_length)
        )
        features[f"{field}_len_diff"] = pc.abs(pc.subtract(*lengths))
        if f"{field}_ov" in pairs.column_names:
            overlap = pairs[f"{field}_ov"].to_numpy()
        else:
            overlap = shared_counts(left[f"{field}_tokens"], right[f"{field}_tokens"])
        sizes = left[f"{field}_size"].to_numpy() + right[f"{field}_size"].to_numpy()
        features[f"{field}_tok_jaccard"] = pa.array(
            overlap / np.maximum(sizes - overlap, 1)
        )
    return features | {
        name: pa.array(shared_counts(left[array_col], right[array_col]) > 0)
        for name, array_col in _MATCH_FEATURE_FIELDS.items()
    }


def _compute_features_by_row(
    pairs: DataFrame, records: DataFrame, keep: tuple[str, ...], attach_fn: Callable
) -> DataFrame:
    with_metrics = _with_string_metrics(
        _with_agreement_features(pairs, records, attach_fn), "jaro_winkler", "distance"
    )
    for field, text_col in _EDIT_DISTANCE_FIELDS.items():
        with_metrics = with_metrics.withColumn(
            f"{field}_lev_sim",
            edit_similarity(*_left_right_columns(text_col), col(f"{field}_distance")),
        )
    return with_metrics.select(*PAIR_KEYS, *FEATURES, *keep)


def _compute_features_by_bundle(
    pairs: DataFrame, records: DataFrame, keep: tuple[str, ...], sizes: list[int]
) -> DataFrame:
    overlap_cols = [
        f"{field}_ov" for field in _EDIT_DISTANCE_FIELDS if "name_ov" in pairs.columns
    ]
    array_cols = [
        *_MATCH_FEATURE_FIELDS.values(),
        *(() if overlap_cols else TOKEN_FIELDS),
    ]
    projected_records = records.selectExpr(
        "source",
        "entity_id",
        *_STRING_METRICS,
        *(f"array_distinct({name}) AS {name}" for name in array_cols),
        *(
            f"size(array_distinct({field}_tokens)) AS {field}_size"
            for field in _EDIT_DISTANCE_FIELDS
        ),
    )
    schema = _compute_features_by_row(
        pairs, records, keep, attach_records
    ).schema.toNullable()
    projected_pairs = pairs.select(
        *dict.fromkeys([*PAIR_KEYS, "source", *FLAGS, *overlap_cols, *keep])
    )
    return compute_in_bundles(
        projected_pairs, projected_records, sizes, _compute_batch_features, schema
    )


def pair_features(
    pairs: DataFrame, records: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ids, ``FEATURES`` and ``keep`` columns for each candidate pair."""
    side_filters = col("source") == MASTER_SOURCE, col("source") != MASTER_SOURCE
    sizes = [
        size or 0
        for size in records.agg(
            *(
                F.sum(when(predicate, _estimate_record_bytes()))
                for predicate in side_filters
            )
        ).first()
    ]
    if sizes[1] >= LEAST_BUNDLED_BYTES:
        return _compute_features_by_bundle(pairs, records, keep, sizes)
    return _compute_features_by_row(
        pairs, records, keep, partial(attach_in_tiles, size=sizes[1])
    )
