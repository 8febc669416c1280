"""Token blocking evaluation: comparison cost, recall and missed-pair diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from linkwright.defaults import NOISY_SOURCES, PAIR_KEYS
from linkwright.operators.blocking import (
    Blocking,
    summarize_master_blocks,
    count_candidates,
    top_candidates,
)
from linkwright.operators.normalize import attach_records, masters_of
from linkwright.operators.profiles import country_blocks
from linkwright.operators.token_index import (
    BLOCK_KEY,
    as_documents,
    field_and_token,
    record_terms,
    term_frequencies,
)
from linkwright.operators.truth import (
    count_labelled,
    flag_pairs,
    filter_true_candidates,
)
from linkwright.session import create_local_df, union_by_name
from linkwright.sources.scratch import materialize

FREQUENCY_CAPS = (50, 100, 250, 500, 1000)
CAP_SIZES = (1, 2, 5, 10, 20, 40, 80)

# HyperLogLog sketches with 2^12 registers are near-exact for a few hundred IDs and within about 1% beyond that.
SKETCH_PRECISION = 12


def _totals_per_source(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum every column by ``source``. Noisy sources with no rows get zeros."""
    sources = create_local_df(
        dfs[0].sparkSession, [[source] for source in NOISY_SOURCES], "source int"
    )
    combined = union_by_name([sources, *dfs])
    return combined.groupBy("source").agg(
        *(
            F.expr(f"zeroifnull(sum(bigint({name}))) AS {name}")
            for name in combined.columns[1:]
        )
    )


def _build_recall_curve(
    totals: DataFrame, param_name: str, values: Sequence[int], costs: Sequence[str]
) -> DataFrame:
    """Unpivot the ``<cost>_<value>`` and ``found_<value>`` columns to one row per value and add recall."""
    points = ", ".join(
        f"struct({value} AS {param_name}, {', '.join(f'{name}_{value} AS {name}' for name in (*costs, 'found'))})"
        for value in values
    )
    return totals.selectExpr(
        "source", "true_pairs", f"inline(array({points}))"
    ).selectExpr(
        "source",
        param_name,
        *costs,
        "true_pairs",
        "found",
        "try_divide(found, true_pairs) AS recall",
    )


def trace_true_pairs(
    true_pairs: DataFrame, records: DataFrame, blocking: Blocking = Blocking()
) -> DataFrame:
    """Check which blocking stages each true pair passes, using its two records instead of generating candidates.

    Adds ``is_known``, ``same_country``, ``rarest`` (the lowest frequency of a token that the records
    share in their country, null if none) and ``is_candidate``.
    """
    pairs = attach_records(
        true_pairs.filter("source IS NOT NULL"),
        records.withColumn("terms", record_terms()),
        ["source", "country", "terms"],
        "left",
    )
    shared_terms = pairs.selectExpr(
        *PAIR_KEYS,
        "source",
        "left_source IS NOT NULL AND right_source <=> source AS is_known",
        "(left_country = right_country) IS TRUE AS same_country",
        "left_country AS country",
        "explode_outer(if(left_country = right_country, array_intersect(left_terms, right_terms), NULL)) AS term",
    )
    return (
        shared_terms.join(term_frequencies(as_documents(records)), BLOCK_KEY, "left")
        .groupBy(*PAIR_KEYS, "source", "is_known", "same_country")
        .agg(
            F.min("freq").alias("rarest"),
            (count_if(blocking.is_usable()) > 0).alias("is_candidate"),
        )
    )


def blocking_recall(
    true_pairs: DataFrame,
    records: DataFrame,
    capped: DataFrame,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """Compute true pair counts and recall per source, after blocking and after the top-k cap.

    ``capped`` is a subset of the candidates from ``blocking``, so only true pairs missing from it are traced.
    """
    flagged = flag_pairs(
        true_pairs.filter("source IS NOT NULL"),
        filter_true_candidates(capped, true_pairs),
        "in_capped",
    )
    flagged = materialize(flagged, "true-pairs")
    traced = trace_true_pairs(
        flagged.filter("in_capped = 0").drop("in_capped"), records, blocking
    )
    totals = _totals_per_source(
        flagged.selectExpr(
            "source", "1 AS true_pairs", "in_capped AS in_blocking", "in_capped"
        ),
        traced.selectExpr("source", "int(is_candidate) AS in_blocking"),
    )
    return totals.selectExpr(
        "*",
        "try_divide(100 * in_blocking, true_pairs) AS blocking_pct",
        "try_divide(100 * in_capped, true_pairs) AS capped_pct",
    )


def find_missed_pairs(true_pairs: DataFrame, capped: DataFrame) -> DataFrame:
    """Return the true pairs from noisy sources that are missing from the capped candidates."""
    return true_pairs.filter("source IS NOT NULL").join(
        filter_true_candidates(capped, true_pairs), PAIR_KEYS, "left_anti"
    )


def explain_missed_pairs(
    true_pairs: DataFrame,
    records: DataFrame,
    capped: DataFrame,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """Return the missed pairs, with a ``reason`` identifying the first stage that dropped each one."""
    reason = """CASE
        WHEN NOT is_known THEN 'unknown_id'
        WHEN NOT same_country THEN 'country'
        WHEN rarest IS NULL THEN 'no_shared_token'
        WHEN NOT is_candidate THEN 'frequent_tokens'
        ELSE 'cut_by_cap' END AS reason"""
    return trace_true_pairs(
        find_missed_pairs(true_pairs, capped), records, blocking
    ).selectExpr(*PAIR_KEYS, "source", reason)


def estimate_blocking_cost(
    records: DataFrame, blocking: Blocking = Blocking()
) -> DataFrame:
    """Count blocking comparisons per source, country and field, with and without the frequency cap.

    Counts that overflow a 64-bit integer are null.
    """
    tokens = term_frequencies(as_documents(records)).select(
        "source",
        "country",
        *field_and_token(),
        blocking.is_usable().alias("usable"),
        F.expr(
            "CAST(left_holders AS decimal(15)) * CAST(right_holders AS decimal(15)) AS block"
        ),
    )
    return tokens.groupBy("source", "country", "field").agg(
        F.expr("count(*) AS tokens"),
        F.expr("count_if(NOT usable) AS dropped_tokens"),
        F.expr("try_cast(sum(if(usable, block, 0)) AS bigint) AS capped_comparisons"),
        F.expr("try_cast(sum(block) AS bigint) AS uncapped_comparisons"),
        F.expr("min_by(token, struct(-block, token)) AS largest_token"),
        F.expr("try_cast(max(block) AS bigint) AS largest_block"),
    )


def frequency_cap_sweep(
    true_pairs: DataFrame, records: DataFrame, caps: Sequence[int] = FREQUENCY_CAPS
) -> DataFrame:
    """Compute exact candidate counts and recall for each frequency cap in a single blocking pass."""
    max_cap_config = Blocking(max(caps), max(caps))
    counts = count_candidates(records, max_cap_config)
    totals = _totals_per_source(
        counts.selectExpr(
            "source",
            *(
                f"if(rarest <= {cap}, pairs, 0) AS candidate_pairs_{cap}"
                for cap in caps
            ),
        ),
        trace_true_pairs(true_pairs, records).selectExpr(
            "source",
            "1 AS true_pairs",
            *(f"rarest <= {cap} AS found_{cap}" for cap in caps),
        ),
    )
    return _build_recall_curve(totals, "max_freq", caps, ["candidate_pairs"])


def top_k_recall_curve(
    true_pairs: DataFrame,
    records: DataFrame,
    sizes: Sequence[int] = CAP_SIZES,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """Compute candidate counts and recall for each per-record top-k cap in ``sizes``."""
    # A record's candidate list is truncated at k if and only if it has a pair of rank k + 1.
    ranked = top_candidates(records, replace(blocking, top_k=max(sizes) + 1))
    per_rank = count_labelled(ranked, true_pairs, ["source", "pair_rank"])
    metric_exprs = [
        expr
        for k in sizes
        for expr in (
            f"if(pair_rank <= {k}, pairs, 0) AS candidate_pairs_{k}",
            f"if(pair_rank = {k + 1}, pairs, 0) AS entities_cut_{k}",
            f"if(pair_rank <= {k}, hits, 0) AS found_{k}",
        )
    ]
    totals = _totals_per_source(
        per_rank.selectExpr("source", *metric_exprs),
        true_pairs.filter("source IS NOT NULL").selectExpr("source", "1 AS true_pairs"),
    )
    return _build_recall_curve(totals, "k", sizes, ["candidate_pairs", "entities_cut"])


def quality_by_country(
    true_pairs: DataFrame, records: DataFrame, capped: DataFrame
) -> DataFrame:
    """Compute recall, precision (``purity``) and reduction ratio of ``capped`` per source and master country."""
    group_keys = ["source", "country"]
    per_master = count_labelled(capped, true_pairs, [*group_keys, "s1_id"])
    candidate_counts = per_master.groupBy(group_keys).agg(
        F.sum("pairs").alias("candidate_pairs"),
        count("*").alias("served"),
        F.sum("hits").alias("found"),
    )
    countries = masters_of(records).selectExpr("entity_id AS s1_id", "country")
    true_pair_counts = (
        true_pairs.join(countries, "s1_id")
        .groupBy(group_keys)
        .agg(count("*").alias("true_pairs"))
    )
    return (
        country_blocks(records)
        .filter("left_records > 0")
        .join(candidate_counts, group_keys, "left")
        .join(true_pair_counts, group_keys, "left")
        .fillna(0)
        .selectExpr(
            *group_keys,
            "candidate_pairs",
            "left_records - served AS entities_without",
            "true_pairs",
            "found",
            "try_divide(found, true_pairs) AS recall",
            "try_divide(found, candidate_pairs) AS purity",
            "1 - try_divide(candidate_pairs, double(left_records) * right_records) AS reduction",
        )
    )


def estimate_candidate_counts(
    records: DataFrame, blocking: Blocking = Blocking()
) -> DataFrame:
    """Estimate distinct candidate counts per source before and after the top-k cap, without generating pairs.

    Each block's IDs are summarised in a HyperLogLog sketch. The union of a master record's sketches
    estimates its number of distinct candidates.
    """
    blocks = summarize_master_blocks(
        records, blocking, hll_sketch_agg("entity_id", SKETCH_PRECISION).alias("sketch")
    )
    candidate_counts = blocks.groupBy("s1_id", "source").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("raw_pairs")
    )
    return _totals_per_source(
        masters_of(records).select(
            explode(lit(list(NOISY_SOURCES))).alias("source"),
            lit(1).alias("left_records"),
        ),
        candidate_counts.selectExpr(
            "source", "raw_pairs", f"least(raw_pairs, {blocking.top_k}) AS capped_pairs"
        ),
    )
