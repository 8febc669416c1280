"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, the cumulative sum of expected copies, shifted by one random offset, gives each document an
interval, and the document is sampled once per integer in that interval. Documents are sorted by size, so
the sample is stratified by size and a source misses its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from linkwright.llm.expressions import evaluate_once, text_or_empty, word_count
from linkwright.llm.tables import store
from linkwright.operators.ordered import with_running_totals, with_row_number

# Expected copies are summed in fixed point (units of 2 ** -24), so results do not depend on summation order.
_FRACTION_BITS = 24


@dataclass(frozen=True)
class MixSettings:
    """The mix targets ``share`` times the corpus word count, with each source used at most ``max_repeats`` times."""

    share: float = 1.5
    max_repeats: int = 2
    seed: int = 0


def cycled_weights(
    documents: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = store(documents.select("source").distinct(), "sources")
    cycle_idx = (col("position") - 1) % len(cycle)
    weight = lit([float(weight) for weight in cycle])[cycle_idx]
    return with_row_number(sources, [], [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def source_targets(
    sources: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``; it is 0 unless the weight is positive.

    Words beyond a source's capacity are redistributed by weight (water-filling). Sources saturate in order of capacity
    per weight, so the final words per weight is the maximum over sources, assuming all earlier ones are saturated.
    """
    sources = sources.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    sources = store(
        sources.withColumn("room", col("source_size") * settings.max_repeats),
        "weighted-sources",
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sort_keys = [col("room") / col("weight"), "source"]
    cumulative = with_running_totals(
        sources.filter("weight > 0"), [], sort_keys, {"rooms": "room", "used": "weight"}
    )
    remaining_words = settings.share * (total_words or 0) - (col("rooms") - col("room"))
    remaining_weight = greatest((total_weight or 0.0) - col("used"), lit(0.0)) + col(
        "weight"
    )
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, col("room"))
    ).drop("room")


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has ``source`` and ``weight``; sources missing from it are not sampled. Sizes are word counts, 0 for
    a null text. A null source is treated like any other, and a source with no words gets no copies. Ties in
    size are broken by a hash of id and text, and texts are never truncated. Null ids and duplicate
    rows are sampled normally, other columns are ignored, and empty input gives an empty plan. The plan is
    deterministic for the same rows and seed, regardless of row order and partitioning.
    """
    plan = _assign_copies(
        store(_with_sizes(documents, col("doc_id")), "sized"), weights, settings
    )
    return plan.select(
        col("row").alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of ``documents``, unchanged, once per copy that ``plan_mix`` assigns to it."""
    plan = _assign_copies(_with_sizes(documents, struct("*")), weights, settings)
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_sizes(documents: DataFrame, payload: Column) -> DataFrame:
    """Select each document's ``payload`` as ``row``, along with its sort keys."""
    tie_break = xxhash64("doc_id", "text").alias("tie_break")
    df = documents.select(payload.alias("row"), _source_key(), tie_break, "text")
    return df.select(
        "row",
        "origin",
        "tie_break",
        evaluate_once(word_count(text_or_empty())).alias("size"),
    )


def _assign_copies(
    df: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``copies`` to the output of ``_with_sizes``. Prefix sums run on the keys only, without the payload."""
    keys = ["origin", "size", "tie_break"]
    counts = store(df.groupBy(keys).agg(count("*").alias("rows")), "sizes")

    sizes = counts.groupBy("origin").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    weighted = sizes.join(
        weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
        "origin",
        "left",
    )
    scale = 1 << _FRACTION_BITS
    rates = source_targets(
        weighted.withColumn("source", col("origin.source")), settings
    ).select(
        *("origin", "source_size", "target"),
        nvl(F.round(try_divide("target", "source_size") * scale), lit(0))
        .cast("long")
        .alias("expected"),
        pmod(xxhash64(lit(settings.seed), "origin"), lit(scale)).alias("offset"),
    )
    interval = col("expected") * col("rows")
    totals = with_running_totals(
        counts.join(rates, "origin"),
        ["origin"],
        ["size", "tie_break"],
        {"total": interval},
    )

    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(xxhash64(col("row").cast("string")))
    )
    end = col("offset") + col("total") - interval + row_number * col("expected")
    copies = shiftright("end", _FRACTION_BITS) - shiftright(
        col("end") - col("expected"), _FRACTION_BITS
    )
    return df.join(totals, keys).withColumn("end", end).withColumn("copies", copies)
