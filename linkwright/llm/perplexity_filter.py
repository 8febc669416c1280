"""Flag documents whose perplexity under a model of trusted text is unusually high for their language."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, lit, log, struct, when

from linkwright.llm.kneser_ney import KneserNeyModel, Sharding, compute_perplexities
from linkwright.llm.tables import store
from linkwright.session import join_summary

KEEP_QUANTILE = 0.9

# Maximum number of labelled documents that the built-in job trains on.
MAX_TRUSTED_DOCUMENTS = 4_000

# Perplexities are binned in steps of 0.1%, so each language's histogram stays small regardless of document count.
_STEPS_PER_NAT = 1000


def classify_by_perplexity(
    documents: DataFrame,
    model: KneserNeyModel,
    quantile: float = KEEP_QUANTILE,
    by_language: Mapping[str, float] | None = None,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept`` for each document.

    The threshold is the per-language perplexity ``quantile``, rounded up to a bin edge; ``by_language``
    overrides the quantile for specific languages. Documents at or below the threshold are kept, so ties get
    the same result and a language's only document is always kept. Null languages form their own group. Null
    or empty text is scored as the end token alone, and text is never truncated. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = store(
        compute_perplexities(documents, model, sharding), "perplexities"
    ).withColumns(
        {"language": struct("lang"), "step": ceil(log("perplexity") * _STEPS_PER_NAT)}
    )
    target_quantile = lit(quantile)
    for language, override in (by_language or {}).items():
        target_quantile = when(col("language.lang") == language, override).otherwise(
            target_quantile
        )
    lang_window = Window.partitionBy("language")
    thresholds = (
        scored.groupBy("language", "step")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(lang_window.orderBy("step"))
            / F.sum("count").over(lang_window),
        )
        .groupBy("language")
        .agg(F.min(when(col("reached") >= target_quantile, col("step"))).alias("limit"))
    )
    return join_summary(scored, thresholds, "language").select(
        *("doc_id", "lang", "n_tokens", "perplexity"),
        exp(col("limit") / _STEPS_PER_NAT).alias("threshold"),
        (col("step") <= col("limit")).alias("kept"),
    )
