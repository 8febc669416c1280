"""Learn quality rules as a decision list, using only DataFrame functions.

Uses sequential covering (Fürnkranz and Widmer, "Incremental reduced error pruning", 1994): grow a conjunction
of thresholds on two thirds of the labelled documents, prune it on the remaining third, remove the examples it
covers, and repeat. Every step is a Spark aggregation, and the list compiles to one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    log10,
    posexplode,
    struct,
    when,
)

from linkwright.functions.ids import hash_bucket
from linkwright.llm.expressions import evaluate_once, text_or_empty
from linkwright.llm.tables import sample_labelled_documents, store
from linkwright.llm.text_statistics import METRICS, measure, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Candidate thresholds come from log-scale bins, which bounds the histogram size regardless of the number of examples.
_STEPS_PER_DECADE = 40
_MIN_MEASURE = 1e-3
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class Condition:
    """A predicate on one metric: ``> threshold`` if ``above`` is true, otherwise ``<= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = measure(statistics, self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects any document matching all of them."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, statistics: Column) -> Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleLearnerConfig:
    """Settings for the rule learner.

    Training uses a deterministic sample of at most ``max_labels`` labelled documents. It stops at the first
    rule whose precision on the held-out pruning set does not exceed ``min_precision``.
    """

    max_labels: int = 20_000
    max_rules: int = 12
    max_conditions: int = 4
    min_precision: float = 0.75


def fails_base_checks(statistics: Column) -> Column:
    """Check whether a document is too short or too repetitive, independently of the learned rules."""
    num_words = statistics["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def rejection_reason(statistics: Column, rules: Sequence[Rule]) -> Column:
    """Return a description of the first check or rule that rejects a document, or null if it passes."""
    reason = when(fails_base_checks(statistics), "base checks")
    for rule in rules:
        reason = reason.when(rule.holds(statistics), str(rule))
    return reason


def evaluate_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``rejected_by`` for each document.

    Each row is evaluated independently on its full text, without a shuffle. Null or empty text has no words
    and fails the base checks. Null ids and duplicate rows are preserved, and other columns are ignored.
    Empty input returns no rows.
    """
    statistics = col("statistics")
    return _with_statistics(documents.select("doc_id", "text")).select(
        "row.doc_id",
        "statistics.*",
        fails_base_checks(statistics).alias("base_failed"),
        rejection_reason(statistics, rules).isNull().alias("kept"),
        rejection_reason(statistics, rules).alias("rejected_by"),
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their original columns."""
    return (
        _with_statistics(documents)
        .filter(rejection_reason(col("statistics"), rules).isNull())
        .select("row.*")
    )


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    config: RuleLearnerConfig = RuleLearnerConfig(),
) -> list[Rule]:
    """Learn an ordered list of rules to reject documents that have ``quality`` 0 but pass the base checks.

    Returns an empty list if there are no such documents. Ties between conditions go to the earlier metric.
    """
    statistics = col("statistics")
    examples = (
        _with_statistics(
            sample_labelled_documents(documents, labels, config.max_labels)
        )
        .filter(~fails_base_checks(statistics))
        .select(
            statistics,
            (col("row.quality") == 0).alias("bad"),
            (hash_bucket(3, lit("pruning"), "row.doc_id") == 0).alias("prunes"),
        )
    )
    uncovered = store(
        examples.repartition(config.max_labels // _EXAMPLES_PER_TASK + 1), "examples"
    )
    rules: list[Rule] = []
    while len(rules) < config.max_rules:
        unpruned = _grow_rule(uncovered.filter("NOT prunes"), config.max_conditions)
        rule = (
            _prune_rule(unpruned, uncovered.filter("prunes"), config.min_precision)
            if unpruned.conditions
            else None
        )
        if rule is None:
            break
        rules.append(rule)
        uncovered = uncovered.filter(~rule.holds(statistics))
    return rules


def _with_statistics(documents: DataFrame) -> DataFrame:
    rows = documents.select(struct("*").alias("row"), text_or_empty().alias("text"))
    return rows.select(
        "row", evaluate_once(text_statistics(col("text"))).alias("statistics")
    )


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    """Greedily add conditions by information gain until the rule covers only bad documents or no gain remains."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histogram = _build_histogram(examples.filter(rule.holds(col("statistics"))))
        gain, is_pure, condition = max(
            _candidate_splits(histogram),
            key=lambda split: split[0],
            default=(0, True, None),
        )
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
        if is_pure:
            break
    return rule


def _build_histogram(examples: DataFrame) -> list[Row]:
    """Return the ``bad`` and ``total`` document counts, grouped and sorted by metric and bin."""
    values = (
        greatest(measure(col("statistics"), metric), lit(_MIN_MEASURE))
        for metric in METRICS
    )
    bins = array(*(ceil(log10(value) * _STEPS_PER_DECADE) for value in values))
    grouped = examples.select("bad", posexplode(bins).alias("measure", "step")).groupBy(
        "measure", "step"
    )
    return sorted(
        grouped.agg(count_if("bad").alias("bad"), count("*").alias("total")).collect()
    )


def _candidate_splits(histogram: list[Row]) -> Iterator[tuple[float, bool, Condition]]:
    """Yield ``(gain, is_pure, condition)`` for each split covering a bad document; pure splits cover no good ones."""
    for metric, (_, bins) in zip(
        METRICS, groupby(histogram, key=lambda row: row.measure)
    ):
        bins = list(bins)
        total_bad = sum(row.bad for row in bins)
        total_count = sum(row.total for row in bins)
        bad_below = count_below = 0
        for row, next_row in pairwise(bins):
            bad_below = bad_below + row.bad
            count_below = count_below + row.total
            midpoint = 10 ** ((row.step + next_row.step - 1) / 2 / _STEPS_PER_DECADE)
            for above, num_bad, num_covered in (
                (True, total_bad - bad_below, total_count - count_below),
                (False, bad_below, count_below),
            ):
                if num_bad:
                    gain = num_bad * math.log2(
                        num_bad * total_count / (num_covered * total_bad)
                    )
                    yield gain, num_bad == num_covered, Condition(
                        metric, above, float(f"{midpoint:.3g}")
                    )


def _prune_rule(rule: Rule, examples: DataFrame, min_precision: float) -> Rule | None:
    """Return the best prefix of ``rule`` on ``examples`` (shortest on ties), or None if none scores above 0."""
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    predicates = [prefix.holds(col("statistics")) for prefix in prefixes]
    # A prefix scores above 0 only if its precision exceeds ``min_precision``.
    scores = examples.agg(
        *(
            count_if(hit & col("bad")) - min_precision * count_if(hit)
            for hit in predicates
        )
    ).first()
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else None
