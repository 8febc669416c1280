"""Greedy one-to-one matching between the master list and each noisy source, in descending score order."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from linkwright.defaults import PAIR_KEYS
from linkwright.kernels.graphs import choose_greedily
from linkwright.operators.components import EDGES_PER_TASK, split_by_component_size
from linkwright.operators.ordered import with_row_number
from linkwright.sources.scratch import AppendableTable, materialize

_COLUMNS = [*PAIR_KEYS, "source", "proba"]
_SCHEMA = "s1_id string, o_id string, source int, proba double"


def _mutual_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the pairs that rank first for both of their records. No higher-ranked pair can conflict with them."""
    best_pair = expr("min(struct(-proba AS cost, s1_id, o_id)) AS best")
    master_best, noisy_best = (
        pairs.groupBy(key, "source").agg(best_pair).select("source", "best.*")
        for key in PAIR_KEYS
    )
    return master_best.join(noisy_best, PAIR_KEYS, "left_semi").selectExpr(
        *PAIR_KEYS, "source", "-cost AS proba"
    )


def _unresolved_pairs(pairs: DataFrame, assigned: DataFrame) -> DataFrame:
    for key in PAIR_KEYS:
        pairs = pairs.join(assigned, [key, "source"], "left_anti")
    return materialize(pairs, "open-pairs")


def one_to_one_matches(
    matches: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Select the same pairs from distinct ``matches`` as a sequential greedy matching per source.

    Mutual best matches resolve most pairs immediately. The rest are split into connected components.
    A component that fits in one task is solved there; larger ones resolve their top ``edges_per_task`` pairs
    per iteration. Components are recomputed only in iterations 1, 2, 4 and so on; the others reuse their labels.
    """
    unresolved = matches
    assigned = AppendableTable(matches.sparkSession, "chosen", _SCHEMA)
    for iteration in count(1):
        unresolved = _unresolved_pairs(
            unresolved, assigned.add(_mutual_best_matches(unresolved))
        )
        if iteration.bit_count() == 1:
            small, unresolved = split_by_component_size(
                unresolved.select(_COLUMNS), *PAIR_KEYS, edges_per_task
            )
            assigned.add(small.groupBy("part").applyInArrow(choose_greedily, _SCHEMA))
        if unresolved is None or unresolved.isEmpty():
            return assigned.read()
        ranked = with_row_number(unresolved, ["component"], [desc("proba"), *PAIR_KEYS])
        top_pairs = ranked.filter(col("position") <= edges_per_task).groupBy(
            "component"
        )
        unresolved = _unresolved_pairs(
            unresolved, assigned.add(top_pairs.applyInArrow(choose_greedily, _SCHEMA))
        )
