"""Brute-force, pure-Python reference implementations of every query. They share no code with the library.

A function named after a query produces its exact expected rows. For approximate queries,
``check_<query>`` asserts that the actual rows are within the allowed error bounds.
"""

from __future__ import annotations

from tests.brute_force import (
    candidates,
    decisions,
    matchers,
    records,
    scores,
    upkeep,
    vectors,
)
from tests.brute_force.world import World
from tests.comparison import assert_same_rows

_REFERENCE_FUNCTIONS = {
    name: function
    for module in (records, candidates, matchers, vectors, scores, decisions, upkeep)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
}


def verify(query_name: str, actual_rows: list[tuple], dataset: World) -> None:
    if f"check_{query_name}" in _REFERENCE_FUNCTIONS:
        _REFERENCE_FUNCTIONS[f"check_{query_name}"](actual_rows, dataset)
    else:
        assert_same_rows(actual_rows, _REFERENCE_FUNCTIONS[query_name](dataset))
