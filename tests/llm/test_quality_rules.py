"""Test text statistics against a pure-Python reference, and learned rules on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from linkwright.functions.ids import hash_bucket
from linkwright.llm.quality_rules import (
    Condition,
    RuleLearnerConfig,
    Rule,
    evaluate_documents,
    filter_by_quality,
    learn_rules,
)
from linkwright.llm.text_statistics import METRICS
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_digits n_stops n_stutters"


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, *other_counts = (
        len(re.findall(pattern, text or ""))
        for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "[.!?]")
    )
    return (
        *(
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            num_repeated,
            len(lines),
            *other_counts,
        ),
        sum(a == b for a, b in pairwise(words)),
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def make_labelled_example(n):
    """Return a synthetic text and its quality label. Uppercase and digits indicate low quality only in combination."""
    text = generate_text(n, 60 + n % 50)
    variant = n % 8
    if variant in (0, 1):
        text = text.upper()
    if variant in (0, 2):
        text = text.replace(" ", f"{n % 10} ")
    if variant == 3:
        text = text.replace(" ", " | ", 20)
    return text, int(variant not in (0, 3))


def test_statistics_match_reference_implementation(spark):
    rng, parts = random.Random(8), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\t",
        "é#\r\n",
        "\n",
        "<7> ",
        "c. ",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 9)], k=rng.randrange(60)))
        for _ in range(400)
    ]
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.replace(" 7", ""),
        "ab c d e f - a bc d e f",
    ]
    texts.append(f"{generate_text(1, 60_000)}\n{generate_text(1, 500)}")
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    evaluated_df = evaluate_documents(
        with_conflicting_columns(make_documents(spark, rows)), []
    )
    assert_same_rows(
        evaluated_df.drop("kept", "rejected_by"),
        [(doc_id, *expected_statistics(text)) for doc_id, text in rows],
    )
    assert not uses_python_udf(evaluated_df) and "Exchange" not in get_executed_plan(
        evaluated_df
    )


def test_rules_learned_from_noisy_labels_generalize_to_held_out_documents(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(i, make_labelled_example(i)[0]) for i in range(900)])
    )
    noisy_labels = [
        (i, make_labelled_example(i)[1] ^ (i % 41 == 0)) for i in range(600)
    ] + [(None, 0), (700, None), (4, 1)]
    rules = learn_rules(docs_df, make_labels(spark, noisy_labels))
    assert 2 <= len(rules) <= 3 and max(len(rule.conditions) for rule in rules) >= 2
    predictions = collect_rows(
        evaluate_documents(docs_df.filter("doc_id >= 600"), rules).select(
            "doc_id", "kept"
        )
    )
    assert (
        sum(kept == make_labelled_example(doc_id)[1] for doc_id, kept in predictions)
        >= 0.98 * 300
    )


def test_conditions_have_near_optimal_gain_and_rules_are_pruned(spark):
    def compute_metrics(text):
        counts = dict(zip(COUNT_COLUMNS.split(), expected_statistics(text)))
        return {
            name: counts[numerator] / max(counts.get(denominator, 1), 1)
            for name, (numerator, denominator) in METRICS.items()
        }

    def get_covered_ids(ids, conditions):
        return {
            i
            for i in ids
            if all((metrics[i][c.measure] > c.threshold) == c.above for c in conditions)
        }

    def foil_gain(ids, condition):
        covered = get_covered_ids(ids, [condition])
        return len(covered & bad_ids) and len(covered & bad_ids) * math.log2(
            len(covered & bad_ids) / len(covered) * len(ids) / len(ids & bad_ids)
        )

    def pruning_score(ids):
        return len(ids & bad_ids) - RuleLearnerConfig().min_precision * len(ids)

    texts = {
        i: make_labelled_example(i)[0]
        for i in range(400)
        if not expected_statistics(make_labelled_example(i)[0])[-1]
    }
    metrics = {i: compute_metrics(text) for i, text in texts.items()}
    bad_ids = {i for i in texts if make_labelled_example(i)[1] == (i % 41 == 0)}
    docs_df = make_documents(spark, texts.items())
    rules = learn_rules(
        docs_df, make_labels(spark, [(i, int(i not in bad_ids)) for i in texts])
    )
    pruning_ids = {
        row[0]
        for row in collect_rows(
            docs_df.filter(hash_bucket(3, lit("pruning"), "doc_id") == 0)
        )
    }
    uncovered_ids = set(texts)
    assert len(rules) >= 2
    for conditions in (rule.conditions for rule in rules):
        for position, condition in enumerate(conditions):
            ids = get_covered_ids(uncovered_ids - pruning_ids, conditions[:position])
            thresholds = {
                (name, value) for i in ids for name, value in metrics[i].items()
            }
            best_gain = max(
                foil_gain(ids, Condition(name, above, value))
                for name, value in thresholds
                for above in (True, False)
            )
            # Allow some tolerance: the learner only evaluates thresholds spaced 6% apart.
            assert foil_gain(ids, condition) >= 0.94 * best_gain
        prefix_scores = [
            pruning_score(
                get_covered_ids(uncovered_ids & pruning_ids, conditions[: end + 1])
            )
            for end in range(len(conditions))
        ]
        assert prefix_scores[-1] > max([0, *prefix_scores[:-1]])
        uncovered_ids -= get_covered_ids(uncovered_ids, conditions)


def test_reports_first_rejection_reason_and_drops_rejected_rows(spark):
    rules = [
        Rule((Condition("capital_share", True, 0.5), Condition("words", False, 70))),
        Rule((Condition("digit_share", True, 0.1),)),
    ]
    rows = [(i, make_labelled_example(i)[0]) for i in (0, 2, 4, 17)] + [(20, None)]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    reasons = [
        "capital_share > 0.5 and words <= 70",
        "digit_share > 0.1",
        None,
        None,
        "base checks",
    ]
    expected = [(row[0], reason is None, reason) for row, reason in zip(rows, reasons)]
    assert_same_rows(
        evaluate_documents(docs_df, rules).select("doc_id", "kept", "rejected_by"),
        expected,
    )
    filtered_df = filter_by_quality(docs_df, rules).drop("lang", "source", "n_chars")
    assert_same_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[2:4]])


@pytest.mark.parametrize("count", [0, 30])
def test_learns_no_rules_without_low_quality_documents(spark, count):
    docs_df = make_documents(spark, [(i, generate_text(i, 40)) for i in range(count)])
    assert (
        learn_rules(docs_df, make_labels(spark, [(i, 1) for i in range(count)])) == []
    )
