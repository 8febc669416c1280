"""Test the suffix automaton against brute-force search, and licence detection on modified notices."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from linkwright.llm.licence_texts import TEMPLATES, Template
from linkwright.llm.licences import ChainingSettings, LicenceMatcher, scan_licences
from linkwright.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
NOTICES = {
    template.label: template.text
    for template in TEMPLATES
    if 100 < len(template.text) < 2000
}
FULL_TEXTS = [template for template in TEMPLATES if len(template.text) > 2000]
MATCHER = LicenceMatcher(TEMPLATES, ChainingSettings())
WORDS = st.lists(st.integers(0, 2), max_size=12)


def find_phrase_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))
    positions = (
        (label, i)
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    )
    return len(words), tuple(positions)


def findings(text, templates=None):
    return (
        MATCHER if templates is None else LicenceMatcher(templates, ChainingSettings())
    ).scan(pa.array([text]))[2][0]


@given(st.lists(WORDS, max_size=4), WORDS)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_return_longest_match_and_all_occurrences(sequences, text):
    def find_occurrences(pattern):
        ends = (
            (i, end)
            for i, words in enumerate(sequences)
            for end in range(len(pattern), len(words) + 1)
        )
        return [
            (i, end)
            for i, end in ends
            if sequences[i][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            (
                size
                for size in range(1, end + 1)
                if find_occurrences(text[end - size : end])
            ),
            default=0,
        )
        assert automaton.ends[state] == (
            find_occurrences(text[end - length : end]) if length else []
        )


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(9)
    parts = [
        "MIT ",
        "mit-",
        "License ",
        "license\n",
        "Apache_",
        "general public ",
        "the GNU ",
        "é",
        "x ",
        "Lesser ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, *NOTICES.values(), "ends with MIT", "License begins"]
    texts.append(generate_text(1, 30_000) + " mit license" * 3000)
    rows = [*enumerate(texts), (1, texts[1]), (None, "MIT License")]
    scanned_df = scan_licences(
        with_conflicting_columns(make_documents(spark, rows))
    ).drop("score")
    actual = [
        (*row, tuple((m["label"], m["start"]) for m in matches if m["phrase"]))
        for *row, matches in collect_rows(scanned_df)
    ]
    assert_same_rows(
        actual, [(doc_id, *find_phrase_positions(text)) for doc_id, text in rows]
    )
    assert "Exchange" not in get_executed_plan(scanned_df)


@pytest.mark.parametrize("label", NOTICES)
def test_notice_in_comment_fully_matches_only_its_own_licence(label):
    commented = NOTICES[label].upper().replace("\n", "\n * ")
    matches = [
        finding
        for finding in findings(
            f"{generate_text(1, 50)} /* {commented} */ {generate_text(2, 50)}"
        )
        if not finding[1]
    ]
    assert matches == [
        (label, False, 50, 50 + find_phrase_positions(commented)[0], 1.0)
    ]


def test_runs_chain_across_edits_only_in_order_and_within_max_gap():
    words = re.findall(r"\w+", NOTICES["mit"])
    edited = [
        *words[:20],
        "Widget",
        *words[21:40],
        "by",
        "Example",
        "Ltd",
        *words[40:60],
        *words[65:],
    ]
    assert findings(" ".join(edited)) == [
        ("mit", False, 0, len(edited), (len(words) - 6) / len(words))
    ]
    chunks = [" ".join(words[start : start + 15]) for start in range(0, len(words), 15)]
    assert (
        findings(" x ".join(reversed(chunks)))
        == findings(f" {generate_text(3, 30)} ".join(chunks))
        == []
    )
    assert [finding[2] for finding in findings(" ".join(words * 2))] == [0, len(words)]


@pytest.mark.parametrize("template", FULL_TEXTS, ids=lambda template: template.label)
def test_edited_full_text_matches_own_licence_and_ignores_quoted_licences(template):
    words = [
        "changed" if i % 60 == 59 else word
        for i, word in enumerate(template.text.split())
    ]
    matches = [
        finding
        for finding in findings(
            "\n# ".join([generate_text(1, 30), *words, generate_text(2, 30)])
        )
        if not finding[1]
    ]
    assert [(label, coverage > 0.9) for label, *_, coverage in matches] == [
        (template.label, True)
    ]


def test_finds_concatenated_licences_and_scores_name_only_matches_low():
    concatenated = "\n".join(template.text for template in FULL_TEXTS[3:7])
    assert [
        label for label, is_phrase, *_ in findings(concatenated) if not is_phrase
    ] == [t.label for t in FULL_TEXTS[3:7]]
    texts = [
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: MPL-2.0",
        "MIT License",
    ]
    _, scores, matches_per_text = MATCHER.scan(
        pa.array(
            [*texts, "All rights reserved", "SPDX-License-Identifier: BSD-4-Clause"]
        )
    )
    assert scores == [1, 1, 0.1, 0.1, 0] and [
        matches[0][0] for matches in matches_per_text[:2]
    ] == ["lgpl", "mpl"]


@given(
    st.lists(st.sampled_from("abcde"), min_size=4, max_size=9),
    st.lists(st.sampled_from("abcdex"), max_size=12),
)
@settings(deadline=None, max_examples=400)
def test_best_chain_coverage_matches_brute_force(template, text):
    def match_length(start, offset):
        pairs = zip(text[start:], template[offset:])
        return next(i for i, (a, b) in enumerate([*pairs, (0, 1)]) if a != b)

    positions = product(range(len(text)), range(len(template)))
    runs = [
        (a, b, match_length(a, b))
        for a, b in positions
        if match_length(a, b) >= 2 and not (a and b and match_length(a - 1, b - 1))
    ]
    assume(len(runs) <= 10)
    max_covered = 0
    for chain in (
        chain for size in range(1, len(runs) + 1) for chain in combinations(runs, size)
    ):
        steps = [
            (c - a - m, min(n, c + n - a - m, d + n - b - m))
            for (a, b, m), (c, d, n) in pairwise(chain)
        ]
        if all(gap <= 2 and gain > 0 for gap, gain in steps):
            max_covered = max(max_covered, chain[0][2] + sum(gain for _, gain in steps))
    matcher = LicenceMatcher(
        [Template("x", " ".join(template))],
        ChainingSettings(min_run=2, max_gap=2, min_coverage=0),
    )
    assert matcher.scan(pa.array([" ".join(text)]))[1] == [max_covered / len(template)]


def test_custom_templates_can_self_overlap_or_be_empty():
    matches = findings("no no no no", [Template("x", "no no", phrase=True)])
    assert [finding[2:4] for finding in matches] == [(0, 2), (1, 3), (2, 4)]
    assert (
        findings("any text", []) == findings("any text", [Template("empty", "")]) == []
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licences(make_documents(spark, [])).isEmpty()
