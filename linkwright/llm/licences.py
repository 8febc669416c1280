"""Detect licence names, notices and full texts in documents, without a shuffle.

Each text streams through a suffix automaton of all templates, which gives the longest run of words ending at
each position that also occurs in a template. Long runs that are in sequence in both the text and a template are
chained, so a notice is detected even if words were substituted, inserted or deleted.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwright.kernels.arrays import spans, start_offsets
from linkwright.llm.licence_texts import TEMPLATES, Template
from linkwright.llm.suffix_automaton import SuffixAutomaton
from linkwright.llm.words import hash_words, rebatch_by_text_size

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

MENTION_SCORE = 0.1

# Every task builds the automaton, which takes a few hundred bytes per template word.
MAX_TEMPLATE_BYTES = 4_000_000

SCAN_SCHEMA = (
    "doc_id long, n_words long, score double, "
    "findings array<struct<label: string, phrase: boolean, start: long, end: long, coverage: double>>"
)


@dataclass(frozen=True)
class ChainingSettings:
    """Thresholds for matching a template.

    A run needs ``min_run`` words, or the whole template if it is too short for two runs. Runs are chained across gaps
    of at most ``max_gap`` words in the text, and a chain must cover ``min_coverage`` of its template's words.
    """

    min_run: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5


@dataclass
class Chain:
    """A text span from word ``start`` to ``end``, with ``matched`` words matching a template up to word ``reached``."""

    template: int
    start: int
    end: int
    reached: int
    matched: int


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    chaining: ChainingSettings = ChainingSettings(),
) -> DataFrame:
    """Scan each document's full text and return ``doc_id``, ``n_words``, ``score`` and ``findings`` (sorted by start).

    Words are split on non-alphanumeric ASCII characters, with A to Z lowercased. A finding has the template's
    ``label`` and ``phrase`` flag, the word offsets ``start`` (0-based) and ``end`` (exclusive), and the fraction of
    the template covered. Every occurrence of a phrase is reported. Other findings that mostly overlap are
    deduplicated, preferring more matched words, then higher coverage, then the earlier template, so names and
    notices quoted inside a licence add no label. ``score`` is the highest coverage of a non-mention template,
    else ``MENTION_SCORE`` if there is any finding, else 0, as for a null or empty text. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"templates of over {MAX_TEMPLATE_BYTES} characters must be scanned for in several parts"
        )
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for batch in rebatch_by_text_size(batches):
            matcher = matcher or LicenceMatcher(templates, chaining)
            yield pa.record_batch(
                [batch["doc_id"], *matcher.scan(batch["text"])], schema=schema
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, SCAN_SCHEMA
    )


class LicenceMatcher:
    """Matches templates with a suffix automaton, whose size is linear in their word count regardless of the input."""

    def __init__(self, templates: Sequence[Template], chaining: ChainingSettings):
        self.templates = tuple(templates)
        self.chaining = chaining
        words, sizes = hash_words(
            pa.array([template.text for template in templates], pa.string()), SEPARATORS
        )
        self.sizes = sizes.tolist()
        min_run = chaining.min_run
        self.needed = [
            size if t.phrase or size < 2 * min_run else min_run
            for t, size in zip(templates, self.sizes)
        ]
        self.shortest = max(min(self.needed, default=1), 1)
        codes, self.vocabulary = pd.factorize(words)
        self.automaton = SuffixAutomaton(
            [part.tolist() for part in np.split(codes, np.cumsum(sizes)[:-1])]
        )
        max_required = max(self.needed, default=0)
        self.long_ends = [
            (
                ends
                if longest >= max_required
                else [end for end in ends if longest >= self.needed[end[0]]]
            )
            for ends, longest in zip(self.automaton.ends, self.automaton.longest)
        ]

    def scan(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[float], list[list[tuple]]]:
        """Return the word count, score and findings of each text."""
        words, counts = hash_words(texts, SEPARATORS)
        text_starts = start_offsets(counts + 1)
        # Code -1 means out of vocabulary. Insert one after each text so runs cannot cross text boundaries.
        codes = np.insert(
            pd.Index(self.vocabulary).get_indexer(words), np.cumsum(counts), -1
        )
        runs = defaultdict(list)
        for (start, template_id, offset), length in sorted(self._runs(codes).items()):
            text_idx = np.searchsorted(text_starts, start, "right") - 1
            runs[text_idx].append(
                (start - int(text_starts[text_idx]), template_id, offset, length)
            )
        findings = [
            self._findings(runs[text_idx]) if text_idx in runs else []
            for text_idx in range(len(texts))
        ]
        scores = [max(map(self._score, chains), default=0.0) for chains in findings]
        return (
            counts,
            scores,
            [list(map(self._describe, chains)) for chains in findings],
        )

    def _runs(self, codes: np.ndarray) -> dict[tuple[int, int, int], int]:
        """Return the length of each sufficiently long run, keyed by (start, template id, offset in the template)."""
        # Only long enough spans of in-vocabulary words can contain a run; the word after each resets the automaton.
        bounds = np.flatnonzero(np.diff(codes >= 0, prepend=False)).reshape(-1, 2)
        bounds = bounds[bounds[:, 1] - bounds[:, 0] >= self.shortest]
        positions = spans(bounds[:, 0], bounds[:, 1] - bounds[:, 0] + 1)
        automaton, runs = self.automaton, {}
        for pos, (state, matched) in zip(
            positions.tolist(), automaton.matching_statistics(codes[positions].tolist())
        ):
            if matched < self.shortest:
                continue
            seen = set()
            for suffix in automaton.suffix_states(state):
                length = min(matched, automaton.longest[suffix])
                for template_id, end in self.long_ends[suffix]:
                    if (
                        length >= self.needed[template_id]
                        and (template_id, end) not in seen
                    ):
                        seen.add((template_id, end))
                        runs[pos + 1 - length, template_id, end - length] = length
        return runs

    def _chains(self, runs: list[tuple[int, int, int, int]]) -> list[Chain]:
        """Append each run to the nearby chain that gives the longest match, or start a new chain if none helps."""
        chains, active = [], defaultdict(list)
        for start, template_id, offset, length in runs:
            end = start + length
            template_end = offset + length
            active[template_id] = [
                chain
                for chain in active[template_id]
                if start - chain.end <= self.chaining.max_gap
            ]
            best_chain, max_matched = None, length
            for chain in active[template_id]:
                gain = min(length, end - chain.end, template_end - chain.reached)
                if gain > 0 and chain.matched + gain > max_matched:
                    best_chain = chain
                    max_matched = chain.matched + gain
            new_chain = Chain(
                template_id,
                best_chain.start if best_chain else start,
                end,
                template_end,
                max_matched,
            )
            chains.append(new_chain)
            active[template_id].append(new_chain)
        return chains

    def _findings(self, runs: list[tuple[int, int, int, int]]) -> list[Chain]:
        def rank_key(chain: Chain) -> tuple:
            return (
                chain.matched,
                -self.sizes[chain.template],
                -chain.template,
                -chain.start,
                -chain.end,
            )

        phrases = []
        notices = []
        start_key = attrgetter("start")
        for chain in sorted(self._chains(runs), key=rank_key, reverse=True):
            if self.templates[chain.template].phrase:
                phrases.append(chain)
            elif (
                chain.matched >= self.chaining.min_coverage * self.sizes[chain.template]
            ):
                idx = bisect(notices, chain.start, key=start_key)
                if not any(
                    _mostly_overlap(accepted, chain)
                    for accepted in notices[max(idx - 1, 0) : idx + 1]
                ):
                    notices.insert(idx, chain)
        return sorted(phrases + notices, key=attrgetter("start", "template"))

    def _score(self, chain: Chain) -> float:
        return (
            MENTION_SCORE
            if self.templates[chain.template].mention
            else chain.matched / self.sizes[chain.template]
        )

    def _describe(self, chain: Chain) -> tuple:
        template = self.templates[chain.template]
        return (
            template.label,
            template.phrase,
            chain.start,
            chain.end,
            chain.matched / self.sizes[chain.template],
        )


def _mostly_overlap(a: Chain, b: Chain) -> bool:
    return 2 * (min(a.end, b.end) - max(a.start, b.start)) > min(
        a.end - a.start, b.end - b.start
    )
