"""Filter URLs with allow and block rules, falling back to a weighted vocabulary when no rule matches.

The rule table can be any size and is joined on host suffixes. The vocabulary is compiled into an Aho-Corasick
automaton that finds all terms in a single pass over a batch of URLs, regardless of vocabulary size.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    left,
    lit,
    nvl,
    regexp_count,
    regexp_extract,
    size,
    struct,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkwright.llm.tables import store
from linkwright.llm.url_terms import TERMS, Term
from linkwright.session import join_summary, create_local_df

RULE_SCHEMA = "host string, path string, verdict string"
_HITS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)

# Maximum rules per host to join to its pages as one array. Larger rule sets stay as rows, joined on path prefixes.
MAX_LISTED_RULES = 64

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class Vocabulary:
    """Blocks a URL with any strict term, or with at least ``min_soft_terms`` soft terms totalling ``min_soft_weight`` or more."""

    terms: Sequence[Term] = TERMS
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Build a rule table from strings like ``example.org/forum/``. A rule without a slash matches every path."""
    parsed_rules = [(rule.partition("/"), "block") for rule in block] + [
        (rule.partition("/"), "allow") for rule in allow
    ]
    return create_local_df(
        spark,
        [
            (host, slash + path, verdict)
            for (host, slash, path), verdict in parsed_rules
        ],
        RULE_SCHEMA,
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return one row per page with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the matched terms.

    The host runs from the first ``://`` in ``url`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'); rows with a null or any other verdict are
    ignored. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by the longer host, then by 'block'. If no rule matches, ``rule`` is
    null and the vocabulary determines the verdict. Terms are matched case-insensitively against the full,
    percent-decoded URL, with no length limit, producing sorted ``strict_terms`` and ``soft_terms`` and the total
    ``soft_weight``. A null or empty URL matches no terms.

    Null ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    return _with_verdicts(pages, col("page_id"), rules, vocabulary).withColumnRenamed(
        "row", "page_id"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return the pages that ``evaluate_urls`` allows, preserving all input columns regardless of their names."""
    return (
        _with_verdicts(pages, struct("*"), rules, vocabulary)
        .where("verdict = 'allow'")
        .select("row.*")
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_verdicts(
    pages: DataFrame, passthrough: Column, rules: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    url = nvl("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        passthrough.alias("row"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        _find_term_hits(url, vocabulary).alias("hits"),
    )
    meets_min_terms = size("hits.soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = col("hits.soft_weight") >= vocabulary.min_soft_weight
    term_verdict = when(
        (size("hits.strict_terms") > 0) | (meets_min_terms & meets_min_weight), "block"
    ).otherwise("allow")
    return _with_best_rule(parsed_urls, rules).select(
        "row",
        "host",
        "path",
        "best.rule",
        nvl("best.verdict", term_verdict).alias("verdict"),
        "hits.*",
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host suffix (``ending``) and path prefix (``start``), keeping the highest ``rank``."""
    rules = rules.where(
        "host IS NOT NULL AND path IS NOT NULL AND verdict IN ('allow', 'block')"
    )
    rank = expr(
        "struct(length(ending || start) AS size, length(ending) AS depth, verdict, ending || start AS rule)"
    )
    keyed_rules = rules.select(
        _ascii_lower("host").alias("ending"), col("path").alias("start"), "verdict"
    )
    return keyed_rules.groupBy("ending", "start").agg(F.max(rank).alias("rank"))


def _host_suffix(labels: int) -> Column:
    return substring_index("host", ".", -labels)


def _with_best_rule(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-ranked matching rule as ``best``, using one join per distinct label count of the rule hosts.

    The joins never duplicate pages, and rule arrays never exceed ``MAX_LISTED_RULES``. Spark broadcasts small rule
    subsets, such as top-level domains (the hottest join keys), and splits skewed host partitions in the other joins.
    """
    rules = _rank_rules(rules).withColumn(
        "labels", regexp_count("ending", lit(r"\.")) + 1
    )
    hosts = rules.groupBy("ending", "labels").agg(
        (count("*") > MAX_LISTED_RULES).alias("is_crowded")
    )
    label_count_aggs = (
        expr(
            f"sort_array(collect_set(labels) FILTER (WHERE is_crowded = {is_oversized}))"
        )
        for is_oversized in (False, True)
    )
    listed_label_counts, oversized_label_counts = hosts.agg(*label_count_aggs).first()
    if oversized_label_counts:
        oversized_hosts = hosts.where("is_crowded").select("ending")
        best_rules = _best_rule_by_path(
            parsed_urls,
            join_summary(rules, oversized_hosts, "ending", "left_semi"),
            oversized_label_counts,
        )
        parsed_urls = parsed_urls.join(
            store(best_rules, "best-rules"), ["host", "path"], "left"
        )
        rules = store(
            join_summary(rules, oversized_hosts, "ending", "left_anti"), "listed-rules"
        )
    else:
        parsed_urls = parsed_urls.withColumn(
            "best", lit(None).cast(rules.schema["rank"].dataType)
        )
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["start"])
    )
    for label_count in listed_label_counts:
        rules_by_host = rules.where(col("labels") == label_count).groupBy("ending")
        rule_lists = rules_by_host.agg(
            collect_list(struct("start", "rank")).alias("rules")
        )
        parsed_urls = (
            join_summary(
                parsed_urls.withColumn("ending", _host_suffix(label_count)),
                rule_lists,
                "ending",
                "left",
            )
            .withColumn("best", greatest("best", array_max(matching_rules["rank"])))
            .select(parsed_urls.columns)
        )
    return parsed_urls


def _best_rule_by_path(
    parsed_urls: DataFrame, rules: DataFrame, labels: Sequence[int]
) -> DataFrame:
    """Return the ``best`` rule for each distinct ``host`` and ``path`` that matches at least one rule.

    Each URL generates one path prefix per distinct path length in its host's rules, so the work per URL is
    bounded by the URL's length, regardless of how many rules the host has.
    """
    prefix_lengths = rules.groupBy("ending").agg(
        collect_set(F.length("start")).alias("lengths")
    )
    host_suffixes = explode(array_distinct(array(*map(_host_suffix, labels)))).alias(
        "ending"
    )
    candidates = join_summary(
        parsed_urls.select("host", "path", host_suffixes), prefix_lengths, "ending"
    ).select("host", "path", "ending", explode("lengths").alias("length"))
    candidates = candidates.where("length <= length(path)").withColumn(
        "start", left("path", "length")
    )
    return (
        join_summary(candidates, rules, ["ending", "start"])
        .groupBy("host", "path")
        .agg(F.max("rank").alias("best"))
    )


def _find_term_hits(url: Column, vocabulary: Vocabulary) -> Column:
    terms = tuple(vocabulary.terms)
    hits_type = to_arrow_type(StructType.fromDDL(_HITS_SCHEMA))

    @arrow_udf(_HITS_SCHEMA)
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms)
        for urls in batches:
            yield pa.array(map(_describe, matcher.find(urls.to_pylist())), hits_type)

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it again for a downstream filter on the verdict.
    return match_terms.asNondeterministic()(url)


def _describe(found: set[Term]) -> tuple[list[str], list[str], float]:
    soft_terms = sorted((term.text, term.weight) for term in found if not term.strict)
    return (
        sorted(term.text for term in found if term.strict),
        [text for text, _ in soft_terms],
        sum(w for _, w in soft_terms),
    )


def _normalize_url_text(text: str) -> str:
    """Percent-decode and case-fold the text, replacing each run of digits and punctuation with one space."""
    return _NOT_LETTERS.sub(" ", unquote(text).casefold()).strip()


class _Match(NamedTuple):
    start: int
    end: int
    term: Term


class TermMatcher:
    """Aho-Corasick term matcher. If terms normalize to the same text, prefers strict ones, then the highest weight."""

    def __init__(self, terms: Iterable[Term]):
        self.automaton = ahocorasick.Automaton()
        for term in sorted(
            terms, key=lambda term: (term.strict, term.weight, term.anywhere)
        ):
            if normalized := _normalize_url_text(term.text):
                self.automaton.add_word(normalized, (len(normalized), term))
        self.automaton.make_automaton()

    def find(self, urls: Sequence[str]) -> list[set[Term]]:
        """Return the distinct terms found in each URL."""
        lines = [_normalize_url_text(url) for url in urls]
        text = "\n".join(["", *lines, ""])
        line_ends = np.cumsum([len(line) + 1 for line in lines])
        matches = defaultdict(list)
        for last_index, (length, term) in (
            self.automaton.iter(text) if len(self.automaton) else ()
        ):
            matches[line_ends.searchsorted(last_index)].append(
                _Match(last_index + 1 - length, last_index + 1, term)
            )
        return [
            _filter_by_word_boundaries(matches[i], text) if i in matches else set()
            for i in range(len(lines))
        ]


def _filter_by_word_boundaries(matches: list[_Match], text: str) -> set[Term]:
    """Return the matched terms that start and end on word boundaries or are allowed ``anywhere``.

    ``matches`` must be sorted by end offset. Hostnames concatenate words, so a match also counts if adjacent
    matches connect it to both word boundaries: ``freebets`` matches two terms, while ``alphabets`` matches none.
    """
    valid_starts = {match.start for match in matches if text[match.start - 1].isspace()}
    valid_ends = {match.end for match in matches if text[match.end].isspace()}
    for match in matches:
        if match.start in valid_starts:
            valid_starts.add(match.end)
    for match in reversed(matches):
        if match.end in valid_ends:
            valid_ends.add(match.start)
    return {
        term
        for start, end, term in matches
        if term.anywhere or (start in valid_starts and end in valid_ends)
    }
