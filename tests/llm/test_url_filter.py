"""Test the URL filter against brute-force rule and term matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, substring

from linkwright.llm import url_filter
from linkwright.llm.url_filter import (
    RULE_SCHEMA,
    TermMatcher,
    Vocabulary,
    evaluate_urls,
    filter_allowed_pages,
    build_rule_table,
)
from linkwright.llm.url_terms import TERMS, Term
from linkwright.session import join_summary, create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ascii_lowercase,
    get_executed_plan,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "://",
    "casino.example.net/en/",
    "http://example.net",
    "http://example.net?/en/",
    "http://EXAMPLE.Net/EN/#/en/",
    "http://notexample.net/en/",
    "http://example.net:8080/",
    "http://example.net./",
    "http://.net/",
    "http://net/",
    "x:///de/?next=http://example.com/de/",
    "http://ÉCOLE.İ.org/fr/\nline%zz%ff\x00",
    "http://example.org/" + "a/" * 100_000 + "casino",
]


def find_matching_terms(url, terms):
    text = " ".join(
        "".join(
            c if c.isalpha() else " " for c in unquote(url or "").casefold()
        ).split()
    )
    term_texts = [term.text for term in terms]

    def is_left_boundary(prefix):
        return prefix[-1:] in ("", " ") or any(
            prefix.endswith(s) and is_left_boundary(prefix[: -len(s)])
            for s in term_texts
        )

    def is_right_boundary(suffix):
        return suffix[:1] in ("", " ") or any(
            suffix.startswith(s) and is_right_boundary(suffix[len(s) :])
            for s in term_texts
        )

    return {
        term
        for term in terms
        for match in re.finditer(f"(?={term.text})", text)
        if term.anywhere
        or (
            is_left_boundary(text[: match.start()])
            and is_right_boundary(text[match.start() + len(term.text) :])
        )
    }


def expected_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lowercase(host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    matching_terms = find_matching_terms(url, TERMS)
    strict, soft = (
        sorted(term.text for term in matching_terms if term.strict == is_strict)
        for is_strict in (True, False)
    )
    weight = float(sum(term.weight for term in matching_terms if not term.strict))
    term_verdict = "block" if strict or (len(soft) >= 2 and weight >= 1.5) else "allow"
    *_, verdict, rule = max(matching_rules, default=(term_verdict, None))
    return host, path, rule, verdict, strict, soft, weight


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(11)
    labels = [
        "www",
        "Example",
        "example",
        "free-bets",
        "casino7",
        "essex",
        "hotwin",
        "a",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/de/1",
        "/fr/poker",
        "/ab",
        "/x?ads=1&track=2",
        "#sex",
        "/%63asino",
    ]
    urls = [
        f"https://{'.'.join(rng.choices(labels, k=rng.randrange(1, 4)))}.{tld}{rng.choice(paths)}"
        for tld in rng.choices(["net", "com", "org"], k=1500)
    ]
    return [*enumerate(urls + EDGE_CASE_URLS), (1, urls[1]), (None, urls[2])]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_uses_longest_matching_rule_and_falls_back_to_vocabulary(
    spark, pages, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rules = [
        *RULES,
        ("a.com", "/", "allow"),
        ("com", "/ab", "block"),
        ("a.a.org", "", "allow"),
    ]
    rules += [("a.a.org", "", "block"), RULES[0]]
    invalid_rules = [
        (None, "/", "block"),
        ("org", None, "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
    ]
    verdicts_df = evaluate_urls(
        create_local_df(session, pages, PAGE_SCHEMA),
        create_local_df(session, rules + invalid_rules, RULE_SCHEMA),
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *expected_verdict(url, rules)) for page_id, url in pages],
    )
    assert ("BroadcastHashJoin" in get_executed_plan(verdicts_df)) == (
        broadcast_bytes != "-1"
    )


def test_rule_list_size_is_bounded_for_skewed_host(spark, pages, monkeypatch):
    def join_summary_spy(df, summary_df, *args):
        if "rules" in summary_df.columns:
            list_sizes.append(summary_df.agg(F.max(size("rules"))).first()[0])
        return join_summary(df, summary_df, *args)

    rng, list_sizes = random.Random(3), []
    verdicts = ["allow", "block"]
    rules = [
        (
            "example.com",
            f"/{rng.randrange(10 ** rng.randint(2, 5))}",
            rng.choice(verdicts),
        )
        for _ in range(900)
    ]
    rules += [
        ("com", f"/{rng.randrange(10**9)}0", rng.choice(verdicts)) for _ in range(100)
    ]
    rules += [
        *RULES,
        ("com", "", "allow"),
        ("www.example.com", "/", "block"),
        ("example.com", "/é🛒", "allow"),
    ]
    hosts = ["example.com", "www.example.com", "a.example.com", "notexample.com", "com"]
    rows = pages + [
        (-i, f"http://{rng.choice(hosts)}{path_prefix}{i}")
        for i, (_, path_prefix, _) in enumerate(rules)
    ]
    monkeypatch.setattr(url_filter, "join_summary", join_summary_spy)
    verdicts_df = evaluate_urls(
        create_local_df(spark, rows, PAGE_SCHEMA),
        create_local_df(spark, rules, RULE_SCHEMA),
    )
    assert_same_rows(
        verdicts_df, [(page_id, *expected_verdict(url, rules)) for page_id, url in rows]
    )
    assert max(list_sizes) <= url_filter.MAX_LISTED_RULES


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocked = [
        "casino",
        "CASINO777",
        "%63asino",
        "x/free_spins",
        "mypornsite",
        "free-bets",
        "freebets",
        "hot/win/cash",
    ]
    allowed = [
        "essex",
        "sussex/alphabets",
        "specialist",
        "bets/bets",
        "free/win",
        "poker",
        "occasino",
        "freebetsy",
    ]
    pages_df = create_local_df(
        spark,
        [(0, f"http://example.org/{path}") for path in blocked + allowed],
        PAGE_SCHEMA,
    )
    allowed_df = filter_allowed_pages(pages_df, build_rule_table(spark))
    assert_same_rows(
        allowed_df.select(substring("url", 20, 99)), [(path,) for path in allowed]
    )


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.booleans()),
    st.lists(st.text("abc-1", max_size=12)),
)
@settings(deadline=None, max_examples=300)
def test_automaton_matches_brute_force_term_search(term_specs, urls):
    terms = [Term(text, anywhere=anywhere) for text, anywhere in term_specs.items()]
    assert TermMatcher(terms).find(urls) == [
        find_matching_terms(url, terms) for url in urls
    ]


def test_filter_preserves_input_columns_with_conflicting_names(spark, pages):
    column_names = ("host", "path", "verdict", "best", "hits", "ending", "rules")
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, PAGE_SCHEMA)
    ).withColumns(dict.fromkeys(column_names, lit(1)))
    allowed_df = filter_allowed_pages(
        pages_df, build_rule_table(spark, block=["NET"]), Vocabulary(terms=[])
    )
    assert allowed_df.columns == pages_df.columns
    expected = [
        page
        for page in pages
        if expected_verdict(page[1], [("net", "", "block")])[2] is None
    ]
    assert_same_rows(allowed_df.select("page_id", "url"), expected)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_urls(
        create_local_df(spark, [], PAGE_SCHEMA), build_rule_table(spark, block=["net/"])
    ).isEmpty()
