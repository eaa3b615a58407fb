"""Tests for URL rules and the term blocklist. All URLs are synthetic."""

import random
import re

import pytest

from geopadron.llm.queries import URL_RULES
from geopadron.llm.urls import UrlRule, TermBlocklist, classify_urls
from tests.support import frame, sort_rows, collect_sorted_rows


def judged(spark, urls, *options):
    pages = frame(spark, zip(urls), "url string").selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict"
    )
    return classify_urls(pages, *options)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "https://notexample.org/es/porn",
            "notexample.org",
            "/es/porn",
            "org/",
            "allow",
        ),
        ("https://example.org?next=/es/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.com/de/\nhttp://a.org/",
            "É.com",
            "/de/\nhttp://a.org/",
            "com/de/",
            "block",
        ),
        ("example.org/es/xxx", "", "", None, "block"),
        *[(None, "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
    ]
    result = judged(spark, [url for url, *_ in cases], URL_RULES)
    assert collect_sorted_rows(
        result.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(cases)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    verdicts = {
        "http://a.test/VIAGRA2go": "block",
        "http://a.test/%70orn": "block",
        "http://specialist.sussex.test/alphabet": "allow",
        "http://casino.test/casino/casino": "allow",
        "http://casino.test/?q=bonus": "block",
        "http://a.test/free-live": "allow",
        "http://a.test/" + "x/" * 500_000 + "poker_slots": "block",
    }
    assert collect_sorted_rows(
        judged(spark, verdicts).select("url", "verdict")
    ) == sort_rows(verdicts.items())


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(1)
    terms = ["a", "ab", "a-b", "b-a", "bab", "b"]
    urls = ["".join(rng.choices("ab-1", k=10)) for _ in range(300)]
    result = judged(spark, urls, (), TermBlocklist((), dict.fromkeys(terms, 1)))
    for url, matched_terms in collect_sorted_rows(result.select("url", "soft_terms")):
        assert matched_terms == sorted(
            term for term in terms if re.search(f"(?<![ab]){term}(?![ab])", url)
        )


def test_handles_empty_input_and_empty_blocklist_and_rejects_invalid_rule(spark):
    assert judged(spark, []).collect() == []
    assert (
        judged(spark, ["http://xxx.test"], (), TermBlocklist((), {})).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        judged(spark, [], [UrlRule("deny", "a.test")])
