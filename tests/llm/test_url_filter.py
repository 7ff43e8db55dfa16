"""Test URL filtering rules on synthetic URLs."""

import re
from random import Random

import pytest

from tests.support import assert_same_rows
from zonetally.llm.queries import SITE_RULES
from zonetally.llm.url_filter import (
    index_rules,
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from zonetally.operators import skew

PAGES_SCHEMA = "page_id long, url string"
PATTERNS_SCHEMA = "action string, pattern string"
LONG_PATH = "/" + "a/" * 50_000
CASES = {
    "http://x.net/a": ("x.net", "/a", "net/", "block", None),
    "http://net/": ("net", "/", "net/", "block", None),
    "http://x.net?a=/": ("x.net", "", None, "allow", None),
    "http://x.net:80/": ("x.net:80", "/", None, "allow", None),
    "http://planet/": ("planet", "/", None, "allow", None),
    "HTTP://A.Example.NET/en/#x": (
        "a.example.net",
        "/en/",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow", None),
    "http://a.com/x.example.com/de/": (
        "a.com",
        "/x.example.com/de/",
        None,
        "allow",
        None,
    ),
    "http://casino.org/fr/1": ("casino.org", "/fr/1", "org/fr/", "allow", None),
    "http://É.org/?u=http://CASINO": ("É.org", "/", None, "block", "^casino^"),
    "http://casinos.org/": ("casinos.org", "/", None, "allow", None),
    f"http://x.net{LONG_PATH}": ("x.net", LONG_PATH, "net/", "block", None),
    "x.net/": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


@pytest.fixture(scope="module")
def rules(frame):
    sites_df = frame(
        [*SITE_RULES * 2, ("block", None, "/")],
        "action string, host string, path string",
    )
    patterns_df = frame(
        [("block", "^casino^"), ("allow", "^casino^"), (None, "a")], PATTERNS_SCHEMA
    )
    return build_site_rules(sites_df).union(build_pattern_rules(patterns_df))


def test_site_rules_override_patterns_and_longest_match_wins(frame, rules, capsys):
    rows = [*enumerate(CASES), (0, "http://x.net/a"), (0, ""), (None, "http://net/")]
    classified_df = classify_urls(
        frame(rows, PAGES_SCHEMA, "host rule verdict key token"), rules
    )
    assert_same_rows(classified_df.collect(), [(n, *CASES[url]) for n, url in rows])
    classified_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_rule_index_finds_all_matches_with_broadcast_disabled(frame, monkeypatch):
    def matches(pattern: str, url: str) -> bool:
        wildcards = {"*": ".*", "^": "(^|$|[^a-z0-9])"}
        return bool(
            re.search("".join(wildcards.get(c) or re.escape(c) for c in pattern), url)
        )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = Random(0)
    urls = ["".join(rng.choices("abc./(", k=12)) for _ in range(300)]
    patterns = [
        "".join(rng.choices("aabbcc./(*^", k=rng.randint(4, 7))) for _ in range(200)
    ]
    rules_df = build_pattern_rules(
        frame([("block", pattern) for pattern in patterns], PATTERNS_SCHEMA)
    )
    actual_df = classify_urls(frame(enumerate(urls), PAGES_SCHEMA), rules_df).select(
        "page_id", "pattern"
    )
    ranked = sorted(patterns, key=lambda pattern: (len(pattern), pattern), reverse=True)
    expected = [
        next((pattern for pattern in ranked if matches(pattern, url)), None)
        for url in urls
    ]
    assert_same_rows(actual_df.collect(), enumerate(expected))


def test_rule_is_indexed_by_rarest_complete_token(frame):
    patterns = ["/common/rare/", "/common/rar", "ra*re"]
    rules_df = build_pattern_rules(
        frame([("block", pattern) for pattern in patterns], PATTERNS_SCHEMA)
    )
    tokens_df = frame([("common",), ("common",), ("rare",)], "token string")
    indexed_df = index_rules(rules_df, tokens_df).select("name", "token")
    assert_same_rows(indexed_df.collect(), zip(patterns, ["rare", "common", ""]))


def test_empty_tables(frame, rules):
    assert classify_urls(frame([], PAGES_SCHEMA), rules).collect() == []
    assert (
        classify_urls(frame([(1, "http://net/")], PAGES_SCHEMA), rules.limit(0))
        .first()
        .verdict
        == "allow"
    )
