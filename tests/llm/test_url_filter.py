"""Tests for URL rule matching, checked against a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.queries import URL_RULES
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    RuleTrie,
    apply_url_rules,
)
from holdfast.sources.tables import create_small_dataframe

HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)
EXPECTED_VERDICTS = {
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "HTTPS://WWW.Example.COM/en/?q=/x#y": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://a.www.example.com/en/a\nb": (
        "a.www.example.com",
        "/en/a\nb",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://example.com?to=/en/": ("example.com", "", None, "unknown"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "unknown"),
    "ftp://É.net/fr/http://example.com/": (
        "É.net",
        "/fr/http://example.com/",
        "net/fr/",
        BLOCK,
    ),
    f"x://{'a.' * 9999}net/es/{'b/' * 9999}": (
        f"{'a.' * 9999}net",
        f"/es/{'b/' * 9999}",
        "net/es/",
        BLOCK,
    ),
    "example.com/en/": ("", "", None, "unknown"),
    "": ("", "", None, "unknown"),
    None: ("", "", None, "unknown"),
}


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from([ALLOW, BLOCK])), max_size=30),
    HOSTS,
    PATHS,
)
@settings(deadline=None, max_examples=300)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        (
            len(rule_host + rule_path),
            len(rule_host.split(".")) if rule_host else 0,
            verdict,
            rule_host + rule_path,
        )
        for rule_host, rule_path, verdict in rules
        if (not rule_host or host and f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(matches, default=None)


def test_block_takes_precedence_on_tie_and_invalid_verdict_raises():
    assert (
        RuleTrie([("a", "/", BLOCK), ("a", "/", ALLOW)]).longest_match("a", "/x")[2]
        == BLOCK
    )
    with pytest.raises(ValueError, match="maybe"):
        RuleTrie([("a", "/", "maybe")])


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 250], ids=["one trie", "several tries"]
)
def test_url_rules_return_expected_verdicts(spark, shard_bytes):
    rows = [(url, "old", "own") for url in EXPECTED_VERDICTS] * 2
    pages_df = create_small_dataframe(
        spark, rows, "url string, host string, match string"
    )
    rules_df = create_small_dataframe(
        spark,
        [*URL_RULES, ("NET", "/es/", BLOCK), (None, None, None), ("org", None, BLOCK)],
        RULES_SCHEMA,
    )
    actual = apply_url_rules(pages_df, rules_df, "unknown", shard_bytes).collect()
    assert len(actual) == 2 * len(EXPECTED_VERDICTS) and {
        row.match for row in actual
    } == {"own"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == EXPECTED_VERDICTS


def test_defaults_to_allow_without_rules(spark):
    pages_df = create_small_dataframe(spark, [("http://example.com/",)], "url string")
    assert apply_url_rules(
        pages_df, create_small_dataframe(spark, [], RULES_SCHEMA)
    ).first()[3:] == (None, ALLOW)
