"""Test the URL trie against a brute-force scan of all rules."""

import random

import pytest

from pricetrail.llm import url_filter
from pricetrail.llm.url_filter import UrlTrie, classify_urls
from tests.llm.corpus import create_df, with_clashing_columns
from tests.support import row_multiset


def test_rule_precedence_is_longest_host_then_longest_path_then_block():
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, 3)))

    def random_path() -> str:
        return rng.choice(["", "/" + "".join(rng.choices("/12", k=rng.randrange(5)))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    allow, block = (
        [h + p for h, p, verdict in rules if verdict == v] for v in ("allow", "block")
    )
    trie = UrlTrie(allow, block)
    for host, path in ((random_host(), random_path()) for _ in range(5_000)):
        matches = [
            (len(h), len(p), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert trie.match(host, path) == (max(matches)[2:] if matches else None)


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/en/1" + "/x" * 50_000
    expected = [
        (
            "HTTP://W.Example.ORG/en/12?/#f",
            "w.example.org",
            "/en/12",
            "Example.org/en/1",
            "block",
        ),
        ("//example.org/en/1", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
        ("x://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("x://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        ("x://example.org?/en/1", "example.org", "", None, "block"),
        ("x://org:80/", "org:80", "/", None, "block"),
        ("?://É.org/a\nb://c", "É.org", "/a\nb://c", "org/", "allow"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "Example.org/en/1",
            "block",
        ),
    ]
    pages = with_clashing_columns(
        create_df(spark, [row[:1] for row in expected], "url string, rule int")
    )
    rules = UrlTrie(allow=["org/"], block=["Example.org/en/1"])
    result_df = classify_urls(pages, rules, default="block")
    assert row_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(expected)
    assert classify_urls(pages.limit(0), rules).isEmpty()


def test_rejects_rules_without_host_or_over_broadcast_limit():
    with pytest.raises(ValueError, match="names no host"):
        UrlTrie(block=["/path"])
    with pytest.raises(ValueError, match="exceed"):
        UrlTrie(block=["a" * (url_filter.MAX_RULE_CHARACTERS + 1)])
