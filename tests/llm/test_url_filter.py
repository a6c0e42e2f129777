"""Tests for URL filter rules and alias resolution. All URLs and pages are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from feedlens.llm.queries import URL_RULES
from feedlens.llm.url_filter import filter_urls
from feedlens.llm.urls import extract_redirect_targets, normalise_url
from tests.llm.corpora import with_colliding_columns


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(rules, "action string, host string, path string")
    redirects = redirects and spark.createDataFrame(
        redirects, "source string, target string"
    )
    return (
        filter_urls(with_colliding_columns(pages_df), rules, redirects)
        .sort("page_id")
        .collect()
    )


def make_canonical_link_html(url: str) -> str:
    return f'<head><link href="{url}" rel="canonical"></head>'


def test_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "ftp://É.com/de/x://y.org/": ("É.com", "/de/x://y.org/", "com/de/", "block"),
        "https://shop.com:8080/de/": ("shop.com:8080", "/de/", None, "allow"),
        "https://a.com/de/"
        + "x" * 100_000: ("a.com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, [(url, None) for url in expected] * 2)
    assert [row[1:5] for row in actual] == list(expected.values()) * 2


def test_block_propagates_to_aliases_unless_allow_takes_precedence(spark):
    blocked_url = "https://a.com/de/1"
    conflicting_url = "https://a.com/de/2"
    hops = [f"https://short.net/{n}" for n in range(40)] + [blocked_url]
    pages = [
        ("https://mirror.net/1", make_canonical_link_html(blocked_url)),
        ("http://www.mirror.net/1/?utm_source=x#top", ""),
        ("https://b.net/", f"<META HTTP-EQUIV=refresh CONTENT='0; URL={hops[0]}'>"),
        (
            "https://c.net/",
            f"<!-- {make_canonical_link_html(blocked_url)} --><a href='{blocked_url}'>a mere link</a>",
        ),
        ("https://library.org/2", make_canonical_link_html(conflicting_url)),
        ("https://mirror.net/2", make_canonical_link_html(conflicting_url)),
        (conflicting_url, make_canonical_link_html(conflicting_url)),
    ]
    actual = run_url_filter(
        spark,
        pages,
        redirects=[*zip(hops, hops[1:]), (hops[3], hops[0]), (None, conflicting_url)],
    )
    assert [(row.verdict, row.reason, row.decided_by) for row in actual] == [
        *[("block", "blocked_alias", blocked_url)] * 3,
        ("allow", "default", None),
        ("allow", "rule", None),
        ("allow", "allowed_alias", "https://library.org/2"),
        ("block", "rule", None),
    ]


def test_handles_many_pages_with_same_canonical_url(spark):
    html = [make_canonical_link_html("//hub.com/de/"), "", None]
    actual = run_url_filter(
        spark, [(f"https://site.net/{n}", html[n % 3]) for n in range(3000)]
    )
    assert [row.verdict for row in actual] == ["block", "allow", "allow"] * 1000


def test_allow_wins_ties_and_invalid_rules_are_ignored_or_rejected(spark):
    rules = [("block", "A.net", "/"), ("allow", "a.net", "/")]
    rules += [("block", None, "/x"), (None, "a.net", "/x")]
    (row,) = run_url_filter(spark, [("https://a.net/x", "")], rules * 2)
    assert (row.rule, row.verdict) == ("a.net/", "allow")
    with pytest.raises(SparkRuntimeException, match="deny"):
        run_url_filter(spark, [], [("deny", "net", "/")])


def test_resolves_relative_links_against_page_url(spark):
    expected = {
        "/top?a=1&amp;b=2": ["http://a.net/top?a=1&b=2"],
        "next.html": ["http://a.net/x/y/next.html"],
        "./../up/": ["http://a.net/x/up/"],
        "?page=2": ["http://a.net/x/y/z?page=2"],
        "//b.net/": ["http://b.net/"],
        "#part": [],
        "mailto:nobody": [],
    }
    pages_df = spark.createDataFrame(
        [[make_canonical_link_html(link)] for link in expected], ["html"]
    )
    targets_df = pages_df.select(
        extract_redirect_targets(lit("http://a.net/x/y/z?q"), col("html"))
    )
    assert [row[0] for row in targets_df.collect()] == list(expected.values())


def test_normalise_url_preserves_content_identifying_components(spark):
    expected = {
        "HTTP://M.a.net:80/p/index.html?utm_a=1&page=2&ref=x#f": "https://a.net/p?page=2",
        "https://m.net/P?href=1": "https://m.net/P?href=1",
        "no address": None,
    }
    urls_df = spark.createDataFrame([[url] for url in expected], ["url"])
    normalised_df = urls_df.select(normalise_url(col("url")))
    assert [row[0] for row in normalised_df.collect()] == list(expected.values())


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, []) == []
    assert (
        run_url_filter(spark, [("https://a.com/de/", "")], rules=[])[0].verdict
        == "allow"
    )
