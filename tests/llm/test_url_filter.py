"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    UrlRule,
    canonical_url,
    drop_blocked,
    classify_urls,
)
from tests.comparing import collect_rows, collect_values

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "net", "/es/"),
    UrlRule(BLOCK, "net", "/es/"),
]


def make_numbered_urls(spark, start, stop):
    url = F.format_string("https://h%d.example.org/p/%d", F.col("id") % 7, "id").alias(
        "url"
    )
    return spark.range(start, stop).select(F.col("id").alias("page_id"), url)


def test_canonical_url_normalizes_equivalent_urls(table):
    expected = {
        " HTTPS://user:pw@WWW.Example.org.:443/a//b/./c/../index.html#top\n": "example.org/a/b",
        "example.org/a/b/?utm_source=feed&gclid=1": "example.org/a/b",
        "//example.org/%61/%7e%2f%zz%?z=1&&a=%c3%a9": "example.org/a/~%2F%zz%?a=%C3%A9&z=1",
        "http://example.org:8080/../../A?utmost=1": "example.org:8080/A?utmost=1",
        "example.org?next=http://example.net/": "example.org?next=http://example.net/",
        "http://É.example.org": "É.example.org",
        "http:///path": None,
        "": None,
        None: None,
    }
    urls_df = table(enumerate(expected), PAGES_SCHEMA).withColumn(
        "url", canonical_url(F.col("url"))
    )
    assert collect_values(urls_df, "url", "page_id") == list(expected.values())


def test_longest_matching_rule_takes_precedence_over_blocklist(table):
    long_path = "/" + "a/" * 100_000
    expected = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com/bad": ("example.com", "/bad", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://net/es/": ("net", "/es/", "net/es/", BLOCK),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        "https://www.example.org/bad/#a://b/": (
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        "http://example.org/bad?page=2": ("example.org", "/bad", None, ALLOW),
        "http://example.org" + long_path: ("example.org", long_path, None, BLOCK),
        "x\n://É\n/\n": ("É\n", "/\n", None, ALLOW),
        "example.org/bad": ("", "", None, BLOCK),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocked_urls = [
        "example.org/bad",
        "example.org/bad",
        "example.com/bad",
        "example.org" + long_path,
    ]
    blocklist = Blocklist.of(table(enumerate([*blocked_urls, "", None]), PAGES_SCHEMA))
    classified_df = classify_urls(
        table(enumerate(expected), PAGES_SCHEMA), blocklist, RULES
    )
    actual = collect_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = Blocklist.of(make_numbered_urls(spark, 0, 5_000)).bloom
    urls_df = make_numbered_urls(spark, 0, 25_000).withColumn(
        "url", canonical_url(F.col("url"))
    )
    candidate_ids = collect_values(
        bloom.screen(urls_df, "url").filter("possible"), "page_id", "page_id"
    )
    assert (
        candidate_ids[:5_000] == list(range(5_000))
        and len(candidate_ids) - 5_000 < 0.01 * 20_000
    )


@pytest.mark.parametrize("max_bytes", [64, 1 << 20])
def test_join_eliminates_bloom_filter_false_positives(spark, no_broadcasts, max_bytes):
    blocklist = Blocklist.of(make_numbered_urls(spark, 0, 900), max_bytes=max_bytes)
    assert blocklist.bloom.size * 64 <= max_bytes
    allowed_df = drop_blocked(make_numbered_urls(spark, 600, 3_000), blocklist)
    assert collect_values(allowed_df, "page_id", "page_id") == list(range(900, 3_000))


def test_preserves_duplicate_rows_and_conflicting_columns_without_python_udfs(table):
    rows = [(1, "http://example.org/bad")] * 3 + [(None, "http://example.org/good")] * 2
    conflicting_cols = ["row", "block", "word_0", "possible", "origin", "a.b"]
    pages_df = table(rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys([*conflicting_cols, "verdict"], F.lit("mine"))
    )
    blocklist = Blocklist.of(pages_df.filter("page_id = 1"))
    allowed_df = drop_blocked(pages_df, blocklist)
    assert (
        allowed_df.columns == pages_df.columns
        and allowed_df.collect() == [(*rows[-1], *["mine"] * 7)] * 2
    )
    classified_df = classify_urls(pages_df, blocklist)
    assert Counter(row.verdict for row in classified_df.collect()) == {
        BLOCK: 3,
        ALLOW: 2,
    }
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input_and_empty_blocklist(table):
    empty_df = table([], PAGES_SCHEMA)
    page_df = table([(1, "http://example.org/")], PAGES_SCHEMA)
    assert classify_urls(empty_df, Blocklist.of(page_df), RULES).isEmpty()
    assert collect_rows(classify_urls(page_df, Blocklist.of(empty_df)), "verdict") == [
        (ALLOW,)
    ]
