"""Tests for URL rules, canonicalization and exact blocklisting despite Bloom filter false positives. URLs are synthetic."""

import pytest
from pyspark.sql.functions import concat, lit

from starmart.llm.bloom import BlockedBloomFilter
from starmart.llm.url_filter import UrlRule, classify_urls, with_blocklist_flag
from starmart.operators.frames import create_literal_df
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import with_extra_columns

RULES = [
    UrlRule("test", "/", "block"),
    UrlRule("good.test", "/en/", "allow"),
    UrlRule("a.tie.example", "/", "allow"),
    UrlRule("tie.example", "/x/", "block"),
]
LONG_PATH = "/p" * 50_000
LISTED_URLS = [
    "bad.example/a?x=1&y=2",
    "good.test/en/listed",
    f"bad.example{LONG_PATH}",
]

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "bad.example/a?x=1&y=2": ("", "", None, "allow"),
    "http://A.Test/?to=http://b/c": ("a.test", "/", "test/", "block"),
    "http://a.test": ("a.test", "", None, "allow"),
    "http://a.contest/": ("a.contest", "/", None, "allow"),
    "http://É.test:8080/A\n#/b": ("É.test:8080", "/A\n", None, "allow"),
    "http://good.test/en/listed": ("good.test", "/en/listed", "good.test/en/", "allow"),
    "http://m.good.test/EN/": ("m.good.test", "/EN/", "test/", "block"),
    "http://a.tie.example/x/": ("a.tie.example", "/x/", "tie.example/x/", "block"),
    "ftp://me@WWW.bad.example.:443/a/?y=2&utm_source=z&x=1#top": (
        "me@www.bad.example.:443",
        "/a/",
        None,
        "block",
    ),
    "http://bad.example/a?x=1": ("bad.example", "/a", None, "allow"),
    f"http://bad.example{LONG_PATH}": ("bad.example", LONG_PATH, None, "block"),
    f"http://bad.example{LONG_PATH}x": ("bad.example", f"{LONG_PATH}x", None, "allow"),
}


def make_urls_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], {"url": "string"})


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        concat(lit("http://site.example/"), "id").alias("url"), "id"
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    blocklist_df = make_urls_df(
        spark, [*(f"https://{url}" for url in LISTED_URLS * 2), None, "no scheme"]
    )
    pages_df = with_extra_columns(
        make_urls_df(spark, [*EXPECTED_VERDICTS] * 2),
        "HOST",
        "verdict",
        "listed",
        "block",
        "words",
        "key",
    )
    result_df = classify_urls(pages_df, RULES, blocklist_df).select(
        "url", "host", "path", "rule", "verdict", "block", "key"
    )
    assert_rows_equal(
        result_df,
        [(url, *verdict, "mine", "mine") for url, verdict in EXPECTED_VERDICTS.items()]
        * 2,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(make_numbered_urls_df(spark, 5000))
    hits = [
        row.id
        for row in bloom.probe(make_numbered_urls_df(spark, 50_000), "url", "hit")
        .filter("hit")
        .collect()
    ]
    assert set(hits) >= set(range(5000))
    assert len(hits) < 5000 + 0.005 * 45_000


@pytest.mark.usefixtures("nothing_is_small")
def test_hash_join_removes_false_positives_from_saturated_bloom_filter(spark):
    flagged_df = with_blocklist_flag(
        make_numbered_urls_df(spark, 600),
        make_numbered_urls_df(spark, 0, 600, 2),
        max_bytes=64,
    )
    assert "ShuffledHashJoin" in get_physical_plan(flagged_df)
    assert_rows_equal(
        flagged_df.select("id", "listed"), [(i, i % 2 == 0) for i in range(600)]
    )


def test_handles_empty_rules_blocklist_and_pages(spark):
    assert_rows_equal(
        classify_urls(
            make_numbered_urls_df(spark, 1), [], make_urls_df(spark, [])
        ).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert classify_urls(
        make_urls_df(spark, []), RULES, make_numbered_urls_df(spark, 1)
    ).isEmpty()
