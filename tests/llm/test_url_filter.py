"""Verdicts equal a plain walk over rules and list, and the filters make no mistake on the corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from ovenflow.llm import url_filter
from ovenflow.llm.queries import URL_RULES

URLS = {
    "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
    "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
    "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
    "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://bad.org/fr/": ("bad.org", "/fr/", "org/fr/", "allow"),
    "http://bad.org/en": ("bad.org", "/en", None, "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "x://net?/": ("net", "", None, "allow"),
    "www.example.net/": ("", "", None, "allow"),
    "a\n://É.ORG:80/fr/://": ("É.org:80", "/fr/://", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "https://y.com/" + "a" * 100_000: ("y.com", "/" + "a" * 100_000, None, "allow"),
}


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(u, 1) for u in [*URLS, None, "http://bad.org/en"]], "url string, host int")
    for found in (url_filter.judge_urls(pages, URL_RULES, F.col("key") == "bad.org").collect(),):
        assert len(found) == len(URLS) + 2
        for r in found:
            assert (r["host"], r["path"], r["rule"], r["verdict"]) == URLS[r["url"]]
    assert url_filter.judge_urls(pages.limit(0), URL_RULES, F.lit(True)).collect() == []


def test_cascade_is_exact(spark, monkeypatch):
    keys = spark.range(30_000).select(F.concat(F.lit("h"), "id").alias("key"), (F.hash("id") % 10 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys, F.col("listed"))
    assert len(levels) > 1
    assert keys.where(url_filter.in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0
    pages = keys.select(F.concat(F.lit("x://"), "key", F.lit("/")).alias("url"))
    listed = F.hash("key") % 10 == 0
    expected = {r["key"] for r in keys.where(listed).collect()}
    for most in (url_filter.MAX_KEYS, 10):  # the second is too few for the plan, so hosts are joined
        monkeypatch.setattr(url_filter, "MAX_KEYS", most)
        got = url_filter.judge_urls(pages, [], listed).where("verdict = 'block'").collect()
        assert {r["host"] for r in got} == expected
