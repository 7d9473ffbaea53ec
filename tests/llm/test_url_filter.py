"""URL verdicts: parts, rules, spellings, and the list against a plain set."""

from __future__ import annotations

import re

from followtrack.llm import url_filter
from followtrack.llm.url_filter import Rule, judge


def test_parts_and_rules(spark):
    cases = [  # url, host, path, rule, verdict
        ("https://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://shop.com/de/a://b", "shop.com", "/de/a://b", "com/de/", "block"),
        ("no host", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("http://É.NET/list/", "É.net", "/list/", None, "block"), ("http://a\nb.net/", "a\nb.net", "/", None, "allow"),
        ("http://é.net/list", "é.net", "/list", None, "allow"),
    ]
    df = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id int, url string, Rule string")
    listed = spark.createDataFrame([("https://É.net:443/list?utm_source=x",), (None,), ("junk",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(df, listed).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert judge(df.limit(0), listed).count() == 0 and judge(df, listed.limit(0)).count() == len(cases)


def test_other_columns_come_back_unchanged(spark):
    names = ["url", "key", "block", "listed", "w0", "_url", "_maybe", "row"]
    df = spark.createDataFrame([("http://a.net/1", *names[1:]), ("http://a.net/2", *names[1:])], names)
    listed = spark.createDataFrame([("http://a.net/1",)], "url string")
    got = judge(df, listed)
    assert got.columns == [*names, "host", "path", "rule", "verdict"]
    assert {(*r[1:8], r.verdict) for r in got.collect()} == {(*names[1:], "block"), (*names[1:], "allow")}


def test_list_has_no_false_positives_or_misses(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 4)  # an overfull filter only costs time
    urls = spark.range(3000).selectExpr("concat('http://h', id % 50, '.net/p/', id, '?b=1&a=2') as url").repartition(5)
    listed = spark.range(0, 3000, 3).selectExpr("concat('https://H', id % 50, '.net/p/', id, '/?a=2&b=1#top') as url")
    got = judge(urls.union(urls), listed, (Rule("allow", "h1.net"),)).collect()
    assert len(got) == 6000
    for r in got:
        number = int(re.search(r"/p/(\d+)", r.url)[1])
        assert (r.verdict == "block") == (number % 3 == 0 and number % 50 != 1)


def test_filter_passes_few_unlisted_urls(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    others = spark.range(10_000, 30_000).selectExpr("xxhash64(id) as key")
    bloom = url_filter.bloom_filter(keys, 4000 * url_filter.BITS_PER_URL // 256)
    for rows, least, most in ((keys, 4000, 4000), (others, 0, 400)):
        hit = " and ".join(f"w{i} & b{i} <> 0" for i in range(8))
        tested = rows.select("*", url_filter._block(250), *[b.alias(f"b{i}") for i, b in enumerate(url_filter._bits(rows.key))])
        assert least <= tested.join(bloom, "block").where(hit).count() <= most
