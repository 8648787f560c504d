"""Lists of hosts and paths against plain string comparison."""

from __future__ import annotations

import random
import re

import pytest

from dockflow.llm import url_filter

# Invented addresses.
URLS = ["http://www.Example.NET/en/a?x#y", "https://example.net", "http://net/", "http://a.net/de/x", "x://example.com/de/",
        "http://b.example.com/de", "http://badexample.com/de/", "ftp://org/fr/?q=://net/", "//net/", "net/", None, "", "http://",
        "http:///en/", "http://my-casino.example.com/a", "http://casinos.example.org/", "http://casino.org/fr/x",
        "http://net:80/", "http://.net/", "http://a..net/" + "a/" * 5000, "http://" + "a." * 5000 + "net/", "http://ÄÖ.org/fr/"]


def expected(url: str | None) -> tuple:
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, verdict) for verdict, rules in url_filter.RULES.items() for h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(url_filter.UNWANTED_WORDS) else "allow"


def test_url_report(spark, tmp_path):
    rows = [*enumerate(URLS), (None, URLS[0]), (3, URLS[3])]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = url_filter.url_report(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *expected(u)) for i, u in rows), key=str)


def test_cascade_is_exact_where_filters_are_wrong(spark):
    pick = random.Random(4)
    keys = [f"k{i}" for i in range(4000)]
    chosen = set(pick.sample(keys, 300))
    table = spark.createDataFrame([(k,) for k in keys], "key string")
    cascade = url_filter.build_cascade(spark.createDataFrame([(k,) for k in chosen], "key string"), table, 0.3)
    assert len(cascade) > 3
    answers = url_filter.listed(cascade, url_filter._digests(keys))
    assert {k for k, yes in zip(keys, answers) if yes} == chosen


def test_lists_in_parts(spark):
    rows = spark.createDataFrame([("a.b.c", "/x/y/z"), ("c", "/x"), ("", ""), ("d", "/")], "host string, path string")
    entries = spark.createDataFrame([("c", ""), ("b.c", "/x/"), ("a.b.c", ""), ("b.c", "/x/y/")], "host string, path string")
    got = url_filter.longest_entry(rows, entries, "found", max_entries=1).collect()
    assert {r["host"]: r["found"] for r in got} == {"a.b.c": "b.c/x/y/", "c": "c", "": None, "d": None}
    assert url_filter.longest_entry(rows, entries.limit(0), "found").filter("found IS NULL").count() == 4
    assert url_filter.longest_entry(rows.limit(0), entries, "found").count() == 0
    with pytest.raises(ValueError):
        url_filter.longest_entry(rows, spark.createDataFrame([("a", "/x")], "host string, path string"), "found")
