"""URL verdicts against a direct search through all rules."""

from __future__ import annotations

import re

from orderlens.llm import url_rules

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.example.com", "", "allow"), ("a.example.com", "/de/x", "block"), ("ab.com", "/", "allow"), ("ab.com", "/", "block"),
]
URLS = [
    None, "", "no scheme", "http://", "https://Example.NET/en/page?x=1", "http://example.net", "http://example.net/de/", "http://x.y.example.net/en/#f",
    "http://example.com/de/1", "http://sub.example.com/de", "http://a.example.com/de/x1", "http://a.example.com/de/y", "http://notexample.com/de/",
    "ftp://org/fr/", "http://w.org/fr/a?b#c", "http://w.org?/fr/", "http://ab.com/", "http://net/", "http://net./", "a://b://c.net/d", "http://É.net/",
]


def verdict(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, table).collect()}


def test_longest_rule_wins(spark):
    assert judge(spark, URLS) == {i: verdict(u) for i, u in enumerate(URLS)}


def test_ranges_and_hot_hosts(spark):
    urls = [f"http://h{i % 97}.example.{('com', 'net', 'org')[i % 3]}/{('de', 'en', 'fr')[i % 7 % 3]}/{i}" for i in range(3000)]
    urls += ["http://hot.example.net/en/1"] * 3000
    assert judge(spark, urls) == {i: verdict(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    assert judge(spark, []) == {}
    assert judge(spark, ["http://a.net/"], []) == {0: ("a.net", "/", None, "allow")}


def test_more_rules_than_fit_in_a_batch(spark):
    rules = [(f"h{i}.example.com", "/", ("allow", "block")[i % 2]) for i in range(25_000)]
    assert judge(spark, ["http://h7.example.com/x"], rules) == {0: ("h7.example.com", "/x", "h7.example.com/", "block")}
