"""URL rules against a search through the whole list."""

import random

import pytest
from pyspark.sql import functions as F

from streamrelay.llm import url_filter


def by_search(rules, host, path):
    fits = [
        (len(h.split(".")) if h else 0, len(p), v == "block", h + p, v)
        for h, p, v in rules
        if (not h or host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[3:] if fits else None


def test_longest_rule_wins():
    rng = random.Random(2)
    hosts = ["", *[".".join(rng.choice(["a", "b", "com"]) for _ in range(rng.randrange(1, 4))) for _ in range(12)]]
    paths = ["", *["/" + "".join(rng.choice(["x", "y", "/"]) for _ in range(rng.randrange(5))) for _ in range(20)]]
    for _ in range(60):
        rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(12)]
        trie = url_filter.Trie(rules)
        for host in [*hosts, "com.", "..", "xcom"]:
            for path in [*paths, "/xy/y/x/", "//"]:
                assert trie.longest(host, path) == by_search(rules, host, path), (rules, host, path)


def test_urls(spark):
    rules = url_filter.broadcast_rules(
        spark.createDataFrame([("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", None, "block")], "host string, path string, verdict string")
    )
    urls = {
        "https://WWW.example.COM/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://myexample.com/en/\nx": ("myexample.com", "/en/\nx", "com/", "allow"),
        "http://a.net?u=http://b.com/": ("a.net", "", "net", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "//example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    parts = rows.select("url", url_filter.host_and_path(rows.url).alias("at"))
    judged = parts.select("url", "at.*", url_filter.url_verdict(F.col("at.host"), F.col("at.path"), rules).alias("v")).select("url", "host", "path", "v.*")
    assert {r.url: tuple(r[1:]) for r in judged.collect()} == urls
    assert judged.limit(0).collect() == []


def test_refused_lists(spark, monkeypatch):
    rules = spark.createDataFrame([("a", "/", "allow"), ("b", "/", "deny")], "host string, path string, verdict string")
    with pytest.raises(ValueError, match="deny"):
        url_filter.broadcast_rules(rules)
    monkeypatch.setattr(url_filter, "MAX_RULES", 1)
    with pytest.raises(ValueError, match="more than 1 rules"):
        url_filter.broadcast_rules(rules)
