"""Small units: option mapping, rules, generation laws, histogram buckets, table helpers."""

import fnmatch
import json

import pytest
from pyspark.sql import functions as F

from streamrelay.functions.globs import glob_to_like, rule_predicate
from streamrelay.operators.metrics import EXCLUDE_RULES, INCLUDE_RULES, rule_hits
from streamrelay.operators.throughput import size_histogram
from streamrelay.plans import metrics
from streamrelay.sources.tables import read_table


def test_rule_counts(spark):
    assert len(INCLUDE_RULES) == 17 and len(EXCLUDE_RULES) == 4
    assert glob_to_like("a_b%*") == "a\\_b\\%%"


def test_rules_match_like_globs(spark, odd):
    samples = read_table(spark, odd, "metric_samples").select("scope", "name").distinct().collect()
    rows = [(r.scope, r.name) for r in samples] + [("a_b.JVM.x", "n"), ("x%y:z", "uptime"), ("pod.job.task", "numRecordsIn")]
    df = spark.createDataFrame(rows, "scope string, name string")
    for rule in INCLUDE_RULES + EXCLUDE_RULES:
        got = [r.m for r in df.select(rule_predicate(rule, F.col("scope"), F.col("name")).alias("m")).collect()]
        assert got == [fnmatch.fnmatchcase(s, rule.partition(":")[0]) and (
            not rule.partition(":")[1] or any(fnmatch.fnmatchcase(n, g) for g in rule.partition(":")[2].split(","))
        ) for s, n in rows], rule


def test_metric_filter_and_hits(spark, odd):
    rows = read_table(spark, odd, "metric_samples").collect()

    def matches(rule, r):
        scope_glob, sep, names = rule.partition(":")
        return fnmatch.fnmatchcase(r.scope, scope_glob) and (not sep or any(fnmatch.fnmatchcase(r.name, n) for n in names.split(",")))

    kept = [r for r in rows if any(matches(x, r) for x in INCLUDE_RULES) and not any(matches(x, r) for x in EXCLUDE_RULES)]
    assert metrics.metric_filter(spark, odd).count() == len(kept)
    hits = {r.rule: (r.kind, r.samples) for r in rule_hits(read_table(spark, odd, "metric_samples")).collect()}
    assert list(hits) == INCLUDE_RULES + EXCLUDE_RULES
    for rule in INCLUDE_RULES + EXCLUDE_RULES:
        assert hits[rule][1] == sum(matches(rule, r) for r in rows)


def test_histogram_buckets_at_powers_of_two(spark):
    sizes = [0, 1, 2, 3, 4, 7, 8, 1023, 1024, 1025, (1 << 20) - 1, 1 << 20]
    df = spark.createDataFrame([("t", bytes(n)) for n in sizes] + [("t", None)], "topic string, value binary")
    got = {r.bucket: (r.records, r.min_bytes, r.max_bytes) for r in size_histogram(df).collect()}
    want = {}
    for n in sizes:
        b = -1 if n == 0 else n.bit_length() - 1
        c, lo, hi = want.get(b, (0, n, n))
        want[b] = (c + 1, min(lo, n), max(hi, n))
    want[None] = (1, None, None)
    assert got == want
