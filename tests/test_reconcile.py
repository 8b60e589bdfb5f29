"""Source-to-sink jobs and text audits against plain-Python versions."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamrelay.operators.reconcile import relay_latency, replay_blocks, unrelayed_ranges, validate_sink_json
from streamrelay.plans import archive, reconcile
from streamrelay.sources.tables import read_table
from tests import brute


def _sides(spark, folder):
    src = {}
    for r in read_table(spark, folder, "topic_records").where(F.col("topic") == "ingest.readings").collect():
        src[(r.partition, r.offset)] = (r.timestamp, brute.relayed(r.value))
    sink = [(r.partition, r.offset, r.timestamp, brute.decode(r.value)) for r in read_table(spark, folder, "sink_records").collect()]
    return src, sink


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reconcile_sink(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    src, sink = _sides(spark, folder)
    exp, act = Counter(t for _, t in src.values()), Counter(t for *_, t in sink)
    want = set()
    for text in set(exp) | set(act):
        e, a = exp.get(text, 0), act.get(text, 0)
        status = "unexpected" if e == 0 else "missing" if a < e else "duplicated" if a > e else "ok"
        want.add((brute.sha(text), e, a, status))
    got = {tuple(r) for r in reconcile.reconcile_sink(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_latency(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    src, sink = _sides(spark, folder)
    first = {}
    for ts, text in src.values():
        first[text] = min(first.get(text, ts), ts)
    want = Counter()
    for p, o, ts, text in sink:
        if text in first:
            micros = round((ts - first[text]).total_seconds() * 1_000_000)
            want[(p, o, micros // 1000)] += 1
    got = Counter(tuple(r) for r in reconcile.relay_latency(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_unrelayed_ranges(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    src, sink = _sides(spark, folder)
    seen = {t for *_, t in sink}
    by_part = defaultdict(list)
    for (p, o), (_, text) in src.items():
        by_part[p].append((o, text not in seen))
    want = set()
    for p, rows in by_part.items():
        run = None
        for o, missing in sorted(rows):
            if missing:
                run = [o, o, 1] if run is None else [run[0], o, run[2] + 1]
            elif run is not None:
                want.add((p, *run))
                run = None
        if run is not None:
            want.add((p, *run))
    got = {tuple(r) for r in reconcile.unrelayed_ranges(spark, folder).collect()}
    assert got == want


class _Members(list):
    pass


def _valid_py(value):
    if value is None or not brute.is_utf8(value):
        return False, None
    try:
        parsed = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_Members)
    except ValueError:
        return False, None
    # Members are kept as pairs so a repeated name counts as a second member.
    doc = dict(parsed) if isinstance(parsed, _Members) and len(parsed) == 1 else None
    if doc is not None and list(doc) == ["value_string"] and (doc["value_string"] is None or isinstance(doc["value_string"], str)):
        return True, doc["value_string"]
    return False, None


def test_sink_json_validation_cases(spark):
    # Made-up sink records covering valid and malformed shapes.
    cases = [b'{"value_string":"a"}', b' {"value_string":null} ', b'{"value_string":1}', b"{'value_string':'a'}",
             b'{"value_string":"a"} x', b'{"value_string":"a","value_string":"b"}', b'{"Value_string":"a"}',
             b'{"value_string":"a\x01"}', b"[1]", b'"x"', b'{"value_string":"\\u001f\\u001F"}', b'{"value_string":{"a":1}}',
             b"{}", b"NaN", b'{"value_string":"a",}', b"\xff", None, b'{"value\\u005fstring":"k"}', b'{"value_string":"x","b":1}',
             b'\t{\n"value_string" :\r"\\ud83d\\ude00" }\n', *[f'{{"value_string":"a"}}{end}'.encode() for end in "\x85\u2028\n"]]
    df = spark.createDataFrame([(0, i, c) for i, c in enumerate(cases)], "partition int, offset long, value binary")
    got = [(r.valid, r.value_string) for r in validate_sink_json(df).orderBy("offset").collect()]
    assert got == [_valid_py(c) for c in cases]


def test_sink_json_validation_table(spark, odd):
    got = {(r.partition, r.offset): (r.valid, r.value_string) for r in reconcile.sink_json_validation(spark, odd).collect()}
    want = {(r.partition, r.offset): _valid_py(r.value) for r in read_table(spark, odd, "sink_records").collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_prefix_mismatch(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = Counter()
    for r in read_table(spark, folder, "topic_records").collect():
        if r.value is None:
            continue
        text = brute.decode(r.value)
        if not text.startswith("event-"):
            want[(r.topic, text[:6])] += 1
    got = {(r.topic, r.head): r.records for r in archive.prefix_mismatch_audit(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sink_replay_blocks(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    by_part = defaultdict(list)
    for r in read_table(spark, folder, "sink_records").collect():
        by_part[r.partition].append((r.offset, brute.decode(r.value)))
    want = set()
    for p, rows in by_part.items():
        first = {}
        for o, text in rows:
            first[text] = min(first.get(text, o), o)
        run = None
        for o, text in sorted(rows):
            if o > first[text]:
                run = [o, o, 1, first[text]] if run is None else [run[0], o, run[2] + 1, min(run[3], first[text])]
            elif run is not None:
                want.add((p, *run))
                run = None
        if run is not None:
            want.add((p, *run))
    got = {tuple(r) for r in reconcile.sink_replay_blocks(spark, folder).collect()}
    assert got == want and len(want) > 0


@pytest.fixture()
def small_tasks(spark):
    """Settings under which a few hundred kilobytes count as a skewed partition."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


def test_a_very_common_text_is_split_over_tasks(spark, small_tasks):
    # 19 of 20 records share one text.
    n = 200_000
    text = F.when(F.col("id") % 20 == 0, F.sha2(F.col("id").cast("string"), 256)).otherwise(F.sha2(F.lit("same"), 256))
    rows = spark.range(0, n, 1, 8).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), text.alias("d")
    )
    late = relay_latency(rows, rows)
    missing, again = unrelayed_ranges(rows, rows.where("offset < 1000")), replay_blocks(rows)
    # Text 1 is the common one's first; every twentieth text is its own first.
    assert late.agg(F.count("*"), F.sum("latency_ms")).first() == (n, sum((i - 1) * 1000 for i in range(n) if i % 20))
    assert missing.agg(F.count("*"), F.sum("records")).first() == (n // 20 - 50, n // 20 - 50)
    assert again.agg(F.count("*"), F.sum("records")).first() == (n // 20, n - n // 20 - 1)
    for result in (late, missing, again):
        result.collect()
        assert "SortMergeJoin(skew=true)" in result._jdf.queryExecution().executedPlan().toString()
