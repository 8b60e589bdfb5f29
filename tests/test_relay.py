"""The relay's text rules against a plain-Python statement of them."""

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamrelay.functions.text import cut_prefix, cut_prefix_bounded, decode_utf8, relay_json
from streamrelay.plans import relay
from streamrelay.sources.tables import read_table
from streamrelay.streaming.relay import quarantine_columns
from tests import brute

# Edge cases of the cut and the JSON encoding: input, text after the cut, JSON text.
GOLDEN = [
    ("event-0xxx", "0xxx", '{"value_string":"0xxx"}'),
    ("event-", "", '{"value_string":""}'),
    ("abc", "", '{"value_string":""}'),
    ("", "", '{"value_string":""}'),
    (None, None, '{"value_string":null}'),
    ("ABCDEFGH", "GH", '{"value_string":"GH"}'),
    ("çğıöşüZ", "Z", '{"value_string":"Z"}'),
    ("😀😀😀😀😀😀ok", "ok", '{"value_string":"ok"}'),
    ("event-😀", "😀", '{"value_string":"😀"}'),
    ("e\u0301vent-1", "-1", '{"value_string":"-1"}'),  # combining accent: two code points
    ("event-  a ", "  a ", '{"value_string":"  a "}'),
    ('event-a"b\\c\nd', 'a"b\\c\nd', '{"value_string":"a\\"b\\\\c\\nd"}'),
    ("event-\x1f/", "\x1f/", '{"value_string":"\\u001F/"}'),
    ('event-{"k": 1}', '{"k": 1}', '{"value_string":"{\\"k\\": 1}"}'),
]


def test_golden_cases(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "s string")
    rows = df.select(cut_prefix(F.col("s")).alias("t"), relay_json(cut_prefix(F.col("s"))).alias("j")).collect()
    assert [(r.t, r.j) for r in rows] == [(g[1], g[2]) for g in GOLDEN]


def test_bad_bytes_become_replacement_characters(spark):
    df = spark.createDataFrame([(bytes.fromhex("6576656E742DFF41"),), (None,)], "v binary")
    assert [r.s for r in df.select(decode_utf8(F.col("v")).alias("s")).collect()] == ["event-\ufffdA", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40), st.text(max_size=40).map(lambda t: t.encode("utf-8", "surrogatepass"))), min_size=1, max_size=30))
def test_relay_properties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    text = decode_utf8(F.col("value"))
    rows = df.select(
        relay_json(cut_prefix(text)).alias("full"), relay_json(cut_prefix_bounded(text)).alias("bounded")
    ).collect()
    for v, r in zip(values, rows):
        assert r.full == brute.relayed(v)
        assert r.bounded == brute.relayed(v, bounded=True)
        full, bounded = json.loads(r.full)["value_string"], json.loads(r.bounded)["value_string"]
        assert (full is None and bounded is None) or full.startswith(bounded)


def _expected(spark, folder, bounded=False, where=None):
    rows = read_table(spark, folder, "topic_records").where(F.col("topic") == "ingest.readings")
    if where is not None:
        rows = rows.where(where)
    return Counter((r.partition, r.offset, brute.relayed(r.value, bounded)) for r in rows.collect())


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_relay_topic_to_json(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = Counter(tuple(r) for r in relay.relay_topic_to_json(spark, folder).collect())
    assert got == _expected(spark, folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_bounded_projection(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = Counter(tuple(r) for r in relay.relay_bounded_projection(spark, folder).collect())
    assert got == _expected(spark, folder, bounded=True)


def test_replay_time_range(spark, sf001):
    from streamrelay.functions.time import utc_timestamp

    window = (F.col("timestamp") >= utc_timestamp(relay.REPLAY_FROM)) & (F.col("timestamp") < utc_timestamp(relay.REPLAY_TO))
    got = Counter(tuple(r) for r in relay.replay_time_range(spark, sf001).collect())
    assert got == _expected(spark, sf001, where=window)


def test_backfill_by_day(spark, odd):
    got = relay.backfill_relay_by_day(spark, odd).collect()
    expected = Counter()
    for r in read_table(spark, odd, "topic_records").where(F.col("topic") == "ingest.readings").collect():
        expected[(r.timestamp.date(), r.partition, r.offset, brute.relayed(r.value))] += 1
    assert Counter((r.day, r.partition, r.offset, r.value) for r in got) == expected


def test_backfill_rerun_replaces_only_its_days(spark, scratch):
    import datetime as dt

    rows = [(b"event-a", "ingest.readings", 0, 0, dt.datetime(2026, 3, 2, 1)), (b"event-b", "ingest.readings", 0, 1, dt.datetime(2026, 3, 3, 1))]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    relay.backfill_by_day(df, f"{scratch}/out")
    relay.backfill_by_day(df.where("offset = 1").withColumn("value", F.lit(b"event-c")), f"{scratch}/out")
    back = spark.read.schema(relay.BACKFILL_SCHEMA).json(f"{scratch}/out").collect()
    assert sorted((str(r.day), r.value) for r in back) == [
        ("2026-03-02", '{"value_string":"a"}'), ("2026-03-03", '{"value_string":"c"}')
    ]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_with_quarantine(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = Counter(tuple(r) for r in relay.relay_with_quarantine(spark, folder).collect())
    expected = Counter()
    for r in read_table(spark, folder, "topic_records").where(F.col("topic") == "ingest.readings").collect():
        if r.value is not None and not brute.is_utf8(r.value):
            expected[(r.partition, r.offset, "invalid_utf8", None)] += 1
        elif len(brute.relayed(r.value).encode("utf-8")) > 1_572_864:
            expected[(r.partition, r.offset, "oversize", None)] += 1
        else:
            expected[(r.partition, r.offset, "relayed", brute.relayed(r.value))] += 1
    assert got == expected


def test_quarantine_limit_is_inclusive(spark):
    # A value whose JSON is exactly the limit is relayed; one byte more is oversize.
    limit = 40
    body = "x" * (limit - len('{"value_string":""}'))
    rows = [(("event-" + body).encode(),), (("event-" + body + "y").encode(),), (b"\xff\xfe",), (None,)]
    out = quarantine_columns(spark.createDataFrame(rows, "value binary").selectExpr("0 AS partition", "0L AS offset", "value"), limit)
    assert [r.status for r in out.collect()] == ["relayed", "oversize", "invalid_utf8", "relayed"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_resume_from_group(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    commits = [r for r in read_table(spark, folder, "group_offsets").collect()
               if r.group_id == "relay-sql" and r.topic == "ingest.readings"]
    records = [r for r in read_table(spark, folder, "topic_records").collect() if r.topic == "ingest.readings"]
    lo, hi = {}, {}
    for r in records:
        lo[r.partition] = min(lo.get(r.partition, r.offset), r.offset)
        hi[r.partition] = max(hi.get(r.partition, r.offset + 1), r.offset + 1)
    latest = {}
    for c in commits:
        key = (c.committed_at, c.next_offset)
        if c.partition not in latest or key > latest[c.partition]:
            latest[c.partition] = key
    pos = {}
    for p in lo:
        c = latest.get(p)
        pos[p] = c[1] if c is not None and lo[p] <= c[1] <= hi[p] else lo[p]
    expected = Counter((r.partition, r.offset, brute.relayed(r.value)) for r in records if r.offset >= pos[r.partition])
    got = Counter(tuple(r) for r in relay.relay_resume_from_group(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_job_dry_run(spark, data_root, folder_name):
    import re

    folder = f"{data_root}/{folder_name}"
    records = read_table(spark, folder, "topic_records").select("topic", "value").collect()
    want = {}
    for job in read_table(spark, folder, "relay_jobs").collect():
        # The catalogue's projections: the whole text, or a SUBSTRING from 7 with an optional length.
        m = re.search(r"SUBSTRING\(value_string, 7(?:, (\d+))?\)", job.projection)
        rows = [brute.decode(r.value) for r in records if r.topic == job.source_topic]
        outs = []
        for s in rows:
            if s is not None and m:
                s = s[6:6 + int(m.group(1))] if m.group(1) else s[6:]
            outs.append(s)
        sizes = [len(brute.json_field(t).encode()) for t in outs]
        want[job.job_id] = (len(outs), sum(t is None for t in outs), sum(sizes), sum(n > 1_572_864 for n in sizes))
    got = {r.job_id: (r.records, r.null_values, r.output_bytes, r.oversize) for r in relay.relay_job_dry_run(spark, folder).collect()}
    assert got == want


def test_dry_run_reads_a_topic_once(spark, sf001):
    measured = relay.relay_job_dry_run(spark, sf001)
    measured.collect()
    plan = measured._jdf.queryExecution().optimizedPlan().toString()
    scans = {line.split("Relation", 1)[1] for line in plan.splitlines() if "Relation" in line}
    assert len(scans) == len({r.source_topic for r in measured.collect()})
