"""Overdue records, stalled groups, load-test runs and erased keys against plain Python, over any batches and restarts."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streamrelay.plans import archive, live
from streamrelay.sources.tables import ENVELOPE, SCHEMAS, read_table
from streamrelay.sources.versioned import VersionedTable
from streamrelay.streaming import alarms, load_runs
from streamrelay.streaming.runner import DRAIN, await_drained
from tests import brute
from tests.test_hand_worked import at
from tests.test_streaming import _drop_last_commit

FOLDERS = ["sf0.01", "odd"]
UNTIL = dt.datetime(2026, 3, 16)
NOTHING = object()


def sink_text(value):
    """The text a sink value holds, or NOTHING."""
    try:
        pairs = json.loads(brute.decode(value), object_pairs_hook=list)
    except (TypeError, ValueError):
        return NOTHING
    valid = isinstance(pairs, list) and len(pairs) == 1 and isinstance(pairs[0], tuple) and pairs[0][0] == "value_string"
    return pairs[0][1] if valid and isinstance(pairs[0][1], str | None) else NOTHING


def source_texts(value):
    text = brute.decode(value)
    return {None} if text is None else {text[6:], text[6:106]}


def overdue(records, sink, until=UNTIL):
    held = defaultdict(list)
    for r in sink:
        held[sink_text(r.value)].append(r.timestamp)
    found = set()
    for r in records:
        due = r.timestamp + dt.timedelta(minutes=5)
        on_time = any(r.timestamp <= t <= due for text in source_texts(r.value) for t in held.get(text, []))
        if not on_time and due <= until and r.timestamp >= dt.datetime(1970, 1, 1):
            found.add((r.partition, r.offset, due))
    return found


def once(rows):
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_overdue_relays(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = read_table(spark, folder, "topic_records").where("topic = 'ingest.readings'").collect()
    got = once([tuple(r) for r in live.overdue_relays(spark, folder).collect()])
    assert got == overdue(records, read_table(spark, folder, "sink_records").collect())


def replay(spark, scratch, events, schema, start, parts=4):
    """Let ``events`` arrive in order of time in several parts, and repeat a batch."""
    rows = sorted(events.collect(), key=lambda r: r.t)
    cuts = [rows[len(rows) * i // parts].t for i in range(1, parts)]
    for i in range(parts):
        part = [r for r in rows if sum(r.t >= c for c in cuts) == i]
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch}/in")
        await_drained(start(spark.readStream.schema(schema).parquet(f"{scratch}/in")))
        if i == 1:
            _drop_last_commit(f"{scratch}/cp")  # the next run repeats the last batch


def test_overdue_across_batches_and_replays(spark, scratch):
    # Made-up messages with few texts, so that sink records of one text stand before, within and after its five minutes.
    rng = random.Random(4)
    records = [(None, rng.choice([None, b"", b"event-a", b"event-b", b"event-" + b"c" * 200]), "t", 0, i, at(rng.randrange(9000)), 0) for i in range(80)]
    texts = ["null", '""', '"a"', '"b"', '"%s"' % ("c" * 100), '"%s"' % ("c" * 200), "1"]
    sink = [(None, b'{"value_string":%s}' % rng.choice(texts).encode(), "s", 0, i, at(rng.randrange(9000)), 0) for i in range(60)]
    records, sink = spark.createDataFrame(records + records[:9], ENVELOPE), spark.createDataFrame(sink, ENVELOPE)
    end = spark.createDataFrame([(at(20_000),)], "end timestamp")
    events = alarms.relay_events(records, sink).unionByName(alarms.tick(end, "end", alarms.RELAY_EVENT))
    until = int(at(9000).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    replay(spark, scratch, events, alarms.RELAY_EVENT, lambda s: alarms.overdue_relays(s, f"{scratch}/out", f"{scratch}/cp", until, trigger=DRAIN))
    got = once([tuple(r) for r in spark.read.schema(alarms.OVERDUE).parquet(f"{scratch}/out").select("partition", "offset", "due_at").collect()])
    assert got == overdue(records.collect(), sink.collect(), at(9000))
    assert spark.read.parquet(f"{scratch}/cp-state").where("version = 3").count() == 1  # only the time is left


def test_sink_events_are_read_once(spark, scratch, monkeypatch):
    # Made-up events within 100 of each other or not, with repeated positions, NULL positions and events without texts.
    source = [(0, 1, 150, ["a"]), (0, 1, 150, ["a"]), (0, 2, 199, ["x", "b"]), (0, 3, 201, ["a"]), (None, None, 10, ["a"]), (0, 4, 10, None), (0, 5, 10, []), (0, 6, 99, ["b"])]
    sink = [(None, None, 150, ["a"]), (None, None, 200, ["b"]), (None, None, 200, ["b"]), (None, None, 302, ["a"]), (None, None, 5, None)]
    for name, rows in (("source", source), ("sink", sink)):
        spark.createDataFrame([(name, t, p, o, d) for p, o, t, d in rows], alarms.RELAY_EVENT).write.parquet(f"{scratch}/{name}")
    slots = []
    monkeypatch.setattr(alarms, "written", lambda df, name: slots.append(df) or df)
    found = alarms.in_time(*[spark.read.schema(alarms.RELAY_EVENT).parquet(f"{scratch}/{name}") for name in ("source", "sink")], 100, 300)
    assert {(r.partition, r.offset, r.t, r.relayed, r.texts and tuple(r.texts)) for r in found.collect()} == {
        (0, 1, 150, True, None), (0, 2, 199, True, None), (0, 3, 201, False, ("a",)), (None, None, 10, False, None), (0, 6, 99, False, None)
    }
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("Relation ") for df in slots] == [1]


def test_latest_version_reads_no_rows(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/version=9/state", "a long")
    assert table.latest_version() is None and table.read().count() == 0
    for version in (2, 10, 3):
        table.write(spark.range(2).select(F.col("id").alias("a")), version)
    assert (table.latest_version(), table.latest_version(below=10), table.latest_version(below=2)) == (10, 3, None)
    spark.sparkContext.setJobGroup(scratch, "versions")
    table.latest_version()
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)) <= 1  # for the schema


def stalled(commits, records, until):
    """Alarms by the definition, from (group, next offset, time) and (offset, time)."""
    found = set()
    for group in {c[0] for c in commits}:
        own, runs = sorted({(t, o) for g, o, t in commits if g == group}), []
        for t, o in own:
            if not runs or runs[-1][1] != o:
                runs.append((t, o))
        for (t, o), left in zip(runs, [r[0] for r in runs[1:]] + [None], strict=True):
            waiting = [s for offset, s in records if offset >= o]
            since = max(t, min(waiting)) if waiting else None
            if waiting and since + 3600 <= until and (left is None or left > since + 3600):
                found.add((group, o, since, since + 3600))
    return found


@pytest.mark.parametrize("seed", range(2))
def test_stalled_groups_across_batches_and_replays(spark, scratch, seed):
    rng = random.Random(seed)
    records = [(rng.randrange(12), rng.randrange(40_000)) for _ in range(10)]
    commits = [(rng.choice("ab"), rng.randrange(14), rng.randrange(0, 40_000, 1800)) for _ in range(30)] + [("c", 3, 100), ("d", 99, 100)]
    commits += commits[:5]
    table = spark.createDataFrame([(g, "t", 0, o, at(t), None) for g, o, t in commits], SCHEMAS["group_offsets"])
    log = spark.createDataFrame([(None, None, "t", 0, o, at(t), 0) for o, t in records], ENVELOPE)
    end = spark.createDataFrame([(at(50_000),)], "end timestamp")
    events = alarms.group_events(table, log).unionByName(alarms.tick(end, "end", alarms.GROUP_EVENT))
    until = int(at(45_000).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    replay(spark, scratch, events, alarms.GROUP_EVENT, lambda s: alarms.stalled_group_alarms(s, f"{scratch}/out", f"{scratch}/cp", until, trigger=DRAIN))
    rows = spark.read.schema(alarms.STALLED).parquet(f"{scratch}/out").collect()
    got = once([(r.group_id, r.next_offset, r.stalled_since, r.alarm_at) for r in rows])
    assert got == {(g, o, at(s), at(a)) for g, o, s, a in stalled(commits, records, 45_000)}


def test_late_receipts_join_runs(spark, scratch):
    # Made-up receipts: the one sent at 120 s joins the runs around it, the one 121 s later starts another.
    rows = [("a", 1, 0, None), ("a", 2, 240, "timed out"), ("a", 2, 361, None), ("b", 1, 0, ""), ("a", 1, 120, None)]
    for i, (client, seq, sent, error) in enumerate(rows):
        row = (i, client, seq, "t", None, None, error, at(sent), at(sent), 10)
        spark.createDataFrame([row], SCHEMAS["delivery_receipts"]).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMAS["delivery_receipts"]).parquet(f"{scratch}/in")
        await_drained(load_runs.collect_sends(stream, f"{scratch}/sends", f"{scratch}/cp", trigger=DRAIN))
        if i == 2:
            _drop_last_commit(f"{scratch}/cp")
    got = {tuple(r) for r in load_runs.load_runs(spark.read.schema(load_runs.SENDS).parquet(f"{scratch}/sends")).collect()}
    assert got == {("a", at(0), at(240), 2, 1, 20), ("a", at(361), at(361), 1, 1, 10), ("b", at(0), at(0), 1, 0, 0)}


@pytest.mark.parametrize("name", FOLDERS)
def test_erased_keys(spark, data_root, name):
    folder = f"{data_root}/{name}"
    keys = {b"meter-00003", b"acct-0042"}
    source, sink = [{(r.topic, r.partition, r.offset): r for r in read_table(spark, folder, t).collect()} for t in ("topic_records", "sink_records")]
    gone, left = set(), set()
    for r in source.values():
        if r.topic == "ingest.readings":
            (gone if r.key in keys else left).update(source_texts(r.value))
    want = defaultdict(lambda: [0, 0])
    for (topic, partition, _), r in source.items():
        want[topic, partition][r.key not in keys] += 1
    for (topic, partition, _), r in sink.items():
        want[topic, partition][sink_text(r.value) not in gone - left] += 1
    got = Counter({tuple(r) for r in archive.erase_keys(spark, folder).collect()})
    assert got == Counter((*k, *v) for k, v in want.items())
    assert any(v[0] for (topic, _), v in want.items() if topic == "ingest.readings.json")


def test_erased_records_leave_both_archives(spark, scratch, monkeypatch):
    records = [(b"meter-00003", b"event-a", 0), (None, b"event-b", 1), (b"METER-00003", b"event-c", 2), (b"acct-0042", b"event-b", 3)]
    sink = [(None, b'{"value_string":"%s"}' % t, i) for i, t in enumerate([b"a", b"b", b"c"])] + [(None, b"a", 3)]
    for name, rows, topic in (("topic_records", records, "ingest.readings"), ("sink_records", sink, "ingest.readings.json")):
        spark.createDataFrame([(k, v, topic, 0, o, at(o), 0) for k, v, o in rows], ENVELOPE).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(archive, "work_dir", lambda spark, name: f"{scratch}/out")
    assert {tuple(r) for r in archive.erase_keys(spark, scratch).collect()} == {("ingest.readings", 0, 2, 2), ("ingest.readings.json", 0, 1, 3)}
    assert {r.offset for r in read_table(spark, f"{scratch}/out", "topic_records").collect()} == {1, 2}
    assert {r.offset for r in read_table(spark, f"{scratch}/out", "sink_records").collect()} == {1, 2, 3}
