"""Repartitioned topics, key lookups, daily summaries and the relay without resends against plain Python."""

import datetime as dt
import glob
import math
import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamrelay.operators import volume
from streamrelay.plans import archive, planning, relay
from streamrelay.sources.lookup import find_records, write_key_archive
from streamrelay.sources.tables import ENVELOPE, read_table
from streamrelay.streaming import resends
from streamrelay.streaming.resends import relay_without_resends
from streamrelay.streaming.runner import DRAIN, await_drained
from tests import brute
from tests.test_hand_worked import at
from tests.test_streaming import _drop_last_commit

FOLDERS = ["sf0.01", "odd"]


def records_of(spark, folder, topic=None):
    rows = read_table(spark, folder, "topic_records").collect()
    return {(r.topic, r.partition, r.offset): r for r in rows if topic in (None, r.topic)}


@pytest.mark.parametrize("name", FOLDERS)
def test_repartitioned_topic(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = records_of(spark, folder, "ingest.readings")
    moved = planning.repartition_topic(spark, folder).collect()
    assert sorted((r.partition, r.offset) for r in moved) == sorted(k[1:] for k in records)
    new, spread = defaultdict(list), defaultdict(int)
    for r in moved:
        key = records["ingest.readings", r.partition, r.offset].key
        new[r.new_partition].append((r.new_offset, r.partition, r.offset))
        if key:
            assert r.new_partition == zlib.crc32(key) % 36
        else:
            spread[r.new_partition] += 1
    assert max(spread.values()) <= 1.1 * sum(spread.values()) / 36 + 100
    for rows in new.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        for p in {r[1] for r in rows}:
            offsets = [o for _, partition, o in rows if partition == p]
            assert offsets == sorted(offsets)


@pytest.mark.parametrize("name", FOLDERS)
def test_records_of_keys(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = records_of(spark, folder)
    got = archive.find_key_records(spark, folder).collect()
    want = {k: r for k, r in records.items() if r.key in (b"meter-00003", b"acct-0042")}
    assert {(r.topic, r.partition, r.offset): (r.timestamp, r.key, r.value) for r in got} == {k: (r.timestamp, r.key, r.value) for k, r in want.items()}
    assert len(got) == len(want) > 0


def test_lookups_read_few_row_groups(spark, scratch):
    rows = spark.range(120_000).select(
        F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")).cast("binary").alias("key"), F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(at(0)).alias("timestamp"),
    )
    write_key_archive(rows, f"{scratch}/archive", row_group_bytes=256 << 10)
    groups = [pq.ParquetFile(p).metadata.row_group(i) for p in glob.glob(f"{scratch}/archive/*.parquet") for i in range(pq.ParquetFile(p).metadata.num_row_groups)]
    ranges = [next((c.statistics.min, c.statistics.max) for c in (g.column(i) for i in range(g.num_columns)) if c.path_in_schema == "key") for g in groups]
    assert len(groups) >= 20 and sum(low <= b"k77" <= high for low, high in ranges) <= 2
    found = spark.read.schema(ENVELOPE).parquet(f"{scratch}/archive")
    assert {r.offset for r in find_records(found, [b"k77", b"k77", b"K77", b"none"]).collect()} == set(range(77, 120_000, 5000))
    many = [f"k{i}".encode() for i in range(40)]
    assert find_records(found, many).count() == 40 * 24
    assert find_records(found, []).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_volume_of_day_ranges(spark, data_root, name):
    folder = f"{data_root}/{name}"
    days = defaultdict(list)
    for r in read_table(spark, folder, "topic_records").collect():
        days[r.topic, r.timestamp.date()].append((r.key, len(r.value or b"")))
    first, want = dt.date(2026, 3, 2), {}
    for topic in {t for t, _ in days}:
        for a in range(14):
            for b in range(a, 14):
                own = [r for i in range(a, b + 1) for r in days.get((topic, first + dt.timedelta(i)), [])]
                if own:
                    want[topic, first + dt.timedelta(a), first + dt.timedelta(b)] = own
    got = {tuple(r)[:3]: r for r in archive.volume_by_day_range(spark, folder).collect()}
    assert set(got) == set(want)
    for k, own in want.items():
        keys, sizes, n = {key for key, _ in own if key is not None}, sorted(s for _, s in own), len(own)
        assert got[k].records == n and abs(got[k]["keys"] - len(keys)) <= (0.05 * len(keys) if len(keys) >= 100 else 0)
        for q, value in ((0.5, got[k].p50), (0.99, got[k].p99)):
            low, high = (min(max(math.ceil(x * n), 1), n) for x in (q - 0.01, q + 0.01))
            assert sizes[low - 1] <= value <= sizes[high - 1]


def test_a_new_day_leaves_others_alone(spark, scratch):
    def add(day, n):
        rows = [(f"{i}".encode(), b"x" * i, "t", 0, i, at(day * 86_400), 0) for i in range(n)]
        volume.add_days(spark.createDataFrame(rows, ENVELOPE), f"{scratch}/volume")

    add(0, 5)
    before = set(glob.glob(f"{scratch}/volume/day=*/*.parquet"))
    add(1, 3)
    assert before < set(glob.glob(f"{scratch}/volume/day=*/*.parquet"))
    add(1, 8)  # a day that is stored again replaces itself
    ranges = spark.createDataFrame([(dt.date(2026, 3, 4), dt.date(2026, 3, 5))], "first_day date, last_day date")
    assert [tuple(r)[3:5] for r in volume.volume_of_ranges(spark.read.schema(volume.SUMMARY).parquet(f"{scratch}/volume"), ranges).collect()] == [(13, 8)]


def without_resends(rows):
    last, kept = {}, set()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        sent = last.get((r.key, r.value))
        if r.value is None or sent is None or r.timestamp - sent > dt.timedelta(minutes=2):
            kept.add((r.partition, r.offset, brute.relayed(r.value)))
            last[r.key, r.value] = r.timestamp
    return kept


@pytest.mark.parametrize("name", FOLDERS)
def test_relay_without_resends(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = relay.relay_without_resends(spark, folder).collect()
    assert {tuple(r) for r in got} == without_resends(records_of(spark, folder, "ingest.readings").values())
    assert len({tuple(r)[:2] for r in got}) == len(got)


def test_resends_across_batches_and_replays(spark, scratch):
    # Made-up messages, few enough that many are sent again within and beyond two minutes.
    rng = random.Random(6)
    times = sorted(rng.randrange(1500) for _ in range(240))
    rows = [(rng.choice([None, b"", b"k"]), rng.choice([None, b"event-a", b"event-b"]), "t", i % 3, i, at(t), 0) for i, t in enumerate(times)]
    rows[120:] = [(*r[:5], r[5] + dt.timedelta(seconds=1), 0) for r in rows[120:]]
    for start in range(0, 240, 60):
        spark.createDataFrame(rows[start : start + 60], ENVELOPE).write.mode("append").parquet(f"{scratch}/in")
        for replayed in (False, True):
            stream = spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/in")
            await_drained(relay_without_resends(stream, f"{scratch}/out", f"{scratch}/cp", trigger=DRAIN))
            if not replayed and start == 120:
                _drop_last_commit(f"{scratch}/cp")
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/sink").select("partition", "offset", "value").collect()}
    assert got == without_resends(spark.createDataFrame(rows, ENVELOPE).collect())
    kept = spark.read.parquet(f"{scratch}/cp-recent").where("version = 3").agg(F.min("t"), F.max("t")).first()
    assert kept[1] - kept[0] <= 120_000_000


def test_resends_with_copies_and_without_values(spark, scratch, monkeypatch):
    # Made-up records: one that stands twice in the batch, one without a position, NULL keys and values.
    rows = [(None, b"event-a", 0, 1, 0), (None, b"event-a", 0, 1, 0), (None, b"event-a", 0, 2, 60), (b"", b"event-a", 0, 3, 60), (None, b"event-a", None, None, 70)]
    rows += [(None, None, 0, 4, 80), (None, None, 0, 5, 80), (None, b"event-a", 0, 6, 121), (None, b"event-a", 0, 7, 121), (None, b"event-b", 0, 8, 121)]
    looked_up = []
    monkeypatch.setattr(resends, "broadcast_if_small", lambda df: looked_up.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    for part in ([r for r in rows if r[1] is None], [r for r in rows if r[1]]):
        spark.createDataFrame([(k, v, "t", p, o, at(t), 0) for k, v, p, o, t in part], ENVELOPE).write.mode("append").parquet(f"{scratch}/in")
        await_drained(relay_without_resends(spark.readStream.schema(ENVELOPE).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", trigger=DRAIN))
    got = sorted((r.offset or 0) for r in spark.read.parquet(f"{scratch}/out/sink").collect())
    assert got == [0, 1, 1, 3, 4, 5, 6, 8]
    # Resends are found in what the batch has stored of them, without comparing all its records again.
    assert len(looked_up) == 2 and not any("Join" in plan for plan in looked_up)
