"""Streaming reports equal their batch forms when the input arrives over many micro-batches."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from streamrelay.operators.offsets import consumer_lag
from streamrelay.operators.relay import relay_records
from streamrelay.operators.utilization import utilization_bands
from streamrelay.sources.tables import read_table, stream_table
from streamrelay.sources.changelog import ChangeLogTable
from streamrelay.sources.versioned import VersionedTable
from streamrelay.streaming.reports import consumer_lag_stream, throughput_stream, utilization_bands_stream
from streamrelay.streaming.runner import DRAIN, await_drained


def _split(df, folder, name, parts, order=None):
    if order is not None:
        df = df.repartitionByRange(parts, order)
    else:
        df = df.repartition(parts)
    df.write.parquet(f"{folder}/{name}.parquet")


def test_consumer_lag_stream_over_batches(spark, sf001, scratch):
    records = read_table(spark, sf001, "topic_records")
    commits = read_table(spark, sf001, "group_offsets")
    _split(records, f"{scratch}/in", "topic_records", 4)
    _split(commits, f"{scratch}/in", "group_offsets", 3)
    r = stream_table(spark, f"{scratch}/in", "topic_records", max_files_per_trigger=1)
    c = stream_table(spark, f"{scratch}/in", "group_offsets", max_files_per_trigger=1)
    await_drained(consumer_lag_stream(r, c, f"{scratch}/state", f"{scratch}/cp", DRAIN))
    got = Counter(tuple(x) for x in VersionedTable(spark, f"{scratch}/state/lag").read().select(*consumer_lag(commits, records).columns).collect())
    assert got == Counter(tuple(x) for x in consumer_lag(commits, records).collect())


def test_utilization_bands_stream_revises_late_windows(spark, sf001, scratch):
    samples = read_table(spark, sf001, "task_utilization")
    # Files in descending time order: every later micro-batch brings samples of older windows.
    _split(samples, f"{scratch}/in", "task_utilization", 5, F.col("ts").desc())
    table = ChangeLogTable(spark, f"{scratch}/bands", ["job_id", "vertex", "window_start"])
    stream = stream_table(spark, f"{scratch}/in", "task_utilization", max_files_per_trigger=1)
    await_drained(utilization_bands_stream(stream, table, f"{scratch}/cp", DRAIN))
    got = Counter(tuple(x) for x in table.read().select(*utilization_bands(samples).columns).collect())
    assert got == Counter(tuple(x) for x in utilization_bands(samples).collect())


def test_watermark_drops_late_records(spark, scratch):
    base = dt.datetime(2026, 3, 2, 12)
    # Made-up records for the test.
    rows1 = [(b"a", "t", base + dt.timedelta(minutes=10))]
    rows2 = [(b"b", "t", base), (b"c", "t", base + dt.timedelta(minutes=20))]  # b is 10 min behind
    schema = "value binary, topic string, timestamp timestamp"

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        await_drained(throughput_stream(stream, f"{scratch}/out", f"{scratch}/cp", delay="1 minute", trigger=DRAIN))

    spark.createDataFrame(rows1, schema).write.parquet(f"{scratch}/in/1")
    run()
    spark.createDataFrame(rows2, schema).write.parquet(f"{scratch}/in/2")
    run()
    out = {(r.window_start, r.records) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert (base + dt.timedelta(minutes=10), 1) in out
    assert all(ws != base for ws, _ in out)


def test_relay_plan_is_one_stage_without_python(spark, sf001):
    records = read_table(spark, sf001, "topic_records").where(F.col("topic") == "ingest.readings")
    plan = relay_records(records)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    assert "value" in columns and "key" not in columns and "timestamp" not in columns


def test_consumer_lag_stream_with_commits_first(spark, sf001, scratch):
    records = read_table(spark, sf001, "topic_records")
    commits = read_table(spark, sf001, "group_offsets")
    # Commits arrive in the first run, records only in the second.
    commits.write.parquet(f"{scratch}/in/group_offsets.parquet")
    spark.createDataFrame([], records.schema).write.parquet(f"{scratch}/in/topic_records.parquet")

    def run():
        r = stream_table(spark, f"{scratch}/in", "topic_records")
        c = stream_table(spark, f"{scratch}/in", "group_offsets")
        await_drained(consumer_lag_stream(r, c, f"{scratch}/state", f"{scratch}/cp", DRAIN))

    run()
    records.write.mode("append").parquet(f"{scratch}/in/topic_records.parquet")
    run()
    got = Counter(tuple(x) for x in VersionedTable(spark, f"{scratch}/state/lag").read().select(*consumer_lag(commits, records).columns).collect())
    assert got == Counter(tuple(x) for x in consumer_lag(commits, records).collect())


def test_size_guard_stream_equals_batch(spark, odd, scratch):
    from streamrelay.operators.records import size_guard
    from streamrelay.streaming.reports import size_guard_stream

    stream = stream_table(spark, odd, "topic_records")
    await_drained(size_guard_stream(stream, f"{scratch}/out", f"{scratch}/cp", limit=4096, trigger=DRAIN))
    cols = ["topic", "partition", "offset", "size_bytes", "accepted"]
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/out").select(*cols).collect())
    want = Counter(tuple(r) for r in size_guard(read_table(spark, odd, "topic_records"), 4096).select(*cols).collect())
    assert got == want and any(not a for (*_, a) in want)
    routes = {r.route for r in spark.read.parquet(f"{scratch}/out").select("route").distinct().collect()}
    assert routes == {"accepted", "quarantine"}
