"""The operators over a topic log built from the shared ``events`` table, with known counts.

The log: keyless records ``event-<event_id>:<props>`` on topic 'source', partition
``event_id % 12``, offset ``event_id div 12``, stamped with the event time.
"""

import pytest
from pyspark.sql import functions as F

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators.checkpoints import checkpoint_health
from streamrelay.operators.delivery import delivery_report
from streamrelay.operators.metrics import metric_filter
from streamrelay.operators.offsets import commit_offsets, consumer_lag, resume_from_offsets, resume_positions
from streamrelay.operators.reconcile import actual_digests, expected_digests, reconcile
from streamrelay.operators.records import retention_filter
from streamrelay.operators.relay import relay_records
from streamrelay.operators.throughput import throughput_windows
from streamrelay.operators.utilization import utilization_bands


@pytest.fixture(scope="module")
def events(spark, sf001):
    return spark.read.parquet(f"{sf001}/events.parquet").withColumn("ts", F.col("ts").cast("timestamp"))


@pytest.fixture(scope="module")
def log(events):
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.concat(F.lit("event-"), F.col("event_id").cast("string"), F.lit(":"), F.col("props")), "UTF-8").alias("value"),
        F.lit("source").alias("topic"),
        F.pmod(F.col("event_id"), F.lit(12)).cast("int").alias("partition"),
        F.floor(F.col("event_id") / 12).cast("long").alias("offset"),
        F.col("ts").alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def test_relay_and_commit(log):
    out = relay_records(log)
    assert out.count() == 10_000
    assert out.where("partition = 0 AND offset = 0").first().value == '{"value_string":"0:{\\"k\\": 69}"}'
    commits = {r.partition: r.next_offset for r in commit_offsets(out, "job", "source").collect()}
    assert commits == {p: 834 if p < 4 else 833 for p in range(12)}


def test_hourly_windows_and_retention(spark, log):
    windows = throughput_windows(log, 3600).orderBy("window_start").collect()
    assert len(windows) == 720 and (windows[0].records, windows[0].bytes) == (21, 368)
    configs = spark.createDataFrame([("source", None)], "topic string, retention_hours int")
    assert retention_filter(log, configs, utc_timestamp("2024-01-31 00:00:00")).count() == 2_331


def test_resume_and_lag(spark, log):
    # Group 'job' has committed partitions 0-9 at 5 x partition; 10 and 11 have no commit.
    commits = spark.createDataFrame(
        [("job", "source", p, 5 * p, None, None) for p in range(10)],
        "group_id string, topic string, partition int, next_offset long, committed_at timestamp, metadata string",
    ).withColumn("committed_at", utc_timestamp("2024-02-01 00:00:00"))
    positions = resume_positions(commits, log, "job", "source")
    assert resume_from_offsets(log, positions).count() == 9_775
    assert consumer_lag(commits, log).agg(F.sum("lag")).first()[0] == 9_775


def test_delivery_report_and_reconcile(spark, events, log):
    failed = F.col("event_type") == "error"
    receipts = events.select(
        F.lit("source").alias("topic"),
        F.pmod(F.col("event_id"), F.lit(12)).cast("int").alias("partition"),
        F.when(~failed, F.floor(F.col("event_id") / 12)).cast("long").alias("offset"),
        F.when(failed, F.lit("timeout")).alias("error"),
    )
    report = {r.partition: r for r in delivery_report(receipts).collect()}
    assert len(report) == 12
    assert (report[0].delivered, report[0].failed, report[0].first_offset, report[0].last_offset) == (660, 174, 1, 833)
    # A faulty sink: rows lost, rows repeated and one stray message.
    relayed = relay_records(log)
    ids = F.col("offset") * 12 + F.col("partition")
    kept = relayed.where(F.pmod(ids, F.lit(97)) != 0)
    faulty = kept.unionByName(kept.where(F.pmod(ids, F.lit(89)) == 0)).select(F.col("value").cast("binary").alias("value"))
    faulty = faulty.unionByName(spark.createDataFrame([(b"stray",)], "value binary"))
    sink = faulty.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), "value")
    source = log.withColumn("topic", F.lit("ingest"))
    counts = {r.status: r.n for r in reconcile(expected_digests(source, "ingest"), actual_digests(sink)).groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert counts == {"ok": 9_785, "missing": 104, "duplicated": 111, "unexpected": 1}


def test_metric_rules(spark, events):
    kinds = [("worker.job.task", "numRecordsIn"), ("worker.job.task", "idleTime"), ("manager.job", "uptime"),
             ("worker.Status.JVM.Memory.Heap", "Used"), ("worker.Status.JVM.ClassLoader.App", "ClassesLoaded"),
             ("worker.job.task.operator.KafkaSourceReader", "numRecordsOut")]
    scope = F.element_at(F.array(*[F.lit(s) for s, _ in kinds]), F.pmod(F.col("event_id"), F.lit(6)).cast("int") + 1)
    name = F.element_at(F.array(*[F.lit(n) for _, n in kinds]), F.pmod(F.col("event_id"), F.lit(6)).cast("int") + 1)
    samples = events.select(F.col("ts"), scope.alias("scope"), name.alias("name"), F.col("value"))
    includes = ["*.job.task:numRecordsIn", "*:uptime", "*.JVM.*", "*.job.task.operator.KafkaSourceReader:*"]
    excludes = ["*:numRecordsOut", "*.Status.JVM.ClassLoader.*"]
    kept = metric_filter(samples, includes, excludes).groupBy("name").count().collect()
    assert {r.name: r["count"] for r in kept} == {"numRecordsIn": 1_667, "uptime": 1_667, "Used": 1_667}


def test_checkpoint_health(events):
    history = events.select(
        F.pmod(F.col("user_id"), F.lit(4)).alias("job_id"),
        F.col("event_id").alias("checkpoint_id"),
        F.col("ts").alias("trigger_ts"),
        F.when(F.col("event_type") == "error", "FAILED").otherwise("COMPLETED").alias("status"),
        F.round(F.col("value") * 100).cast("long").alias("duration_ms"),
        (F.col("user_id") * 1024).alias("size_bytes"),
        F.lit(None).cast("string").alias("failure_reason"),
    )
    health = {r.job_id: r for r in checkpoint_health(history, tolerated=4).collect()}
    assert len(health) == 4
    j0 = health[0]
    assert (j0.total, j0.failed, j0.last_duration_ms, j0.last_size_bytes, j0.longest_failure_run) == (2_484, 523, 18_786, 12_288, 5)
    assert j0.over_tolerance and all(health[j].longest_failure_run == 4 and not health[j].over_tolerance for j in (1, 2, 3))


def test_utilization_bands(events):
    stage = F.pmod(F.col("event_id"), F.lit(4))
    samples = events.select(
        stage.alias("job_id"),
        F.lit("stage").alias("vertex"),
        F.timestamp_micros(F.lit(1_704_067_200_000_000) + F.floor(F.col("event_id") / 4) * F.lit(15_000_000)).alias("ts"),
        F.least(F.lit(1000).cast("long"), F.floor(F.round(F.col("value") * 100).cast("long") * (stage + 1) / 15).cast("long")).alias("busy_ms_per_s"),
    )
    bands = {r.band: r.n for r in utilization_bands(samples).groupBy("band").agg(F.count("*").alias("n")).collect()}
    assert bands == {"high": 19, "low": 121, "ok": 360}
