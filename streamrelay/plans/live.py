"""Streaming reports run over the archived tables read as streams.

Each job starts its query with an ``availableNow`` trigger, waits until the
stream is drained, and returns the report table (or output folder) it keeps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.time import MICROS_PER_SECOND, utc_micros, utc_timestamp
from streamrelay.plans.archive import SPAN_END
from streamrelay.plans.relay import SOURCE_TOPIC
from streamrelay.session import work_dir, written
from streamrelay.sources.tables import read_table, stream_table
from streamrelay.sources.changelog import ChangeLogTable
from streamrelay.sources.keyed import KeyedStateTable
from streamrelay.sources.versioned import VersionedTable, read_if_written
from streamrelay.streaming import alarms, load_runs
from streamrelay.streaming import reports as rp
from streamrelay.streaming.runner import DRAIN, await_drained

# Columns of the reports, for inputs without rows.
DELIVERY_REPORT = "topic string, partition int, delivered long, failed long, first_offset long, last_offset long"
LAG = "group_id string, topic string, partition int, end_offset long, next_offset long, lag long"
BANDS = "job_id long, vertex string, window_start timestamp, samples long, utilization double, band string"


def delivery_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same report kept current as receipts stream in."""
    out = work_dir(spark, "delivery_stream")
    table = ChangeLogTable(spark, f"{out}/report", ["topic", "partition"], DELIVERY_REPORT)
    await_drained(rp.delivery_report_stream(stream_table(spark, folder, "delivery_receipts"), table, f"{out}/checkpoint", DRAIN))
    return table.read().select("topic", "partition", "delivered", "failed", "first_offset", "last_offset")


def metric_filter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same filter on the metric stream, appended to a metrics folder."""
    out = work_dir(spark, "metric_stream")
    await_drained(rp.metric_filter_stream(stream_table(spark, folder, "metric_samples"), f"{out}/metrics", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/metrics").select("ts", "scope", "name", "labels", "value")


def consumer_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same lag kept current as records and commits stream in."""
    out = work_dir(spark, "lag_stream")
    records = stream_table(spark, folder, "topic_records")
    commits = stream_table(spark, folder, "group_offsets")
    await_drained(rp.consumer_lag_stream(records, commits, f"{out}/state", f"{out}/checkpoint", DRAIN))
    lag = VersionedTable(spark, f"{out}/state/lag", LAG).read()
    return lag.select("group_id", "topic", "partition", "end_offset", "next_offset", "lag")


def utilization_bands_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The same bands kept current from streaming samples, late ones included."""
    out = work_dir(spark, "bands_stream")
    table = ChangeLogTable(spark, f"{out}/bands", ["job_id", "vertex", "window_start"], BANDS)
    await_drained(rp.utilization_bands_stream(stream_table(spark, folder, "task_utilization"), table, f"{out}/checkpoint", DRAIN))
    return table.read().select("job_id", "vertex", "window_start", "samples", "utilization", "band")


def throughput_stream_watermarked(spark: SparkSession, folder: str, delay: str = "4 hours") -> DataFrame:
    """15-second throughput windows over the archive read as a stream with a watermark.

    Producers report up to three hours late, which the delay covers.  Records stamped after the
    archive's end go to a folder beside the windows.

    Windows are emitted once the watermark passes them; windows still open when
    the stream ends are not written, as a running job would not have written
    them yet either.
    """
    out = work_dir(spark, "throughput_stream")
    records = stream_table(spark, folder, "topic_records")
    end = utc_timestamp(SPAN_END)
    await_drained(rp.throughput_stream(records, f"{out}/windows", f"{out}/checkpoint", delay=delay, not_after=end, trigger=DRAIN))
    await_drained(rp.misdated_stream(records, f"{out}/misdated", f"{out}/misdated-checkpoint", end, trigger=DRAIN))
    return spark.read.parquet(f"{out}/windows").select(
        "topic", "window_start", "records", "bytes", "records_per_s", "bytes_per_s"
    )


def keyed_state_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest value of every key, without deleted keys, kept current as records stream in."""
    out = work_dir(spark, "keyed_state")
    table = KeyedStateTable(spark, f"{out}/state")
    await_drained(rp.keyed_state_stream(stream_table(spark, folder, "topic_records"), table, f"{out}/checkpoint", DRAIN))
    return table.read()


KEYED_STATE_SQL = """
SELECT topic, "partition", key, l.value AS value, l."offset" AS "offset", l."timestamp" AS "timestamp"
FROM (SELECT topic, "partition", key, arg_max(struct_pack(value, "offset", "timestamp"), "offset") AS l
      FROM topic_records WHERE key IS NOT NULL GROUP BY ALL) WHERE l.value IS NOT NULL
"""


def load_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long each load-test run of a producer was and what it delivered, from receipts that stream in."""
    out = work_dir(spark, "load_runs")
    await_drained(load_runs.collect_sends(stream_table(spark, folder, "delivery_receipts"), f"{out}/sends", f"{out}/checkpoint", trigger=DRAIN))
    return load_runs.load_runs(read_if_written(spark, f"{out}/sends", load_runs.SENDS))


LOAD_RUN_SQL = """
WITH s AS (SELECT *, coalesce(epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER w > 120000000, true) AS starts
           FROM delivery_receipts WINDOW w AS (PARTITION BY client_id ORDER BY sent_at)),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY client_id ORDER BY sent_at) AS run FROM s)
SELECT client_id, min(sent_at) AS started_at, max(sent_at) AS last_sent_at, count(DISTINCT msg_seq) AS messages,
       count(DISTINCT msg_seq) FILTER (WHERE error IS NULL) AS delivered, coalesce(sum(value_bytes) FILTER (WHERE error IS NULL), 0)::BIGINT AS bytes
FROM r GROUP BY client_id, run
"""


def _replayed(events: DataFrame, schema: str, path: str, until: str, start: Callable[[DataFrame], object], slices: int) -> None:
    """Let archived events arrive as a stream in order of time: in ``slices``, the last of them with a tick after ``until``."""
    spark = events.sparkSession
    end = spark.range(1).select(F.timestamp_micros(F.lit(utc_micros(until) + MICROS_PER_SECOND)).alias("end"))
    events = written(events.where(F.col("t") <= utc_micros(until)).unionByName(alarms.tick(end, "end", schema)), "events")
    cuts = events.agg(F.percentile_approx("t", [i / slices for i in range(1, slices)])).first()[0]
    slice_of = sum((F.when(F.col("t") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for i in range(slices):
        events.where(slice_of == i).write.mode("append").parquet(path)
        await_drained(start(spark.readStream.schema(schema).parquet(path)))


def overdue_relays(spark: SparkSession, folder: str, until: str = SPAN_END, slices: int = 2) -> DataFrame:
    """Alarms for source records that are not in the sink five minutes after their timestamp, up to the time ``until``."""
    out = work_dir(spark, "overdue_relays")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == SOURCE_TOPIC)
    events = alarms.relay_events(records, read_table(spark, folder, "sink_records"))

    def start(stream: DataFrame):
        return alarms.overdue_relays(stream, f"{out}/alarms", f"{out}/checkpoint", utc_micros(until), trigger=DRAIN)

    _replayed(events, alarms.RELAY_EVENT, f"{out}/events", until, start, slices)
    return read_if_written(spark, f"{out}/alarms", alarms.OVERDUE).select("partition", "offset", "due_at")


def stalled_group_alarms(spark: SparkSession, folder: str, until: str = SPAN_END, slices: int = 2) -> DataFrame:
    """An alarm each time a consumer group leaves waiting records unread for an hour, up to the time ``until``."""
    out = work_dir(spark, "stalled_groups")
    events = alarms.group_events(read_table(spark, folder, "group_offsets"), read_table(spark, folder, "topic_records"))

    def start(stream: DataFrame):
        return alarms.stalled_group_alarms(stream, f"{out}/alarms", f"{out}/checkpoint", utc_micros(until), trigger=DRAIN)

    _replayed(events, alarms.GROUP_EVENT, f"{out}/events", until, start, slices)
    found = read_if_written(spark, f"{out}/alarms", alarms.STALLED)
    return found.select("group_id", "topic", "partition", "next_offset", "stalled_since", "alarm_at")


STALLED_GROUP_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", next_offset, epoch_us(committed_at) AS t FROM group_offsets),
m AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY t, next_offset) AS before FROM c),
p AS (SELECT *, lead(t) OVER (PARTITION BY group_id, topic, "partition" ORDER BY t, next_offset) AS until FROM m WHERE before IS DISTINCT FROM next_offset),
o AS (SELECT topic, "partition", "offset", min(epoch_us("timestamp")) AS t FROM topic_records WHERE epoch_us("timestamp") >= 0 GROUP BY ALL),
e AS (SELECT topic, "partition", "offset", min(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS t FROM o),
s AS (SELECT p.*, greatest(p.t, e.t) AS since FROM p ASOF JOIN e ON p.topic = e.topic AND p."partition" = e."partition" AND p.next_offset <= e."offset")
SELECT group_id, topic, "partition", next_offset, make_timestamptz(since) AS stalled_since, make_timestamptz(since + 3600000000) AS alarm_at
FROM s WHERE (until IS NULL OR until > since + 3600000000) AND since + 3600000000 <= epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00')
"""
