"""Sizing a relay deployment from what its logs show: tasks, partitions and disks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.text import byte_length
from streamrelay.functions.time import MICROS_PER_SECOND, bucket_index
from streamrelay.operators.common import broadcast_if_small, distinct_records
from streamrelay.operators.offsets import latest_commits, partition_bounds
from streamrelay.operators.records import DEFAULT_RETENTION_HOURS
from streamrelay.operators.sequence import running_sums

TARGET_LOAD = 0.6
MAX_PARALLELISM = 36
CATCH_UP_S = 300  # time in which a restarted job should clear its backlog
RESTART_S = 120  # time that a restart takes
SAMPLE_S = 15  # time that a load sample covers


def _backlog(jobs: DataFrame, commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per job: offsets between its group's usable positions and the ends of its source topic's partitions."""
    latest = latest_commits(commits).select("group_id", "topic", "partition", "next_offset")
    partitions = jobs.join(partition_bounds(records), "topic").join(latest, ["group_id", "topic", "partition"], "left")
    usable = F.col("next_offset").between(F.col("lo"), F.col("hi"))
    return partitions.groupBy("job_id").agg(F.sum(F.col("hi") - F.when(usable, F.col("next_offset")).otherwise(F.col("lo"))).alias("lag"))


def _task_rates(samples: DataFrame) -> DataFrame:
    """Per job: records a second of busy time in its slowest operator, leaving out operators that were never busy or got nothing."""
    busy_s = F.sum("busy_ms_per_s") * F.lit(SAMPLE_S / 1000)
    vertices = samples.where("busy_ms_per_s is not null").groupBy("job_id", "vertex").agg(F.sum("records_in").alias("n"), busy_s.alias("busy_s"))
    return vertices.where("n > 0 and busy_s > 0").groupBy("job_id").agg(F.min(F.col("n") / F.col("busy_s")).alias("task_rate"))


def job_capacity_plan(jobs: DataFrame, records: DataFrame, commits: DataFrame, samples: DataFrame, rate_start: Column, rate_end: Column) -> DataFrame:
    """Tasks each running job with a consumer group needs to clear its backlog within CATCH_UP_S after a
    restart, at TARGET_LOAD.  The input rate is that of [rate_start, rate_end)."""
    running = jobs.where("group_id is not null and retired_at is null").select("job_id", "group_id", F.col("source_topic").alias("topic"), "parallelism")
    running = broadcast_if_small(running)
    seconds = (F.unix_micros(rate_end) - F.unix_micros(rate_start)) / F.lit(float(MICROS_PER_SECOND))
    recent = distinct_records(records.where((F.col("timestamp") >= rate_start) & (F.col("timestamp") < rate_end)), [])
    rates = recent.groupBy("topic").agg((F.count(F.lit(1)) / seconds).alias("input_rate"))
    plan = running.join(_backlog(running, commits, records), "job_id", "left").join(rates, "topic", "left").join(_task_rates(samples), "job_id", "left")
    plan = plan.fillna(0, ["lag"]).fillna(0.0, ["input_rate"])
    required = F.col("input_rate") + (F.col("lag") + F.lit(RESTART_S) * F.col("input_rate")) / F.lit(CATCH_UP_S)
    needed = F.ceil(F.col("required_rate") / (F.lit(TARGET_LOAD) * F.col("task_rate")))
    bounded = F.when(F.col("task_rate").isNotNull(), F.least(F.greatest(needed, F.lit(1)), F.lit(MAX_PARALLELISM)))
    return plan.withColumn("required_rate", required).select(
        "job_id", "parallelism", "lag", "input_rate", "required_rate", "task_rate", bounded.cast("int").alias("needed")
    )


def partition_rebalance_plan(configs: DataFrame, records: DataFrame, rate: int = 20) -> DataFrame:
    """Per topic: the fewest partitions that keep the busiest one's hourly peak below ``rate`` records.

    Skew is taken to stay as it is.  ``needed`` is NULL where a single key reaches the rate, as no count would help.
    """
    stamped = distinct_records(records.where(F.unix_micros("timestamp") >= 0), ["timestamp", "key"])
    hourly = stamped.groupBy("topic", bucket_index(F.col("timestamp"), 3600).alias("hour"), "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    peaks = hourly.groupBy("topic", "hour", "partition").agg(F.sum("n").alias("n")).groupBy("topic").agg(F.max("n").alias("peak"))
    keys = hourly.where("key is not null").groupBy("topic", "hour", "key").agg(F.sum("n").alias("n")).groupBy("topic").agg(F.max("n").alias("key_peak"))
    plan = configs.select("topic", "partitions").join(peaks, "topic", "left").join(keys, "topic", "left").fillna(0, ["peak", "key_peak"])
    enough = F.floor(F.col("peak") * F.col("partitions") / F.lit(rate)) + 1
    return plan.withColumn("needed", F.when(F.col("key_peak") < rate, enough))


def topic_storage_plan(configs: DataFrame, records: DataFrame) -> DataFrame:
    """Per topic: the most bytes of keys and values its retention keeps at one moment, when that is first so, and
    the disk space of all replicas.

    Every record adds its bytes at its timestamp and takes them away after the retention time.  The running
    total of these changes is chunked by hour, so one topic may hold most records.
    """
    topics = configs.select("topic", "replication_factor", F.coalesce("retention_hours", F.lit(DEFAULT_RETENTION_HOURS)).alias("hours"))
    size = byte_length(F.col("key")) + byte_length(F.col("value"))
    stored = distinct_records(records, ["timestamp", size.alias("size")]).where("size > 0").join(broadcast_if_small(topics.select("topic", "hours")), "topic")
    arrives = F.unix_micros("timestamp")
    # A record is still kept at the very end of its time.
    leaves = arrives + F.col("hours").cast("long") * F.lit(3600 * MICROS_PER_SECOND) + 1
    changes = stored.select("topic", F.explode(F.array(
        F.struct(arrives.alias("t"), F.col("size").alias("change")), F.struct(leaves.alias("t"), (-F.col("size")).alias("change"))
    )).alias("at")).groupBy("topic", "at.t").agg(F.sum("at.change").alias("change"))
    totals = running_sums(changes, ["topic"], ["t"], F.expr(f"t div {3600 * MICROS_PER_SECOND}"), {"change": "total"})
    peaks = totals.groupBy("topic").agg(F.max(F.struct("total", (-F.col("t")).alias("minus_t"))).alias("peak"))
    plan = topics.join(peaks, "topic", "left")
    peak = F.coalesce("peak.total", F.lit(0).cast("long"))
    return plan.select(
        "topic", peak.alias("peak_bytes"), F.timestamp_micros(-F.col("peak.minus_t")).alias("peak_at"),
        (peak * F.col("replication_factor")).alias("disk_bytes"),
    )
