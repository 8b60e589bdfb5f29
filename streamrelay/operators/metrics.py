"""Pushed metric samples: reporter filter rules, rollups, counter rates, restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.globs import any_rule, rule_predicate
from streamrelay.functions.series import series_key
from streamrelay.functions.time import MICROS_PER_SECOND, bucket_index, floor_time
from streamrelay.operators.common import count_if
from streamrelay.operators.sequence import previous_row

# The metrics reporter's filter settings, as written in the deployment
# (';'-separated rules; 'scope-glob:name,name' or a bare scope glob).
REPORTER_INCLUDES = (
    "*:downtime;*:uptime;*:numRestarts;*:taskSlotsAvailable;*:taskSlotsTotal;*.lastCheckpointFullSize.*;"
    "*.lastCheckpointDuration.*;"
    "*.JVM.*;*.System.CPU:Usage;*.numberOfFailedCheckpoints.*;*.totalNumberOfCheckpoints.*;"
    "*.job.task:numRecordsIn;*:numRecordsInErrors;*.job.task:numRecordsInPerSecond;"
    "*.job.task.operator.KafkaSourceReader:*;"
    "*.job.task.operator.KafkaSourceReader.KafkaConsumer:records-lag-max,records-consumed-rate,"
    "bytes-consumed-rate,fetch-latency-avg,last-poll-seconds-ago,connection-count;"
    "*.job.task.operator.KafkaProducer:record-error-total,record-retry-total,record-send-rate,batch-size-avg,"
    "request-latency-avg,compression-rate-avg,connection-count,buffer-available-bytes,buffer-total-bytes,"
    "buffer-exhausted-total,metadata-wait-time-ns-total;"
)
REPORTER_EXCLUDES = "*:numRecordsOut;*:numRecordsOutErrors;*.UsageCPU*;*.Status.JVM.ClassLoader.*;"

# Cumulative counters whose per-second rate is reported.
COUNTER_NAMES = ["numRecordsIn", "numRecordsOut", "numBytesIn", "record-error-total", "ClassesLoaded"]


def parse_rules(text: str) -> list[str]:
    """The rules of a ';'-separated reporter setting, in order."""
    return [r.strip() for r in text.split(";") if r.strip()]


INCLUDE_RULES = parse_rules(REPORTER_INCLUDES)
EXCLUDE_RULES = parse_rules(REPORTER_EXCLUDES)


def with_series(samples: DataFrame) -> DataFrame:
    """Add ``series``, the identity of each sample's metric series."""
    return samples.withColumn("series", series_key(F.col("scope"), F.col("name"), F.col("labels")))


def metric_filter(samples: DataFrame, includes: list[str] = INCLUDE_RULES, excludes: list[str] = EXCLUDE_RULES) -> DataFrame:
    """Samples matching some include rule and no exclude rule; works on streams too."""
    scope, name = F.col("scope"), F.col("name")
    return samples.where(any_rule(includes, scope, name) & ~any_rule(excludes, scope, name))


def rule_hits(samples: DataFrame, includes: list[str] = INCLUDE_RULES, excludes: list[str] = EXCLUDE_RULES) -> DataFrame:
    """How many samples each rule matches on its own, in one pass over the samples."""
    rules = [(r, "include") for r in includes] + [(r, "exclude") for r in excludes]
    scope, name = F.col("scope"), F.col("name")
    counts = samples.agg(*[count_if(rule_predicate(r, scope, name)).alias(f"r{i}") for i, (r, _) in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(r).alias("rule"), F.lit(k).alias("kind"), F.col(f"r{i}").alias("samples"))
        for i, (r, k) in enumerate(rules)
    ])
    return counts.select(F.explode(rows).alias("h")).select("h.rule", "h.kind", "h.samples")


def rollup(samples: DataFrame, seconds: int = 300) -> DataFrame:
    """Per series and epoch-aligned bucket: non-NaN count, NaN count, min, max, mean."""
    value = F.col("value")
    nan = F.isnan(value)
    clean = F.when(~nan, value)
    return with_series(samples).groupBy("series", floor_time(F.col("ts"), seconds).alias("bucket_start")).agg(
        count_if(value.isNotNull() & ~nan).alias("samples"),
        count_if(nan).alias("nan_samples"),
        F.min(clean).alias("min"),
        F.max(clean).alias("max"),
        F.avg(clean).alias("avg"),
    )


def _one_per_ts(samples: DataFrame) -> DataFrame:
    """Non-NaN samples reduced to one per (series, ts): the largest value."""
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return with_series(clean).groupBy("series", "ts").agg(F.max("value").alias("value"))


def counter_rates(samples: DataFrame, names: list[str] = COUNTER_NAMES, chunk_seconds: int = 86_400) -> DataFrame:
    """Per-second rate between consecutive samples of each counter series; a drop
    is a reset after a restart, so the new value itself is the increase."""
    per_ts = _one_per_ts(samples.where(F.col("name").isin(names)))
    prev = previous_row(per_ts, ["series"], ["ts"], bucket_index(F.col("ts"), chunk_seconds), ["ts", "value"])
    paired = prev.where(F.col("_prev").isNotNull())
    increase = F.when(F.col("value") >= F.col("_prev.value"), F.col("value") - F.col("_prev.value")).otherwise(F.col("value"))
    seconds = (F.unix_micros("ts") - F.unix_micros("_prev.ts")) / F.lit(float(MICROS_PER_SECOND))
    return paired.select("series", "ts", (increase / seconds).alias("rate"))


def latest_values(samples: DataFrame, as_of) -> DataFrame:
    """The latest non-NaN value of every series at ``as_of`` (largest value on ties)."""
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("ts") <= as_of))
    agg = with_series(clean).groupBy("series").agg(F.max(F.struct("ts", "value")).alias("_l"))
    return agg.select("series", F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"))


def series_cardinality(samples: DataFrame) -> DataFrame:
    """Per metric name: samples, distinct series and distinct hosts reporting it."""
    return with_series(samples).groupBy("name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("series").alias("series"),
        F.count_distinct(F.col("labels").getItem("host")).alias("hosts"),
    )


def restarts_from_uptime(samples: DataFrame, name: str = "uptime", chunk_seconds: int = 86_400) -> DataFrame:
    """Per uptime series: samples, drops of the gauge (restarts) and the largest uptime."""
    per_ts = _one_per_ts(samples.where(F.col("name") == name))
    prev = previous_row(per_ts, ["series"], ["ts"], bucket_index(F.col("ts"), chunk_seconds), ["value"])
    return prev.groupBy("series").agg(
        F.count(F.lit(1)).alias("samples"),
        count_if(F.col("value") < F.col("_prev.value")).alias("restarts"),
        F.max("value").alias("max_uptime_ms"),
    )
