"""Traffic of a topic over time: windows, rates, sizes, anomalies and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.functions.text import byte_length
from streamrelay.functions.time import MICROS_PER_SECOND, bucket_index, utc_micros, utc_timestamp

HOUR_US = 3600 * MICROS_PER_SECOND


def _bucket_start(index_col: str, seconds: int):
    return F.timestamp_micros(F.col(index_col) * F.lit(seconds * MICROS_PER_SECOND))


def throughput_windows(records: DataFrame, seconds: int = 15) -> DataFrame:
    """Records and bytes per topic in epoch-aligned tumbling windows, with per-second rates."""
    per = records.groupBy("topic", bucket_index(F.col("timestamp"), seconds).alias("_w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("value"))).cast("long").alias("bytes")
    )
    return per.select(
        "topic",
        _bucket_start("_w", seconds).alias("window_start"),
        "records",
        "bytes",
        (F.col("records") / F.lit(float(seconds))).alias("records_per_s"),
        (F.col("bytes") / F.lit(float(seconds))).alias("bytes_per_s"),
    )


def throughput_sliding(records: DataFrame, length_s: int = 300, slide_s: int = 15) -> DataFrame:
    """Records and bytes per topic in windows of ``length_s`` starting every ``slide_s``.

    Records are first summed per slide-sized step (map-side partial aggregation);
    only those step totals are fanned out to the ``length_s / slide_s`` windows
    covering them.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    per_step = records.groupBy("topic", bucket_index(F.col("timestamp"), slide_s).alias("_s")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("value"))).cast("long").alias("bytes")
    )
    fan = length_s // slide_s
    spread = per_step.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(fan - 1))))
    windows = spread.groupBy("topic", (F.col("_s") - F.col("_k")).alias("_w")).agg(
        F.sum("records").cast("long").alias("records"), F.sum("bytes").cast("long").alias("bytes")
    )
    return windows.select(
        "topic",
        _bucket_start("_w", slide_s).alias("window_start"),
        "records",
        "bytes",
        (F.col("records") / F.lit(float(length_s))).alias("records_per_s"),
    )


def exact_log2_floor(n):
    """floor(log2(n)) for n >= 1, corrected so powers of two never misround."""
    guess = F.floor(F.log2(n)).cast("int")
    low = F.when(F.pow(F.lit(2.0), guess) > n, guess - 1).otherwise(guess)
    return F.when(F.pow(F.lit(2.0), low + 1) <= n, low + 1).otherwise(low)


def size_histogram(records: DataFrame) -> DataFrame:
    """Message sizes per topic in power-of-two buckets (-1: empty, NULL: NULL value)."""
    n = F.octet_length(F.col("value")).cast("long")
    bucket = F.when(n.isNull(), F.lit(None)).when(n == 0, F.lit(-1)).otherwise(exact_log2_floor(n))
    return (
        records.select("topic", n.alias("n"), bucket.cast("int").alias("bucket"))
        .groupBy("topic", "bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.min("n").alias("min_bytes"), F.max("n").alias("max_bytes"))
    )


def size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of value sizes per topic partition (sketch merged map-side)."""
    q = F.percentile_approx(byte_length(F.col("value")), [0.5, 0.95, 0.99], accuracy)
    out = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select(
        "topic", "partition", "records",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def hourly_counts(records: DataFrame, start: str, end: str) -> DataFrame:
    """Records per topic and UTC hour in [start, end), hours without records as 0.

    Every hour of the range is listed per topic with a generator (no join
    against a calendar), then the counts are filled in.
    """
    lo, hi = utc_micros(start), utc_micros(end)
    in_range = records.where(
        (F.col("timestamp") >= utc_timestamp(start)) & (F.col("timestamp") < utc_timestamp(end))
    )
    counts = in_range.groupBy("topic", bucket_index(F.col("timestamp"), 3600).alias("_h")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("value"))).cast("long").alias("bytes")
    )
    hours = (
        counts.select("topic").distinct()
        .withColumn("_h", F.explode(F.sequence(F.lit(lo // HOUR_US), F.lit(hi // HOUR_US - 1))))
    )
    filled = hours.join(counts, ["topic", "_h"], "left").fillna(0, ["records", "bytes"])
    return filled.withColumn("hour_start", _bucket_start("_h", 3600))


def throughput_anomalies(records: DataFrame, start: str, end: str, z_limit: float = 3.0) -> DataFrame:
    """Hours whose record count lies more than ``z_limit`` population standard
    deviations from the mean of the same hour of day across the range."""
    hourly = hourly_counts(records, start, end).withColumn("_hod", F.pmod(F.col("_h"), F.lit(24)))
    w = Window.partitionBy("topic", "_hod")
    stats = hourly.withColumn("mean", F.avg("records").over(w)).withColumn(
        "std", F.stddev_pop(F.col("records").cast("double")).over(w)
    )
    flagged = stats.where((F.col("std") > 0) & (F.abs(F.col("records") - F.col("mean")) > F.lit(z_limit) * F.col("std")))
    return flagged.select(
        "topic",
        "hour_start",
        F.col("records").cast("long").alias("records"),
        "mean",
        "std",
        ((F.col("records") - F.col("mean")) / F.col("std")).alias("z"),
    )


def throughput_forecast(
    records: DataFrame, start: str, end: str, horizon_hours: int = 24, trend_days: int = 7
) -> DataFrame:
    """Hourly record and byte forecast per topic for the ``horizon_hours`` after ``end``.

    Model: the mean of each hour of day over the history (the daily profile),
    scaled by the ratio of the last ``trend_days`` days' volume to the whole
    history's daily mean (the recent level).  Hours without records count 0.
    """
    hourly = hourly_counts(records, start, end).withColumn("_hod", F.pmod(F.col("_h"), F.lit(24)))
    hi_h = utc_micros(end) // HOUR_US
    recent = F.col("_h") >= F.lit(hi_h - 24 * trend_days)
    level = hourly.groupBy("topic").agg(
        (F.sum(F.when(recent, F.col("records"))) / F.lit(float(trend_days))).alias("_recent_day_r"),
        (F.sum("records") / (F.count(F.lit(1)) / F.lit(24.0))).alias("_mean_day_r"),
        (F.sum(F.when(recent, F.col("bytes"))) / F.lit(float(trend_days))).alias("_recent_day_b"),
        (F.sum("bytes") / (F.count(F.lit(1)) / F.lit(24.0))).alias("_mean_day_b"),
    )
    profile = hourly.groupBy("topic", "_hod").agg(
        F.avg("records").alias("_r"), F.avg("bytes").alias("_b")
    )
    future = (
        level.select("topic").withColumn("_h", F.explode(F.sequence(F.lit(hi_h), F.lit(hi_h + horizon_hours - 1))))
        .withColumn("_hod", F.pmod(F.col("_h"), F.lit(24)))
    )
    joined = future.join(profile, ["topic", "_hod"], "left").join(level, "topic")
    scale_r = F.when(F.col("_mean_day_r") > 0, F.col("_recent_day_r") / F.col("_mean_day_r")).otherwise(F.lit(1.0))
    scale_b = F.when(F.col("_mean_day_b") > 0, F.col("_recent_day_b") / F.col("_mean_day_b")).otherwise(F.lit(1.0))
    return joined.select(
        "topic",
        _bucket_start("_h", 3600).alias("hour_start"),
        (F.coalesce(F.col("_r"), F.lit(0.0)) * scale_r).alias("records_forecast"),
        (F.coalesce(F.col("_b"), F.lit(0.0)) * scale_b).alias("bytes_forecast"),
    )
