"""Audits of a topic archive: duplicates, sizes, encodings, retention, time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.functions.text import (
    REQUEST_LIMIT_BYTES,
    byte_length,
    decode_utf8,
    is_utf8,
    sha256_hex,
)
from streamrelay.functions.time import MICROS_PER_SECOND, bucket_index, utc_date
from streamrelay.operators.common import broadcast_if_small, count_if, distinct_records
from streamrelay.operators.sequence import CHUNK, running_max, with_chunk_partitioning

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]
DEFAULT_RETENTION_HOURS = 168


def _epoch():
    return F.timestamp_micros(F.lit(0))


def archive_dedup(records: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Exactly one row per (topic, partition, offset), all envelope columns.

    Copies share a partition's chunk of ``chunk_offsets`` offsets, so one shuffle brings them
    together.  Chunks also keep a folder's rows in few tasks when the result is written by topic and day.
    """
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    return with_chunk_partitioning(records.select(*ENVELOPE_COLUMNS), ["topic", "partition"], chunk, dedup=["offset"]).drop(CHUNK)


def write_archive_by_day(deduped: DataFrame, path: str) -> None:
    """Write an archive partitioned by topic and UTC date of the record timestamp.

    Each task sorts its rows by folder and writes them; there is no shuffle by
    day, so a day holding most of the traffic is still written by every task.
    """
    (
        deduped.withColumn("day", utc_date(F.col("timestamp")))
        .sortWithinPartitions("topic", "day")
        .write.partitionBy("topic", "day")
        .parquet(path)
    )


def size_guard(records: DataFrame, limit: int = REQUEST_LIMIT_BYTES) -> DataFrame:
    """Every record with ``size_bytes`` (NULL value = 0) and ``accepted`` (<= limit)."""
    size = byte_length(F.col("value"))
    return records.withColumn("size_bytes", size).withColumn("accepted", size <= F.lit(limit))


def write_size_guard(guarded: DataFrame, path: str) -> tuple[str, str]:
    """One pass writes accepted records to ``path/accepted`` and oversize ones to
    ``path/quarantine``; returns both folders."""
    routed = guarded.withColumn("route", F.when(F.col("accepted"), "accepted").otherwise("quarantine"))
    routed.write.partitionBy("route").parquet(path)
    return f"{path}/route=accepted", f"{path}/route=quarantine"


def value_quality(records: DataFrame, limit: int = REQUEST_LIMIT_BYTES) -> DataFrame:
    """Per topic partition: counts of values the relay may mishandle.

    Validity, byte and character lengths are computed once per row in a
    projection; the aggregation only counts flags (partial aggregation map-side).
    """
    value = F.col("value")
    flags = records.select(
        "topic",
        "partition",
        F.col("key").isNull().alias("null_key"),
        value.isNull().alias("null_value"),
        is_utf8(value).alias("valid"),
        F.octet_length(value).alias("n"),
        F.char_length(value.cast("string")).alias("chars"),
    )
    valid = F.col("valid")
    return flags.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(F.col("null_key")).alias("null_keys"),
        count_if(F.col("null_value")).alias("null_values"),
        count_if(~F.col("null_value") & ~valid).alias("invalid_utf8"),
        count_if(valid & (F.col("n") != F.col("chars"))).alias("non_ascii"),
        count_if(valid & (F.col("chars") < 7)).alias("short_values"),
        count_if(F.col("n") > F.lit(limit)).alias("oversize"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bytes"),
    )


def prefix_mismatch(records: DataFrame, prefix: str = "event-") -> DataFrame:
    """Values whose text does not start with ``prefix``, grouped by their first six code points."""
    text = decode_utf8(F.col("value"))
    return (
        records.where(F.col("value").isNotNull())
        .select("topic", text.alias("text"))
        .where(~F.startswith(F.col("text"), F.lit(prefix)))
        .groupBy("topic", F.substring("text", 1, len(prefix)).alias("head"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def repeated_payloads(records: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Values held at two or more distinct positions of a topic.

    Values are compared through their SHA-256, so only 32-byte digests reach the
    shuffles, never payloads or hex texts of twice that length.  Copies of a record meet
    in their partition's chunk of ``chunk_offsets`` offsets.
    """
    digested = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.unhex(sha256_hex(F.col("value"))).alias("digest")
    )
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    positioned = with_chunk_partitioning(digested, ["topic", "partition"], chunk, dedup=["offset"])
    return (
        positioned.groupBy("topic", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("partition").alias("partitions"))
        .where(F.col("copies") >= 2)
        .select("topic", F.lower(F.hex("digest")).alias("value_sha256"), "copies", "partitions")
    )


def _with_retention(records: DataFrame, configs: DataFrame, as_of, default_hours: int) -> DataFrame:
    hours = broadcast_if_small(configs.select("topic", "retention_hours"))
    joined = records.join(hours, "topic", "left")
    h = F.coalesce(F.col("retention_hours"), F.lit(default_hours)).cast("long")
    cutoff = F.timestamp_micros(F.unix_micros(as_of) - h * F.lit(3600 * MICROS_PER_SECOND))
    return joined.withColumn("_retained", F.col("timestamp") >= cutoff).drop("retention_hours")


def retention_filter(records: DataFrame, configs: DataFrame, as_of, default_hours: int = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Records young enough to still be in their topic at ``as_of`` (per-row cut-off).

    The longest retention bounds what is read at all, so old files are skipped.
    """
    longest = configs.agg(F.max("retention_hours")).first()[0]  # one row per topic
    oldest = F.timestamp_micros(
        F.unix_micros(as_of) - F.lit(max(longest or 0, default_hours) * 3600 * MICROS_PER_SECOND)
    )
    recent = records.where(F.col("timestamp") >= oldest)
    return _with_retention(recent, configs, as_of, default_hours).where("_retained").select(*ENVELOPE_COLUMNS)


def retention_expiry(records: DataFrame, configs: DataFrame, as_of, default_hours: int = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Per partition: records retention would remove, records kept, and the new log start."""
    distinct = distinct_records(records, ["timestamp"])
    flagged = _with_retention(distinct, configs, as_of, default_hours)
    return flagged.groupBy("topic", "partition").agg(
        count_if(~F.col("_retained")).alias("expired"),
        count_if(F.col("_retained")).alias("retained"),
        F.min(F.when(F.col("_retained"), F.col("offset"))).alias("new_start_offset"),
    )


def timestamp_anomalies(records: DataFrame, as_of, future_slack_hours: int = 1) -> DataFrame:
    """Records with the 'no timestamp' marker (before 1970) or stamped in the future."""
    future = F.timestamp_micros(F.unix_micros(as_of) + F.lit(future_slack_hours * 3600 * MICROS_PER_SECOND))
    kind = F.when(F.col("timestamp") < _epoch(), "missing").when(F.col("timestamp") > future, "future")
    odd = records.where((F.col("timestamp") < _epoch()) | (F.col("timestamp") > future))
    return (
        distinct_records(odd, ["timestamp"])
        .withColumn("kind", kind)
        .select("topic", "partition", "offset", "timestamp", "kind")
    )


def late_records(records: DataFrame, threshold_s: int = 60, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Per partition: producer-time records stamped more than ``threshold_s`` below
    the latest timestamp at lower offsets, and the worst lateness in ms.

    One shuffle by (topic, partition, offset chunk) serves both the removal of
    repeated records (copies share a chunk) and the chunk windows; the per-chunk
    maxima come from the scan, since repeats cannot change a maximum.
    """
    considered = records.where((F.col("timestamp_type") == 0) & (F.col("timestamp") >= _epoch())).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us")
    )
    keys = ["topic", "partition"]
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    distinct = with_chunk_partitioning(considered, keys, chunk, dedup=["offset"])
    with_max = running_max(
        distinct, keys, ["offset"], CHUNK, "ts_us", inclusive=False, out="prev_max",
        summary_from=considered.withColumn(CHUNK, chunk),
    )
    behind = F.col("prev_max") - F.col("ts_us")
    late = behind > F.lit(threshold_s * MICROS_PER_SECOND)
    return with_max.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        count_if(late).alias("late_records"),
        F.max(F.when(late, F.floor(behind / F.lit(1000)))).cast("long").alias("max_lateness_ms"),
    )


def traffic_gaps(records: DataFrame, start, end, gap_s: int = 1800) -> DataFrame:
    """Silences longer than ``gap_s`` between consecutive timestamps of a partition.

    Two timestamps more than ``gap_s`` apart can never share a bucket of width
    ``gap_s``, so only each bucket's first and last timestamps matter: the
    records collapse to one row per (topic, partition, bucket) before any
    ordering, and the ordered step runs over that small table.
    """
    in_range = records.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    buckets = in_range.groupBy("topic", "partition", bucket_index(F.col("timestamp"), gap_s).alias("b")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    w = Window.partitionBy("topic", "partition").orderBy("b")
    pairs = buckets.select(
        "topic", "partition", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end")
    )
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(float(MICROS_PER_SECOND))
    return (
        pairs.where(F.col("gap_start").isNotNull())
        .withColumn("gap_s", gap.cast("double"))
        .where(F.col("gap_s") > F.lit(float(gap_s)))
        .select("topic", "partition", "gap_start", "gap_end", "gap_s")
    )


def daily_topic_summary(records: DataFrame) -> DataFrame:
    """Per topic and UTC day: records, bytes, distinct keys, NULL values, offsets covered."""
    distinct = distinct_records(records, ["key", "timestamp", F.octet_length("value").alias("n")])
    return distinct.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct("key").alias("distinct_keys"),
        count_if(F.col("n").isNull()).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def approx_distinct_keys(records: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per topic and UTC day: records, and distinct keys and values.

    One theta sketch per group and column, merged map-side.  A sketch is exact up to
    2**lg_entries distinct items and has a relative error near 2**(-lg_entries / 2) beyond.
    """

    def distinct(item: str):
        hashed = F.when(F.col(item).isNotNull(), F.xxhash64(item))
        return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, lg_entries)).cast("long")

    return records.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), distinct("key").alias("keys"), distinct("value").alias("values")
    )


def hot_keys_topk(records: DataFrame, k: int = 10, salt_buckets: int = 1024) -> DataFrame:
    """The ``k`` keys with most records per topic (ties by key bytes ascending).

    Per-key counts are aggregated map-side; the ranking runs first inside
    ``salt_buckets`` hash buckets of each topic and then over the survivors
    (at most ``k`` per bucket), so no topic's key set lands in one task.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_records"))
    per_key = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("value"))).cast("long").alias("bytes"))
    )
    order = [F.col("records").desc(), F.col("key").asc()]
    bucketed = per_key.withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(salt_buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    top = ranked.where(F.col("rank") <= k).join(totals, "topic")
    return top.select(
        "topic",
        F.col("rank").cast("int"),
        "key",
        "records",
        "bytes",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def partition_skew(*logs: DataFrame) -> DataFrame:
    """Per topic partition: records, bytes, share of the topic and skew versus an even spread."""
    frames = [df.select("topic", "partition", byte_length(F.col("value")).alias("n")) for df in logs]
    union = frames[0]
    for df in frames[1:]:
        union = union.unionByName(df)
    per = union.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("bytes")
    )
    w = Window.partitionBy("topic")
    topic_records = F.sum("records").over(w)
    parts = F.count(F.lit(1)).over(w)
    return per.select(
        "topic",
        "partition",
        "records",
        "bytes",
        (F.col("records") / topic_records).alias("share"),
        (F.col("records") / (topic_records / parts)).alias("skew"),
    )
