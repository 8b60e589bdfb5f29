"""Jobs over the topic archive: quality, duplicates, retention, time, sizes, traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators import records as rec
from streamrelay.operators import throughput as thr
from streamrelay.operators import volume as vol
from streamrelay.operators.erasure import POSITION, erasure_report, flag_copies, flag_keys
from streamrelay.session import work_dir
from streamrelay.sources.lookup import find_records, write_key_archive
from streamrelay.sources.tables import ENVELOPE, read_table

# The fortnight the archive covers and the moment retention is judged at.
SPAN_START = "2026-03-02 00:00:00"
SPAN_END = "2026-03-16 00:00:00"
AS_OF = "2026-03-16 00:00:00"
FIRST_DAY, LAST_DAY = "2026-03-02", "2026-03-15"
RELAYED_TOPIC = "ingest.readings"
LOOKED_UP_KEYS = [b"meter-00003", b"acct-0042"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def archive_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive with one row per log record, partitioned by topic and UTC day."""
    out = work_dir(spark, "archive_dedup")
    rec.write_archive_by_day(rec.archive_dedup(_records(spark, folder)), out)
    return spark.read.schema(ENVELOPE).parquet(out).select(*rec.ENVELOPE_COLUMNS)


ARCHIVE_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM topic_records
"""


def size_guard_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split every record into accepted and oversize outputs with its byte size."""
    out = work_dir(spark, "size_guard")
    rec.write_size_guard(rec.size_guard(_records(spark, folder)), out)
    guarded = "topic string, partition int, offset long, size_bytes long, accepted boolean"
    return spark.read.schema(guarded).parquet(out).select("topic", "partition", "offset", "size_bytes", "accepted")


SIZE_GUARD_SQL = """
SELECT topic, "partition", "offset", coalesce(octet_length(value), 0)::BIGINT AS size_bytes,
       coalesce(octet_length(value), 0) <= 1572864 AS accepted
FROM topic_records
"""


def value_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: NULL, short, non-UTF-8, non-ASCII and oversize values."""
    return rec.value_quality(_records(spark, folder))


VALUE_QUALITY_SQL = """
SELECT topic, "partition", count(*) AS records,
  count(*) FILTER (WHERE key IS NULL) AS null_keys,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
  count(*) FILTER (WHERE try(decode(value)) IS NOT NULL AND octet_length(value) <> length(try(decode(value)))) AS non_ascii,
  count(*) FILTER (WHERE try(decode(value)) IS NOT NULL AND length(try(decode(value))) < 7) AS short_values,
  count(*) FILTER (WHERE octet_length(value) > 1572864) AS oversize,
  coalesce(sum(coalesce(octet_length(value), 0)), 0)::BIGINT AS bytes
FROM topic_records GROUP BY ALL
"""


def prefix_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Values not starting with 'event-', grouped by their first six characters."""
    return rec.prefix_mismatch(_records(spark, folder))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Values stored at more than one position of a topic."""
    return rec.repeated_payloads(_records(spark, folder))


REPEATED_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records WHERE value IS NOT NULL)
SELECT topic, sha256(value) AS value_sha256, count(*) AS copies, count(DISTINCT "partition") AS partitions
FROM d GROUP BY topic, value HAVING count(*) >= 2
"""


def retention_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records still inside their topic's retention at a given time."""
    return rec.retention_filter(_records(spark, folder), read_table(spark, folder, "topic_configs"), utc_timestamp(AS_OF))


RETENTION_FILTER_SQL = """
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestamp_type
FROM topic_records r LEFT JOIN topic_configs c ON r.topic = c.topic
WHERE r."timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - to_hours(coalesce(c.retention_hours, 168))
"""


def retention_expiry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records retention would remove and the new log start."""
    return rec.retention_expiry(_records(spark, folder), read_table(spark, folder, "topic_configs"), utc_timestamp(AS_OF))


RETENTION_EXPIRY_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
f AS (SELECT d.*, d."timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - to_hours(coalesce(c.retention_hours, 168)) AS kept
      FROM d LEFT JOIN topic_configs c ON d.topic = c.topic)
SELECT topic, "partition", count(*) FILTER (WHERE NOT kept) AS expired, count(*) FILTER (WHERE kept) AS retained,
       min("offset") FILTER (WHERE kept) AS new_start_offset
FROM f GROUP BY ALL
"""


def timestamp_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a timestamp or stamped in the future."""
    return rec.timestamp_anomalies(_records(spark, folder), utc_timestamp(AS_OF))


TIMESTAMP_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN "timestamp" < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'missing'
         WHEN "timestamp" > TIMESTAMPTZ '2026-03-16 01:00:00+00' THEN 'future' END AS kind
  FROM topic_records) WHERE kind IS NOT NULL
"""


def late_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records stamped over 60 s behind earlier-appended ones."""
    return rec.late_records(_records(spark, folder))


LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS t FROM topic_records
           WHERE timestamp_type = 0 AND "timestamp" >= TIMESTAMPTZ '1970-01-01 00:00:00+00'),
m AS (SELECT *, max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM d)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE pm - t > 60000000) AS late_records,
       max(floor((pm - t) / 1000)) FILTER (WHERE pm - t > 60000000)::BIGINT AS max_lateness_ms
FROM m GROUP BY ALL
"""


def traffic_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences over 30 minutes within a partition."""
    return rec.traffic_gaps(_records(spark, folder), utc_timestamp(SPAN_START), utc_timestamp(SPAN_END))


TRAFFIC_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "timestamp" FROM topic_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
p AS (SELECT topic, "partition", lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end FROM d)
SELECT topic, "partition", gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
"""


def daily_topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes, keys, NULL values and offsets per topic and day."""
    return rec.daily_topic_summary(_records(spark, folder))


DAILY_TOPIC_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min("offset") AS min_offset, max("offset") AS max_offset
FROM d GROUP BY ALL
"""


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys and values per topic and day (sketch, exact for small groups)."""
    return rec.approx_distinct_keys(_records(spark, folder))


def hot_keys_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest keys of each topic."""
    return rec.hot_keys_topk(_records(spark, folder))


HOT_KEYS_SQL = """
WITH t AS (SELECT topic, count(*) AS n FROM topic_records GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records, coalesce(sum(coalesce(octet_length(value), 0)), 0)::BIGINT AS bytes
      FROM topic_records WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT r.topic, r.rank::INTEGER AS rank, r.key, r.records, r.bytes, r.records / t.n AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 10
"""


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes, share and skew per partition of source and sink topics."""
    return rec.partition_skew(_records(spark, folder), read_table(spark, folder, "sink_records"))


PARTITION_SKEW_SQL = """
WITH u AS (SELECT topic, "partition", value FROM topic_records UNION ALL SELECT topic, "partition", value FROM sink_records),
p AS (SELECT topic, "partition", count(*) AS records, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes FROM u GROUP BY ALL)
SELECT topic, "partition", records, bytes, records / sum(records) OVER (PARTITION BY topic) AS share,
       records / (sum(records) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic)) AS skew
FROM p
"""


def message_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes in power-of-two buckets per topic."""
    return thr.size_histogram(_records(spark, folder))


SIZE_HISTOGRAM_SQL = """
SELECT topic, CASE WHEN octet_length(value) IS NULL THEN NULL WHEN octet_length(value) = 0 THEN -1
                   ELSE floor(log2(octet_length(value))) END::INTEGER AS bucket,
       count(*) AS records, min(octet_length(value))::BIGINT AS min_bytes, max(octet_length(value))::BIGINT AS max_bytes
FROM topic_records GROUP BY ALL
"""


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail value sizes per partition."""
    return thr.size_quantiles(_records(spark, folder))


def throughput_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic in 15-second windows, with rates."""
    return thr.throughput_windows(_records(spark, folder))


THROUGHPUT_WINDOWS_SQL = """
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 15000000)::BIGINT * 15) AS window_start,
       count(*) AS records, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) / 15 AS records_per_s, sum(coalesce(octet_length(value), 0)) / 15 AS bytes_per_s
FROM topic_records GROUP BY ALL
"""


def throughput_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per topic in 5-minute windows sliding every 15 s."""
    return thr.throughput_sliding(_records(spark, folder))


THROUGHPUT_SLIDING_SQL = """
WITH s AS (SELECT topic, floor(epoch_us("timestamp") / 15000000)::BIGINT AS s, coalesce(octet_length(value), 0) AS n FROM topic_records),
f AS (SELECT topic, s - k AS w, n FROM s, range(20) r(k))
SELECT topic, to_timestamp(w * 15) AS window_start, count(*) AS records, sum(n)::BIGINT AS bytes,
       count(*) / 300 AS records_per_s
FROM f GROUP BY ALL
"""


def throughput_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose count lies over three deviations from the same hour of day."""
    return thr.throughput_anomalies(_records(spark, folder), SPAN_START, SPAN_END)


THROUGHPUT_ANOMALIES_SQL = """
WITH r AS (SELECT topic, floor(epoch_us("timestamp") / 3600000000)::BIGINT AS h FROM topic_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
g AS (SELECT t.topic, h.h FROM (SELECT DISTINCT topic FROM r) t,
      range(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') // 3600000000, epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') // 3600000000) h(h)),
c AS (SELECT g.topic, g.h, count(r.h) AS records FROM g LEFT JOIN r ON g.topic = r.topic AND g.h = r.h GROUP BY ALL),
s AS (SELECT *, avg(records) OVER (PARTITION BY topic, h % 24) AS mean, stddev_pop(records) OVER (PARTITION BY topic, h % 24) AS std FROM c)
SELECT topic, to_timestamp(h * 3600) AS hour_start, records, mean, std, (records - mean) / std AS z
FROM s WHERE std > 0 AND abs(records - mean) > 3 * std
"""


def throughput_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic forecast per topic for the day after the archive ends."""
    return thr.throughput_forecast(_records(spark, folder), SPAN_START, SPAN_END)


def find_key_records(spark: SparkSession, folder: str, keys: list[bytes] = LOOKED_UP_KEYS) -> DataFrame:
    """Every archived record of the given keys, from an archive laid out for such lookups."""
    out = work_dir(spark, "key_archive")
    write_key_archive(_records(spark, folder), out)
    return find_records(spark.read.schema(ENVELOPE).parquet(out), keys)


def volume_by_day_range(spark: SparkSession, folder: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Records, keys and value sizes of every range of days between two days, from stored daily summaries."""
    out = work_dir(spark, "daily_volume")
    vol.add_days(_records(spark, folder), out)
    days = spark.range(1).select(F.explode(F.expr(f"sequence(date'{first_day}', date'{last_day}')")).alias("first_day"))
    ranges = days.select("first_day", F.explode(F.sequence("first_day", F.lit(last_day).cast("date"))).alias("last_day"))
    return vol.volume_of_ranges(spark.read.schema(vol.SUMMARY).parquet(out), ranges)


def erase_keys(spark: SparkSession, folder: str, keys: list[bytes] = LOOKED_UP_KEYS) -> DataFrame:
    """Write the source archive and the sink's without all that is stored about the given keys; what went and what stays, by partition."""
    out = work_dir(spark, "erased")
    source = flag_keys(_records(spark, folder), keys)
    sink = flag_copies(read_table(spark, folder, "sink_records"), source.where(F.col("topic") == RELAYED_TOPIC))
    flagged = {"topic_records": source, "sink_records": sink}
    for name, records in flagged.items():
        records.where("not erased").select(*rec.ENVELOPE_COLUMNS).write.parquet(f"{out}/{name}.parquet")
    return erasure_report(source.select(*POSITION, "erased").unionByName(sink.select(*POSITION, "erased")))
