"""Jobs that size and rebuild topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators import planning as pl
from streamrelay.operators import rebuild as rb
from streamrelay.operators.offsets import append_commits
from streamrelay.plans.offsets import RATE_FROM, RATE_TO
from streamrelay.session import work_dir
from streamrelay.sources.tables import read_table

REPARTITIONED_TOPIC = "ingest.readings"
NEW_PARTITIONS = 36
ROW = "offset long, key binary, value binary, timestamp timestamp"


def _both_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records").unionByName(read_table(spark, folder, "sink_records"))


def job_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks each running relay job needs to clear its backlog within five minutes after a restart."""
    tables = [read_table(spark, folder, t) for t in ("relay_jobs", "topic_records", "group_offsets", "task_utilization")]
    return pl.job_capacity_plan(*tables, utc_timestamp(RATE_FROM), utc_timestamp(RATE_TO))


JOB_CAPACITY_SQL = """
WITH latest AS (SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS pos FROM group_offsets GROUP BY ALL),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM topic_records GROUP BY ALL),
j AS (SELECT * FROM relay_jobs WHERE group_id IS NOT NULL AND retired_at IS NULL),
l AS (SELECT j.job_id, sum(b.hi - CASE WHEN pos BETWEEN b.lo AND b.hi THEN pos ELSE b.lo END)::BIGINT AS lag
      FROM j JOIN b ON b.topic = j.source_topic
      LEFT JOIN latest p ON p.group_id = j.group_id AND p.topic = b.topic AND p."partition" = b."partition" GROUP BY ALL),
r AS (SELECT topic, count(*) / 3600 AS rate FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 23:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00') GROUP BY ALL),
v AS (SELECT job_id, vertex, sum(records_in) AS n, sum(busy_ms_per_s) * 0.015 AS busy FROM task_utilization WHERE busy_ms_per_s IS NOT NULL GROUP BY ALL),
t AS (SELECT job_id, min(n / busy)::DOUBLE AS task_rate FROM v WHERE n > 0 AND busy > 0 GROUP BY ALL),
p AS (SELECT j.job_id, j.parallelism, coalesce(l.lag, 0) AS lag, coalesce(r.rate, 0) AS input_rate, t.task_rate
      FROM j LEFT JOIN l USING (job_id) LEFT JOIN r ON r.topic = j.source_topic LEFT JOIN t USING (job_id)),
q AS (SELECT *, input_rate + (lag + 120 * input_rate) / 300 AS required_rate FROM p)
SELECT job_id, parallelism, lag, input_rate, required_rate, task_rate,
       CASE WHEN task_rate IS NOT NULL THEN least(greatest(ceil(required_rate / (0.6 * task_rate)), 1), 36)::INT END AS needed FROM q
"""


def partition_rebalance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: the partition count that keeps the busiest partition's hourly peak below a given rate."""
    return pl.partition_rebalance_plan(read_table(spark, folder, "topic_configs"), _both_archives(spark, folder))


PARTITION_REBALANCE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, epoch_us("timestamp") // 3600000000 AS hour
           FROM (FROM topic_records UNION ALL FROM sink_records) WHERE epoch_us("timestamp") >= 0),
p AS (SELECT topic, max(n) AS peak FROM (SELECT topic, "partition", hour, count(*) AS n FROM d GROUP BY ALL) GROUP BY ALL),
k AS (SELECT topic, max(n) AS key_peak FROM (SELECT topic, key, hour, count(*) AS n FROM d WHERE key IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT c.topic, partitions, coalesce(peak, 0) AS peak, coalesce(key_peak, 0) AS key_peak,
       CASE WHEN coalesce(key_peak, 0) < 20 THEN coalesce(peak, 0) * partitions // 20 + 1 END AS needed
FROM topic_configs c LEFT JOIN p ON p.topic = c.topic LEFT JOIN k ON k.topic = c.topic
"""


def topic_storage_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: the most bytes its retention keeps at once, and the disk space of all replicas."""
    return pl.topic_storage_plan(read_table(spark, folder, "topic_configs"), _both_archives(spark, folder))


TOPIC_STORAGE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS t,
                  coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS size
           FROM (FROM topic_records UNION ALL FROM sink_records)),
e AS (SELECT topic, t, size AS change FROM d UNION ALL
      SELECT d.topic, t + coalesce(c.retention_hours, 168) * 3600000000 + 1, -size FROM d JOIN topic_configs c ON c.topic = d.topic),
s AS (SELECT topic, t, sum(sum(change)) OVER (PARTITION BY topic ORDER BY t) AS total FROM e GROUP BY topic, t),
p AS (SELECT topic, max(total)::BIGINT AS peak, arg_max(t, (total, -t)) AS t FROM s GROUP BY topic)
SELECT c.topic, coalesce(peak, 0) AS peak_bytes, CASE WHEN peak > 0 THEN make_timestamptz(t) END AS peak_at, coalesce(peak, 0) * replication_factor AS disk_bytes
FROM topic_configs c LEFT JOIN p ON p.topic = c.topic
"""


def restore_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Write all topics anew with offsets from 0, and publish every group's position in them."""
    out = work_dir(spark, "restored_topics")
    rb.renumbered(read_table(spark, folder, "topic_records")).write.partitionBy("topic").parquet(f"{out}/topics")
    restored = spark.read.schema(f"partition int, {ROW}, new_offset long, topic string").parquet(f"{out}/topics")
    carried = rb.carried_positions(read_table(spark, folder, "group_offsets"), restored)
    carried.write.parquet(f"{out}/positions")
    carried = spark.read.schema(carried.schema).parquet(f"{out}/positions")
    append_commits(carried.select("group_id", "topic", "partition", F.col("new_offset").alias("next_offset")), f"{out}/group_offsets")
    return carried


RESTORE_TOPICS_SQL = """
WITH latest AS (SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS old_offset FROM group_offsets GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
c AS (SELECT l.*, count(d."offset") AS n, count(d."offset") FILTER (WHERE d."offset" < old_offset) AS below, min(d."offset") AS lo, max(d."offset") + 1 AS hi
      FROM latest l LEFT JOIN d ON d.topic = l.topic AND d."partition" = l."partition" GROUP BY ALL),
s AS (SELECT *, CASE WHEN old_offset BETWEEN lo AND hi THEN below ELSE 0 END AS new_offset FROM c)
SELECT group_id, topic, "partition", old_offset, new_offset, n - new_offset AS remaining FROM s
"""


def repartition_topic(spark: SparkSession, folder: str, partitions: int = NEW_PARTITIONS) -> DataFrame:
    """Write the source topic with a new partition count, keeping each key's records in order."""
    out = work_dir(spark, "repartitioned_topic")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == REPARTITIONED_TOPIC)
    rb.repartitioned(records, partitions).drop("topic").write.partitionBy("new_partition").parquet(out)
    moved = spark.read.schema(f"partition int, {ROW}, new_offset long, new_partition int").parquet(out)
    return moved.select("partition", "offset", "new_partition", "new_offset")
