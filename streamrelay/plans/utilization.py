"""Jobs over task load samples and the relay job catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.operators import utilization as ut
from streamrelay.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_utilization")


def utilization_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute busy share per operator and its band around 0.6 ± 0.2."""
    return ut.utilization_bands(_samples(spark, folder))


UTILIZATION_BANDS_SQL = """
WITH w AS (SELECT job_id, vertex, to_timestamp(floor(epoch_us(ts) / 300000000)::BIGINT * 300) AS window_start,
                  count(*) AS samples, sum(busy_ms_per_s) AS busy
           FROM task_utilization WHERE busy_ms_per_s IS NOT NULL GROUP BY ALL)
SELECT job_id, vertex, window_start, samples, busy / (1000 * samples) AS utilization,
       CASE WHEN busy > 800 * samples THEN 'high' WHEN busy < 400 * samples THEN 'low' ELSE 'ok' END AS band
FROM w
"""


def scaling_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Parallelism that brings each window back to 0.6, within 1 and 36."""
    return ut.scaling_recommendation(_samples(spark, folder), read_table(spark, folder, "relay_jobs"))


SCALING_SQL = """
WITH w AS (SELECT job_id, vertex, to_timestamp(floor(epoch_us(ts) / 300000000)::BIGINT * 300) AS window_start,
                  count(*) AS samples, sum(busy_ms_per_s) AS busy
           FROM task_utilization WHERE busy_ms_per_s IS NOT NULL GROUP BY ALL),
b AS (SELECT *, CASE WHEN busy > 800 * samples THEN 'high' WHEN busy < 400 * samples THEN 'low' ELSE 'ok' END AS band FROM w)
SELECT b.job_id, vertex, window_start, busy / (1000 * samples) AS utilization, band, j.parallelism,
       CASE WHEN band = 'ok' THEN j.parallelism
            ELSE least(36, greatest(1, (j.parallelism * busy + 600 * samples - 1) // (600 * samples))) END::INTEGER AS recommended
FROM b JOIN relay_jobs j ON b.job_id = j.job_id
"""


def true_processing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per busy second against per wall second, per operator and hour."""
    return ut.true_processing_rate(_samples(spark, folder))


TRUE_RATE_SQL = """
SELECT job_id, vertex, to_timestamp(floor(epoch_us(ts) / 3600000000)::BIGINT * 3600) AS hour_start, count(*) AS samples,
       sum(records_in)::BIGINT AS records, sum(records_in) / (15 * count(*)) AS observed_rate,
       CASE WHEN sum(busy_ms_per_s) <> 0 THEN sum(records_in) / (sum(busy_ms_per_s) * 15 / 1000) END AS true_rate
FROM task_utilization WHERE busy_ms_per_s IS NOT NULL GROUP BY ALL
"""


def backpressure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of time each operator was back-pressured."""
    return ut.backpressure_report(_samples(spark, folder))


BACKPRESSURE_SQL = """
SELECT job_id, vertex, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS samples,
       avg(backpressured_ms_per_s) AS mean_backpressured_ms,
       count(*) FILTER (WHERE backpressured_ms_per_s > 100) / count(*) AS backpressured_share
FROM task_utilization WHERE backpressured_ms_per_s IS NOT NULL GROUP BY ALL
"""


def job_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily checkpoint outcomes next to load and back-pressure per job."""
    return ut.job_health(read_table(spark, folder, "checkpoint_history"), _samples(spark, folder))


JOB_HEALTH_SQL = """
WITH fin AS (SELECT job_id, checkpoint_id,
               arg_max(struct_pack(trigger_ts, status), (CASE status WHEN 'COMPLETED' THEN 2 WHEN 'FAILED' THEN 1 ELSE 0 END, trigger_ts, status)) AS f
             FROM checkpoint_history GROUP BY ALL),
c AS (SELECT job_id, CAST(timezone('UTC', f.trigger_ts) AS DATE) AS day, count(*) FILTER (WHERE f.status = 'COMPLETED') AS completed,
             count(*) FILTER (WHERE f.status = 'FAILED') AS failed FROM fin GROUP BY ALL),
l AS (SELECT job_id, CAST(timezone('UTC', ts) AS DATE) AS day, sum(busy_ms_per_s) / (1000 * count(*)) AS utilization,
             max(backpressured_ms_per_s) AS max_backpressured_ms FROM task_utilization WHERE busy_ms_per_s IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.job_id, l.job_id) AS job_id, coalesce(c.day, l.day) AS day, coalesce(completed, 0) AS completed,
       coalesce(failed, 0) AS failed, utilization, max_backpressured_ms
FROM c FULL JOIN l ON c.job_id = l.job_id AND c.day = l.day
"""
