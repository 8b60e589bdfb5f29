"""Jobs over the relay jobs' checkpoint history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators import checkpoints as cp
from streamrelay.sources.tables import read_table

RESTORE_AS_OF = "2026-03-12 12:00:00"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkpoint_history")


# Final row per checkpoint: COMPLETED, then FAILED, then anything else.
_FINAL_CTE = """
fin AS (SELECT job_id, checkpoint_id,
          arg_max(struct_pack(trigger_ts, status, duration_ms, size_bytes, failure_reason),
                  (CASE status WHEN 'COMPLETED' THEN 2 WHEN 'FAILED' THEN 1 ELSE 0 END, trigger_ts, status, duration_ms, size_bytes, failure_reason)) AS f
        FROM checkpoint_history GROUP BY ALL),
final AS (SELECT job_id, checkpoint_id, f.trigger_ts AS trigger_ts, f.status AS status, f.duration_ms AS duration_ms,
                 f.size_bytes AS size_bytes, f.failure_reason AS failure_reason FROM fin)
"""


def checkpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, failures, last completed checkpoint and failures in a row against the tolerance."""
    return cp.checkpoint_health(_history(spark, folder))


CHECKPOINT_HEALTH_SQL = f"""
WITH {_FINAL_CTE},
d AS (SELECT * FROM final WHERE status IN ('COMPLETED', 'FAILED')),
g AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY job_id, status ORDER BY checkpoint_id) AS grp
      FROM d WINDOW w AS (PARTITION BY job_id ORDER BY checkpoint_id)),
runs AS (SELECT job_id, max(n) AS longest FROM (SELECT job_id, grp, count(*) AS n FROM g WHERE status = 'FAILED' GROUP BY ALL) GROUP BY ALL),
s AS (SELECT job_id, count(*) AS total, count(*) FILTER (WHERE status = 'FAILED') AS failed,
             arg_max(duration_ms, checkpoint_id) FILTER (WHERE status = 'COMPLETED') AS last_duration_ms,
             arg_max(size_bytes, checkpoint_id) FILTER (WHERE status = 'COMPLETED') AS last_size_bytes
      FROM d GROUP BY ALL)
SELECT s.job_id, total, failed, last_duration_ms, last_size_bytes, coalesce(longest, 0)::BIGINT AS longest_failure_run,
       coalesce(longest, 0) > 3 AS over_tolerance
FROM s LEFT JOIN runs USING (job_id)
"""


def checkpoint_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of consecutive failed checkpoints."""
    return cp.failure_streaks(_history(spark, folder))


FAILURE_STREAKS_SQL = f"""
WITH {_FINAL_CTE},
d AS (SELECT * FROM final WHERE status IN ('COMPLETED', 'FAILED')),
g AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY checkpoint_id)
              - row_number() OVER (PARTITION BY job_id, status ORDER BY checkpoint_id) AS grp FROM d)
SELECT job_id, min(checkpoint_id) AS first_checkpoint_id, max(checkpoint_id) AS last_checkpoint_id, count(*) AS length,
       arg_min(trigger_ts, checkpoint_id) AS started_at, arg_max(trigger_ts, checkpoint_id) AS ended_at
FROM g WHERE status = 'FAILED' GROUP BY job_id, grp
"""


def checkpoint_timing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoints over the timeout, overlapping, or after too short a pause."""
    return cp.timing_audit(_history(spark, folder))


TIMING_AUDIT_SQL = f"""
WITH {_FINAL_CTE},
d AS (SELECT *, lag(epoch_us(trigger_ts) + duration_ms * 1000) OVER (PARTITION BY job_id ORDER BY checkpoint_id) AS prev_end
      FROM final WHERE status IN ('COMPLETED', 'FAILED'))
SELECT job_id, count(*) AS checkpoints,
       count(*) FILTER (WHERE status = 'COMPLETED' AND duration_ms > 600000) AS over_timeout,
       count(*) FILTER (WHERE prev_end IS NOT NULL AND epoch_us(trigger_ts) < prev_end) AS overlaps,
       count(*) FILTER (WHERE prev_end IS NOT NULL AND epoch_us(trigger_ts) >= prev_end AND epoch_us(trigger_ts) < prev_end + 500000) AS short_pauses
FROM d GROUP BY job_id
"""


def checkpoint_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily last and largest checkpoint size and growth."""
    return cp.size_trend(_history(spark, folder))


SIZE_TREND_SQL = f"""
WITH {_FINAL_CTE},
d AS (SELECT job_id, CAST(timezone('UTC', trigger_ts) AS DATE) AS day, count(*) AS completed,
             arg_max(size_bytes, checkpoint_id) AS last_size_bytes, max(size_bytes) AS max_size_bytes
      FROM final WHERE status = 'COMPLETED' AND size_bytes IS NOT NULL GROUP BY ALL)
SELECT *, last_size_bytes - lag(last_size_bytes) OVER (PARTITION BY job_id ORDER BY day) AS growth_bytes FROM d
"""


def checkpoint_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail durations of completed checkpoints."""
    return cp.duration_quantiles(_history(spark, folder))


def checkpoint_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of duration against size."""
    return cp.duration_model(_history(spark, folder))


DURATION_MODEL_SQL = f"""
WITH {_FINAL_CTE},
d AS (SELECT job_id, size_bytes::DOUBLE AS x, duration_ms::DOUBLE AS y FROM final
      WHERE status = 'COMPLETED' AND duration_ms IS NOT NULL AND size_bytes IS NOT NULL),
a AS (SELECT job_id, count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy FROM d GROUP BY ALL)
SELECT job_id, n, CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM a
"""


def failure_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checkpoints per normalised reason."""
    return cp.failure_reasons(_history(spark, folder))


FAILURE_REASONS_SQL = f"""
WITH {_FINAL_CTE}
SELECT job_id, regexp_replace(lower(regexp_replace(regexp_replace(failure_reason, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '\\.$', '') AS reason,
       count(*) AS failures, max(trigger_ts) AS last_at
FROM final WHERE status = 'FAILED' GROUP BY ALL
"""


def restore_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Root checkpoint and number of restores behind each restored checkpoint."""
    return cp.restore_lineage(_history(spark, folder))


def restore_point_as_of(spark: SparkSession, folder: str, as_of: str = RESTORE_AS_OF) -> DataFrame:
    """The checkpoint a restart at a given time would resume from."""
    return cp.restore_point(_history(spark, folder), utc_timestamp(as_of))


RESTORE_POINT_SQL = f"""
WITH {_FINAL_CTE},
u AS (SELECT *, trigger_ts + to_microseconds(duration_ms * 1000) AS completed_at FROM final
      WHERE status = 'COMPLETED' AND duration_ms IS NOT NULL)
SELECT job_id, max(checkpoint_id) AS checkpoint_id, arg_max(trigger_ts, checkpoint_id) AS trigger_ts,
       arg_max(completed_at, checkpoint_id) AS completed_at, arg_max(size_bytes, checkpoint_id) AS size_bytes
FROM u WHERE completed_at <= TIMESTAMPTZ '2026-03-12 12:00:00+00' GROUP BY job_id
"""


def restart_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per restart: source records that arrived after the restored checkpoint and may be relayed twice."""
    return cp.restart_exposure(_history(spark, folder), read_table(spark, folder, "relay_jobs"), read_table(spark, folder, "topic_records"))


RESTART_EXPOSURE_SQL = """
WITH s AS (SELECT job_id, restored_from, min(trigger_ts) AS resumed_at FROM checkpoint_history WHERE restored_from IS NOT NULL GROUP BY ALL),
t AS (SELECT job_id, checkpoint_id AS restored_from, min(trigger_ts) AS restored_at FROM checkpoint_history GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(octet_length(value), 0) AS size FROM topic_records)
SELECT s.job_id, s.restored_from, t.restored_at, s.resumed_at, count(d."offset") AS records, coalesce(sum(d.size), 0)::BIGINT AS bytes
FROM s JOIN t USING (job_id, restored_from) JOIN relay_jobs j ON j.job_id = s.job_id
LEFT JOIN d ON d.topic = j.source_topic AND d."timestamp" >= t.restored_at AND d."timestamp" < s.resumed_at
GROUP BY ALL
"""
