"""Consumer-group jobs over the commit log and the topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators import offsets as off
from streamrelay.session import work_dir
from streamrelay.sources.tables import read_table
from streamrelay.sources.versioned import VersionedTable

POSITIONS_AS_OF = "2026-03-09 00:00:00"
RATE_FROM = "2026-03-15 23:00:00"
RATE_TO = "2026-03-16 00:00:00"


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "group_offsets"), read_table(spark, folder, "topic_records")


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets between each group's usable position and the log end."""
    return off.consumer_lag(*_inputs(spark, folder))


_LATEST_CTE = """
latest AS (SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed
           FROM group_offsets GROUP BY ALL),
bounds AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM topic_records GROUP BY ALL),
base AS (SELECT g.group_id, b.topic, b."partition", b.lo, b.hi, l.committed
         FROM (SELECT DISTINCT group_id, topic FROM group_offsets) g JOIN bounds b ON g.topic = b.topic
         LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = b.topic AND l."partition" = b."partition")
"""

CONSUMER_LAG_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT *, CASE WHEN committed IS NULL OR committed < lo OR committed > hi THEN lo ELSE committed END AS pos FROM base)
SELECT group_id, topic, "partition", hi AS end_offset, pos AS next_offset, greatest(0, hi - pos) AS lag FROM p
"""


def starting_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where a restarted reader begins, and why."""
    return off.starting_positions(*_inputs(spark, folder)).select(
        "group_id", "topic", "partition", "start_offset", "reason"
    )


STARTING_POSITIONS_SQL = f"""
WITH {_LATEST_CTE}
SELECT group_id, topic, "partition",
       CASE WHEN committed IS NULL OR committed < lo OR committed > hi THEN lo ELSE committed END AS start_offset,
       CASE WHEN committed IS NULL THEN 'no_commit' WHEN committed < lo OR committed > hi THEN 'out_of_range'
            ELSE 'committed' END AS reason
FROM base
"""


def catch_up_requirement(spark: SparkSession, folder: str) -> DataFrame:
    """Rate a group needs to clear its lag in five minutes while keeping up."""
    commits, records = _inputs(spark, folder)
    return off.catch_up_requirement(commits, records, utc_timestamp(RATE_FROM), utc_timestamp(RATE_TO))


CATCH_UP_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT *, CASE WHEN committed IS NULL OR committed < lo OR committed > hi THEN lo ELSE committed END AS pos FROM base),
l AS (SELECT group_id, topic, sum(greatest(0, hi - pos))::BIGINT AS lag FROM p GROUP BY ALL),
r AS (SELECT topic, count(*) / 3600 AS input_rate FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records
      WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 23:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00') GROUP BY topic)
SELECT l.group_id, l.topic, l.lag, coalesce(r.input_rate, 0) AS input_rate, l.lag / 300 + coalesce(r.input_rate, 0) AS required_rate
FROM l LEFT JOIN r ON l.topic = r.topic
"""


def lag_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """For every commit, how far the group trailed the records stamped by then."""
    return off.lag_over_time(*_inputs(spark, folder))


LAG_OVER_TIME_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM group_offsets),
e AS (SELECT c.group_id, c.topic, c."partition", c.committed_at, c.next_offset, max(r."offset") + 1 AS end_at
      FROM c LEFT JOIN topic_records r ON r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at
      GROUP BY ALL)
SELECT *, CASE WHEN end_at IS NULL THEN 0 ELSE greatest(0, end_at - next_offset) END AS lag FROM e
"""


def stalled_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose position stopped moving while records wait."""
    return off.stalled_consumers(*_inputs(spark, folder))


STALLED_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM group_offsets),
o AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn FROM c),
last AS (SELECT group_id, topic, "partition", next_offset AS last_offset, committed_at AS last_commit_at FROM o WHERE rn = 1),
moved AS (SELECT o.group_id, o.topic, o."partition", min(o.rn) AS first_moved FROM o JOIN last USING (group_id, topic, "partition")
          WHERE o.next_offset <> last.last_offset GROUP BY ALL),
since AS (SELECT o.group_id, o.topic, o."partition", min(o.committed_at) AS unchanged_since FROM o
          LEFT JOIN moved USING (group_id, topic, "partition") WHERE moved.first_moved IS NULL OR o.rn < moved.first_moved GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
pend AS (SELECT l.group_id, l.topic, l."partition", count(d."offset") AS pending FROM last l
         LEFT JOIN d ON d.topic = l.topic AND d."partition" = l."partition" AND d."offset" >= l.last_offset GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.last_offset, s.unchanged_since, l.last_commit_at, p.pending,
       p.pending > 0 AND l.last_commit_at - s.unchanged_since >= INTERVAL 1 HOUR AS stalled
FROM last l JOIN since s USING (group_id, topic, "partition") JOIN pend p USING (group_id, topic, "partition")
"""


def offset_commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a position backwards."""
    return off.commit_regressions(read_table(spark, folder, "group_offsets"))


REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM group_offsets),
p AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset) AS previous_next_offset FROM c)
SELECT * FROM p WHERE next_offset < previous_next_offset
"""


def commit_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commits in range, before the log start, beyond its end or on unknown partitions."""
    return off.commit_validity(*_inputs(spark, folder))


COMMIT_VALIDITY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset FROM group_offsets),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM topic_records GROUP BY ALL)
SELECT group_id, c.topic, CASE WHEN b.lo IS NULL THEN 'unknown_partition' WHEN next_offset < lo THEN 'before_start'
                               WHEN next_offset > hi THEN 'beyond_end' ELSE 'ok' END AS status, count(*) AS commits
FROM c LEFT JOIN b ON c.topic = b.topic AND c."partition" = b."partition" GROUP BY ALL
"""


def positions_as_of(spark: SparkSession, folder: str, as_of: str = POSITIONS_AS_OF) -> DataFrame:
    """Every group's positions as they stood at a given time."""
    latest = off.latest_commits(read_table(spark, folder, "group_offsets"), utc_timestamp(as_of))
    return latest.select("group_id", "topic", "partition", "next_offset", "committed_at")


POSITIONS_AS_OF_SQL = """
SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset, max(committed_at) AS committed_at
FROM group_offsets WHERE committed_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY ALL
"""


def merge_group_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the commit log into a current-positions table and read the new version."""
    positions = "group_id string, topic string, partition int, next_offset long, committed_at timestamp, commits long"
    table = VersionedTable(spark, work_dir(spark, "positions"), positions)
    commits = read_table(spark, folder, "group_offsets")
    current = table.latest_version()
    version = (current or 0) + 1
    table.write(off.merge_positions(None if current is None else table.read(current), commits), version)
    return table.read().select("group_id", "topic", "partition", "next_offset", "committed_at", "commits")


MERGE_GROUP_OFFSETS_SQL = """
SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
       max(committed_at) AS committed_at, count(DISTINCT (committed_at, next_offset)) AS commits
FROM group_offsets GROUP BY ALL
"""


def relay_job_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lag of every deployed relay job's consumer group on its source topic."""
    commits, records = _inputs(spark, folder)
    return off.relay_job_lag(read_table(spark, folder, "relay_jobs"), commits, records)


RELAY_JOB_LAG_SQL = f"""
WITH {_LATEST_CTE},
p AS (SELECT *, CASE WHEN committed IS NULL OR committed < lo OR committed > hi THEN lo ELSE committed END AS pos FROM base),
g AS (SELECT group_id, topic, count(*) AS partitions, sum(greatest(0, hi - pos))::BIGINT AS lag, max(greatest(0, hi - pos)) AS max_partition_lag
      FROM p GROUP BY ALL)
SELECT j.job_id, j.job_name, j.group_id, j.source_topic, j.retired_at IS NULL AS running, coalesce(g.partitions, 0) AS partitions,
       g.lag, g.max_partition_lag
FROM relay_jobs j LEFT JOIN g ON g.group_id = j.group_id AND g.topic = j.source_topic
WHERE j.group_id IS NOT NULL
"""


def commit_cadence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each group commits per partition: commits, median and longest gap, commits per hour."""
    return off.commit_cadence(read_table(spark, folder, "group_offsets"))
