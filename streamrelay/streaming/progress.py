"""A streaming query's progress as metric samples, in the shape of ``metric_samples``.

Each progress report of a micro-batch becomes samples on the scope
``<job>.job.task`` (``numRecordsIn`` as a running counter, ``numRecordsInPerSecond``,
``numRecordsOutPerSecond``) and ``<job>.job`` (``lastCheckpointDuration``, the
time to commit the batch), with the given labels.  The metric jobs (filter,
rollups, counter rates) then read the relay's own numbers like any pushed
sample.  Progress reports are small driver-side records (one per micro-batch).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamrelay.sources.tables import SCHEMAS


def _ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def progress_samples(progress: list[dict], job: str, labels: dict[str, str], start_count: int = 0) -> list[tuple]:
    """Metric sample rows for a list of progress reports (oldest first)."""
    rows = []
    total = start_count
    for p in progress:
        ts = _ts(p["timestamp"])
        total += int(p.get("numInputRows") or 0)
        task, top = f"{job}.job.task", f"{job}.job"
        rows.append((ts, task, "numRecordsIn", labels, float(total)))
        rows.append((ts, task, "numRecordsInPerSecond", labels, float(p.get("inputRowsPerSecond") or 0.0)))
        rows.append((ts, task, "numRecordsOutPerSecond", labels, float(p.get("processedRowsPerSecond") or 0.0)))
        duration = (p.get("durationMs") or {}).get("commitBatch")
        if duration is not None:
            rows.append((ts, top, "lastCheckpointDuration", labels, float(duration)))
    return rows


def progress_frame(spark: SparkSession, query: StreamingQuery, job: str, labels: dict[str, str]) -> DataFrame:
    """The query's recent progress reports as a metric-sample DataFrame."""
    return spark.createDataFrame(progress_samples(list(query.recentProgress), job, labels), SCHEMAS["metric_samples"])


def append_progress(spark: SparkSession, query: StreamingQuery, path: str, job: str, labels: dict[str, str]) -> None:
    """Append the query's recent progress, as metric samples, to a metrics folder."""
    progress_frame(spark, query, job, labels).write.mode("append").parquet(path)
