"""Task load samples: utilization bands, scaling advice, capacity and back-pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.time import floor_time, utc_date
from streamrelay.operators.checkpoints import final_checkpoints
from streamrelay.operators.common import broadcast_if_small, count_if

# Autoscaler settings of the deployment: target utilization 0.6 with a band of
# 0.2 either side, a 5-minute metric window and at most 36 parallel subtasks.
TARGET_PER_MILLE = 600
BOUNDARY_PER_MILLE = 200
WINDOW_SECONDS = 300
MAX_PARALLELISM = 36
SAMPLE_SECONDS = 15
BACKPRESSURE_MS = 100


def _bands(busy, samples):
    high = busy > F.lit(TARGET_PER_MILLE + BOUNDARY_PER_MILLE) * samples
    low = busy < F.lit(TARGET_PER_MILLE - BOUNDARY_PER_MILLE) * samples
    return F.when(high, "high").when(low, "low").otherwise("ok")


def window_load(samples: DataFrame, seconds: int = WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """Per job, vertex and tumbling window: samples and summed busy ms.  The sums
    are integers, so the band test is exact (no floating-point thresholds)."""
    usable = samples.where(F.col("busy_ms_per_s").isNotNull())
    return usable.groupBy("job_id", "vertex", floor_time(F.col(time_col), seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("busy_ms_per_s").cast("long").alias("busy")
    )


def with_band(load: DataFrame) -> DataFrame:
    """Add utilization and its band to per-window busy sums."""
    return load.withColumn("utilization", F.col("busy") / (F.lit(1000.0) * F.col("samples"))).withColumn(
        "band", _bands(F.col("busy"), F.col("samples"))
    )


def utilization_bands(samples: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Mean busy share per job, vertex and window, and its scaling band."""
    return with_band(window_load(samples, seconds)).select(
        "job_id", "vertex", "window_start", "samples", "utilization", "band"
    )


def scaling_recommendation(samples: DataFrame, jobs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Parallelism that brings each window back to the target, within [1, 36]; advice only."""
    banded = with_band(window_load(samples, seconds))
    par = broadcast_if_small(jobs.select("job_id", "parallelism"))
    joined = banded.join(par, "job_id")
    denom = F.lit(TARGET_PER_MILLE) * F.col("samples")
    needed = (F.col("parallelism").cast("long") * F.col("busy") + denom - 1).cast("long")
    ceil_div = F.floor(needed / denom).cast("long")
    bounded = F.least(F.lit(MAX_PARALLELISM).cast("long"), F.greatest(F.lit(1).cast("long"), ceil_div))
    rec = F.when(F.col("band") == "ok", F.col("parallelism")).otherwise(bounded.cast("int"))
    return joined.select(
        "job_id", "vertex", "window_start", "utilization", "band", "parallelism", rec.cast("int").alias("recommended")
    )


def true_processing_rate(samples: DataFrame) -> DataFrame:
    """Per job, vertex and hour: records per wall second versus per busy second."""
    usable = samples.where(F.col("busy_ms_per_s").isNotNull())
    agg = usable.groupBy("job_id", "vertex", floor_time(F.col("ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("records_in").cast("long").alias("records"),
        F.sum("busy_ms_per_s").alias("_busy"),
    )
    busy_s = F.col("_busy") * F.lit(SAMPLE_SECONDS) / F.lit(1000.0)
    return agg.select(
        "job_id", "vertex", "hour_start", "samples", "records",
        (F.col("records") / (F.lit(float(SAMPLE_SECONDS)) * F.col("samples"))).alias("observed_rate"),
        F.when(F.col("_busy") != 0, F.col("records") / busy_s).alias("true_rate"),
    )


def backpressure_report(samples: DataFrame, threshold_ms: int = BACKPRESSURE_MS) -> DataFrame:
    """Per job, vertex and UTC day: mean back-pressured ms and the share of samples above ``threshold_ms``."""
    usable = samples.where(F.col("backpressured_ms_per_s").isNotNull())
    agg = usable.groupBy("job_id", "vertex", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("backpressured_ms_per_s").alias("mean_backpressured_ms"),
        count_if(F.col("backpressured_ms_per_s") > threshold_ms).alias("_hot"),
    )
    return agg.select(
        "job_id", "vertex", "day", "samples", "mean_backpressured_ms",
        (F.col("_hot") / F.col("samples")).alias("backpressured_share"),
    )


def job_health(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Per job and UTC day: checkpoint outcomes next to task load and back-pressure."""
    cps = final_checkpoints(history).groupBy("job_id", utc_date(F.col("trigger_ts")).alias("day")).agg(
        count_if(F.col("status") == "COMPLETED").alias("completed"),
        count_if(F.col("status") == "FAILED").alias("failed"),
    )
    load = samples.where(F.col("busy_ms_per_s").isNotNull()).groupBy("job_id", utc_date(F.col("ts")).alias("day")).agg(
        (F.sum("busy_ms_per_s") / (F.lit(1000.0) * F.count(F.lit(1)))).alias("utilization"),
        F.max("backpressured_ms_per_s").alias("max_backpressured_ms"),
    )
    out = cps.join(load, ["job_id", "day"], "full")
    return out.select(
        "job_id", "day",
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        "utilization", "max_backpressured_ms",
    )
