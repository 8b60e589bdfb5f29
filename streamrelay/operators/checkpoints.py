"""Checkpoint history of the relay jobs: health, failure runs, timing, state growth, restores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamrelay.functions.text import byte_length, normalise_text
from streamrelay.functions.time import bucket_index, utc_date
from streamrelay.operators.common import broadcast_if_small, count_if, distinct_records
from streamrelay.operators.sequence import CHUNK, previous_row, running_sums, runs
from streamrelay.session import written

# Checkpoint settings of the relay jobs.
TIMEOUT_MS = 600_000
MIN_PAUSE_MS = 500
TOLERABLE_FAILURES = 3
CHUNK_IDS = 1 << 16



def _priority():
    return F.when(F.col("status") == "COMPLETED", 2).when(F.col("status") == "FAILED", 1).otherwise(0)

FINAL_COLUMNS = ["trigger_ts", "status", "duration_ms", "size_bytes", "failure_reason"]


def final_checkpoints(history: DataFrame) -> DataFrame:
    """One final row per (job_id, checkpoint_id): COMPLETED wins, then FAILED, then
    any other status (exact repeats count once)."""
    best = F.max(F.struct(_priority().alias("_p"), *[F.col(c) for c in FINAL_COLUMNS]))
    agg = history.groupBy("job_id", "checkpoint_id").agg(best.alias("_f"))
    return agg.select("job_id", "checkpoint_id", *[F.col(f"_f.{c}").alias(c) for c in FINAL_COLUMNS])


def _decided(history: DataFrame) -> DataFrame:
    return final_checkpoints(history).where(F.col("status").isin("COMPLETED", "FAILED"))


def _id_chunk():
    return F.floor(F.col("checkpoint_id") / F.lit(CHUNK_IDS)).cast("long")


def failure_streaks(history: DataFrame) -> DataFrame:
    """Every maximal run of consecutive FAILED checkpoints per job."""
    decided = _decided(history).withColumn("_failed", F.col("status") == "FAILED")
    ran = runs(decided, ["job_id"], ["checkpoint_id"], _id_chunk(), "_failed")
    return ran.groupBy("job_id", "_run").agg(
        F.min("checkpoint_id").alias("first_checkpoint_id"),
        F.max("checkpoint_id").alias("last_checkpoint_id"),
        F.count(F.lit(1)).alias("length"),
        F.min_by("trigger_ts", "checkpoint_id").alias("started_at"),
        F.max_by("trigger_ts", "checkpoint_id").alias("ended_at"),
    ).drop("_run")


def checkpoint_health(history: DataFrame, tolerated: int = TOLERABLE_FAILURES) -> DataFrame:
    """Per job: totals, failures, the last completed checkpoint, and the longest failure run."""
    decided = _decided(history)
    done = F.col("status") == "COMPLETED"
    summary = decided.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("status") == "FAILED").alias("failed"),
        F.max_by(F.when(done, F.struct("duration_ms", "size_bytes")), F.when(done, F.col("checkpoint_id"))).alias("_last"),
    )
    longest = failure_streaks(history).groupBy("job_id").agg(F.max("length").alias("longest_failure_run"))
    out = summary.join(longest, "job_id", "left").fillna(0, ["longest_failure_run"])
    return out.select(
        "job_id", "total", "failed",
        F.col("_last.duration_ms").alias("last_duration_ms"),
        F.col("_last.size_bytes").alias("last_size_bytes"),
        F.col("longest_failure_run").cast("long").alias("longest_failure_run"),
        (F.col("longest_failure_run") > tolerated).alias("over_tolerance"),
    )


def timing_audit(history: DataFrame, timeout_ms: int = TIMEOUT_MS, min_pause_ms: int = MIN_PAUSE_MS) -> DataFrame:
    """Per job: checkpoints over the timeout, overlapping checkpoints and too-short pauses."""
    decided = _decided(history)
    prev = previous_row(decided, ["job_id"], ["checkpoint_id"], _id_chunk(), ["trigger_ts", "duration_ms"])
    prev_end_us = F.unix_micros("_prev.trigger_ts") + F.col("_prev.duration_ms") * F.lit(1000)
    trig = F.unix_micros("trigger_ts")
    has_prev = F.col("_prev.duration_ms").isNotNull()
    return prev.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("checkpoints"),
        count_if((F.col("status") == "COMPLETED") & (F.col("duration_ms") > timeout_ms)).alias("over_timeout"),
        count_if(has_prev & (trig < prev_end_us)).alias("overlaps"),
        count_if(has_prev & (trig >= prev_end_us) & (trig < prev_end_us + F.lit(min_pause_ms * 1000))).alias("short_pauses"),
    )


def size_trend(history: DataFrame) -> DataFrame:
    """Per job and UTC day: completed checkpoints, last and largest size, growth since
    the job's previous day with data (the per-day table is small)."""
    done = final_checkpoints(history).where((F.col("status") == "COMPLETED") & F.col("size_bytes").isNotNull())
    daily = done.groupBy("job_id", utc_date(F.col("trigger_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("completed"),
        F.max_by("size_bytes", "checkpoint_id").alias("last_size_bytes"),
        F.max("size_bytes").alias("max_size_bytes"),
    )
    w = Window.partitionBy("job_id").orderBy("day")
    return daily.withColumn("growth_bytes", F.col("last_size_bytes") - F.lag("last_size_bytes").over(w))


def duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 duration of completed checkpoints per job."""
    done = final_checkpoints(history).where((F.col("status") == "COMPLETED") & F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    out = done.groupBy("job_id").agg(F.count(F.lit(1)).alias("completed"), q.alias("_q"))
    return out.select("job_id", "completed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def duration_model(history: DataFrame) -> DataFrame:
    """Per job, least-squares line ``duration_ms = intercept + slope * size_bytes``.

    Built from sums of co-moments (one pass, merged map-side); slope, intercept
    and r2 are NULL with fewer than two points or a single size.
    """
    done = final_checkpoints(history).where(
        (F.col("status") == "COMPLETED") & F.col("duration_ms").isNotNull() & F.col("size_bytes").isNotNull()
    ).select("job_id", F.col("size_bytes").cast("double").alias("x"), F.col("duration_ms").cast("double").alias("y"))
    agg = done.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    intercept = F.when(ok, F.col("my") - slope * F.col("mx"))
    # r2 = 1 - RSS / TSS; with a least-squares fit that is cov^2 / (var_x var_y).
    r2 = F.when(ok & (F.col("vy") > 0), (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return agg.select("job_id", "n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def failure_reasons(history: DataFrame) -> DataFrame:
    """Failed checkpoints per job and normalised reason (case, white space and one
    trailing period do not split reasons), with the latest failure time."""
    failed = final_checkpoints(history).where(F.col("status") == "FAILED")
    reason = F.regexp_replace(normalise_text(F.col("failure_reason")), r"\.$", "")
    return failed.groupBy("job_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("failures"), F.max("trigger_ts").alias("last_at")
    )


def restore_point(history: DataFrame, as_of) -> DataFrame:
    """Per job, the latest checkpoint completed by ``as_of``: where a restart would resume."""
    final = final_checkpoints(history)
    completed_at = F.timestamp_micros(F.unix_micros("trigger_ts") + F.col("duration_ms") * F.lit(1000))
    usable = final.where((F.col("status") == "COMPLETED") & F.col("duration_ms").isNotNull()).withColumn(
        "completed_at", completed_at
    ).where(F.col("completed_at") <= as_of)
    best = usable.groupBy("job_id").agg(
        F.max_by(F.struct("checkpoint_id", "trigger_ts", "completed_at", "size_bytes"), "checkpoint_id").alias("_b")
    )
    return best.select("job_id", "_b.checkpoint_id", "_b.trigger_ts", "_b.completed_at", "_b.size_bytes")


def _follow(hops: DataFrame) -> DataFrame:
    """Follow chains of (job_id, start, cur, depth, ended) until they end, or longer than any chain can be.

    Each pass doubles the hops taken, so passes grow with the logarithm of the number of rows.  Rows that have not
    ended then run in circles.
    """
    hops = hops.checkpoint()
    rows, taken = hops.count(), 1
    while taken <= rows and not hops.where("not ended").isEmpty():
        ahead = hops.select(
            "job_id", F.col("start").alias("cur"), F.col("cur").alias("_cur"), F.col("depth").alias("_depth"), F.col("ended").alias("_ended")
        )
        hops = hops.join(ahead, ["job_id", "cur"], "left").select(
            "job_id",
            "start",
            F.coalesce("_cur", "cur").alias("cur"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.coalesce("_ended", F.lit(True)).alias("ended"),
        ).checkpoint()
        taken *= 2
    return hops


def _circle_lengths(hops: DataFrame, circles: DataFrame) -> DataFrame:
    """For each id on a circle (job_id, cur), how many ids its circle has, as ``round``."""
    ring = hops.join(circles.withColumnRenamed("cur", "start"), ["job_id", "start"], "left_semi")
    ring = ring.select("job_id", "start", "cur", F.least("start", "cur").alias("least")).checkpoint()
    rows, seen = ring.count(), 1
    while seen < rows:
        ahead = ring.select("job_id", F.col("start").alias("cur"), F.col("cur").alias("_cur"), F.col("least").alias("_least"))
        ring = ring.join(ahead, ["job_id", "cur"]).select(
            "job_id", "start", F.col("_cur").alias("cur"), F.least("least", "_least").alias("least")
        ).checkpoint()
        seen *= 2
    lengths = ring.groupBy("job_id", "least").agg(F.count(F.lit(1)).alias("round"))
    return ring.join(lengths, ["job_id", "least"]).select("job_id", F.col("start").alias("cur"), "round")


def restore_lineage(history: DataFrame) -> DataFrame:
    """For each checkpoint restored from another, the root of its restore chain and
    the number of hops to it.

    A chain stops at a NULL ``restored_from``, at an id with no row in the job, or
    at an id already visited; the hop onto that id counts.  So a chain that runs into
    a circle goes round it once and ends where it entered.
    """
    parents = history.groupBy("job_id", "checkpoint_id").agg(F.min("restored_from").alias("r")).where("r is not null")
    hops = parents.select(
        "job_id", F.col("checkpoint_id").alias("start"), F.col("r").alias("cur"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")
    ).checkpoint()
    ends = _follow(hops)
    endless = ends.where("not ended")
    # All endless chains have entered their circle by now, and together they stand on all of it.
    circles = endless.select("job_id", "cur").distinct().checkpoint()
    on_circle = circles.select("job_id", F.col("cur").alias("start"))
    inward = hops.join(endless, ["job_id", "start"], "left_semi").join(on_circle, ["job_id", "start"], "left_anti")
    resting = on_circle.select("job_id", "start", F.col("start").alias("cur"), F.lit(0).cast("long").alias("depth"), F.lit(True).alias("ended"))
    entered = _follow(inward.unionByName(resting)).join(_circle_lengths(hops, circles), ["job_id", "cur"])
    around = entered.select("job_id", "start", "cur", (F.col("depth") + F.col("round")).alias("depth"))
    found = ends.where("ended").select("job_id", "start", "cur", "depth").unionByName(around)
    return found.select("job_id", F.col("start").alias("checkpoint_id"), F.col("cur").alias("root_checkpoint_id"), "depth")


def restart_exposure(history: DataFrame, jobs: DataFrame, records: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per restart of a job: when the restored checkpoint was taken, when the job went on, and the source
    records (with their value bytes) stamped in between, which it may have relayed twice.

    Spans of different restarts may overlap.  No record is paired with a restart: on one timeline per
    topic, running totals are read off at both ends of each span.  Only hours that a span touches are read off
    the timeline, and only their records are shuffled.
    """
    resumed = history.where("restored_from is not null").groupBy("job_id", "restored_from").agg(F.min("trigger_ts").alias("resumed_at"))
    taken = history.groupBy("job_id", F.col("checkpoint_id").alias("restored_from")).agg(F.min("trigger_ts").alias("restored_at"))
    topics = broadcast_if_small(jobs.select("job_id", F.col("source_topic").alias("topic")))
    restarts = written(resumed.join(taken, ["job_id", "restored_from"]).join(topics, "job_id"), "restarts")

    chunk = bucket_index(F.col("timestamp"), chunk_seconds)
    spans = restarts.where("restored_at < resumed_at")
    hours = F.sequence(bucket_index(F.col("restored_at"), chunk_seconds), bucket_index(F.col("resumed_at"), chunk_seconds))
    touched = written(spans.select("topic", F.explode(hours).alias(CHUNK)).distinct(), "restart-hours")
    sized = records.select("topic", "partition", "offset", "timestamp", byte_length(F.col("value")).alias("bytes"), chunk.alias(CHUNK))
    exposed = distinct_records(sized.join(touched, ["topic", CHUNK], "left_semi"), ["timestamp", "bytes"])

    ends = spans.select("job_id", "restored_from", "topic", F.explode(F.array(
        F.struct(F.col("restored_at").alias("timestamp"), F.lit(-1).alias("sign")),
        F.struct(F.col("resumed_at").alias("timestamp"), F.lit(1).alias("sign")),
    )).alias("end")).select("job_id", "restored_from", "topic", "end.*")
    # At equal times an end comes before the records: a span includes its start, not its end.
    stamped = exposed.groupBy("topic", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    zero = F.lit(0).cast("long")
    timeline = stamped.withColumn("is_record", F.lit(1)).unionByName(
        ends.select("topic", "timestamp", zero.alias("n"), zero.alias("bytes"), F.lit(0).alias("is_record")).distinct()
    )
    totals = running_sums(timeline, ["topic"], ["timestamp", "is_record"], chunk, {"n": "n_before", "bytes": "bytes_before"})
    between = ends.join(totals.where("is_record = 0"), ["topic", "timestamp"]).groupBy("job_id", "restored_from").agg(
        F.sum(F.col("sign") * F.col("n_before")).alias("records"), F.sum(F.col("sign") * F.col("bytes_before")).alias("bytes")
    )
    out = restarts.join(between, ["job_id", "restored_from"], "left").fillna(0, ["records", "bytes"])
    return out.select("job_id", "restored_from", "restored_at", "resumed_at", "records", "bytes")
