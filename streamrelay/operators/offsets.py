"""Consumer-group positions: where readers start, how far they trail, and commit audits.

``group_offsets`` is an append-only commit log; the "current" position of a key
(group, topic, partition) is its latest commit by ``committed_at``, ties going to
the larger ``next_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.time import MICROS_PER_SECOND, bucket_index
from streamrelay.operators.common import broadcast_if_small, distinct_records
from streamrelay.operators.sequence import CHUNK, previous_row, running_count, running_max, with_chunk_partitioning

KEY = ["group_id", "topic", "partition"]
COMMIT_COLUMNS = KEY + ["next_offset", "committed_at"]
EARLIEST = -2


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Commit rows with exact repeats removed; metadata is ignored."""
    return commits.select(*COMMIT_COLUMNS).distinct()


def latest_commits(commits: DataFrame, as_of=None) -> DataFrame:
    """One row per key: the latest commit (at or before ``as_of`` when given) and
    the number of distinct commit rows.  Partial aggregation runs map-side."""
    if as_of is not None:
        commits = commits.where(F.col("committed_at") <= as_of)
    agg = distinct_commits(commits).groupBy(*KEY).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_last"),
        F.count(F.lit(1)).alias("commits"),
    )
    return agg.select(
        *KEY, F.col("_last.next_offset").alias("next_offset"), F.col("_last.committed_at").alias("committed_at"), "commits"
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per topic partition with records: ``lo`` (smallest offset) and ``hi`` (largest + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")
    )


def positions_from(latest: DataFrame, bounds: DataFrame) -> DataFrame:
    """Start offsets from pre-aggregated inputs: ``latest`` (one commit per key with
    ``next_offset``) and ``bounds`` (``lo``/``hi`` per topic partition)."""
    group_topics = latest.select("group_id", "topic").distinct()
    base = group_topics.join(bounds, "topic")
    joined = base.join(latest.select(*KEY, F.col("next_offset").alias("committed")), KEY, "left")
    committed = F.col("committed")
    reason = (
        F.when(committed.isNull(), "no_commit")
        .when((committed < F.col("lo")) | (committed > F.col("hi")), "out_of_range")
        .otherwise("committed")
    )
    return joined.withColumn("reason", reason).withColumn(
        "start_offset", F.when(F.col("reason") == "committed", committed).otherwise(F.col("lo"))
    ).select(*KEY, "start_offset", "reason", "lo", "hi")


def starting_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """For each group, each partition with records of a topic it committed to:
    the offset a restarted reader begins at and why (committed, no_commit,
    out_of_range)."""
    return positions_from(latest_commits(commits), partition_bounds(records))


def lag_from(positions: DataFrame) -> DataFrame:
    """Lag rows (end offset, start offset, lag) from starting positions."""
    return positions.select(
        *KEY,
        F.col("hi").alias("end_offset"),
        F.col("start_offset").alias("next_offset"),
        F.greatest(F.lit(0).cast("long"), F.col("hi") - F.col("start_offset")).alias("lag"),
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Offsets between each group's usable position and the end of each partition."""
    return lag_from(starting_positions(commits, records))


def resume_positions(commits: DataFrame, records: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Start offset of every partition of ``topic`` that has records, for ``group_id``:
    its latest commit, or the earliest record when there is none or it is out of range."""
    bounds = partition_bounds(records.where(F.col("topic") == topic))
    latest = latest_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    joined = bounds.join(latest.select("topic", "partition", F.col("next_offset").alias("committed")), ["topic", "partition"], "left")
    usable = F.col("committed").isNotNull() & (F.col("committed") >= F.col("lo")) & (F.col("committed") <= F.col("hi"))
    return joined.select("topic", "partition", F.when(usable, F.col("committed")).otherwise(F.col("lo")).alias("position"))


def resume_from_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's position; partitions without a position
    start at their earliest record.  ``positions`` has one row per topic partition."""
    pos = broadcast_if_small(positions.select("topic", "partition", "position"), max_rows=1_000_000)
    joined = records.join(pos, ["topic", "partition"], "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def kafka_starting_positions(positions: DataFrame) -> list[tuple[str, int, int]]:
    """Positions as (topic, partition, offset) for a Kafka ``startingOffsets`` option;
    a partition without a position starts at the earliest offset (``-2``).

    One row per topic partition, so the list is bounded by the topic layout.
    """
    return [
        (r["topic"], r["partition"], EARLIEST if r["position"] is None else r["position"])
        for r in positions.collect()
    ]


def commit_offsets(written: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Positions to publish after a write: per partition, the largest written offset + 1."""
    return written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset"
    )


def append_commits(commits: DataFrame, table: str, committed_at=None) -> None:
    """Append positions to the offsets table.  Readers take the latest commit per key,
    so appending the same commit twice changes nothing."""
    stamp = committed_at if committed_at is not None else F.current_timestamp()
    commits.withColumn("committed_at", stamp).withColumn("metadata", F.lit(None).cast("string")).write.mode(
        "append"
    ).parquet(table)


def merge_positions(current: DataFrame | None, commits: DataFrame) -> DataFrame:
    """Upsert the latest position of each key in ``commits`` into ``current``.

    Each key keeps the latest commit of either side, so merging a log again, or an
    older part of it, changes nothing.
    """
    latest = latest_commits(commits)
    if current is None:
        return latest
    newest = F.max(F.struct("committed_at", "next_offset", "commits")).alias("_last")
    both = current.select(*latest.columns).unionByName(latest).groupBy(*KEY).agg(newest)
    return both.select(*KEY, *[F.col(f"_last.{c}").alias(c) for c in latest.columns if c not in KEY])


def catch_up_requirement(
    commits: DataFrame, records: DataFrame, rate_start, rate_end, target_s: int = 300
) -> DataFrame:
    """Per group and topic: total lag and the rate needed to clear it within
    ``target_s`` seconds while keeping up with the input rate of [rate_start, rate_end).
    A topic without records has no lag."""
    lag = consumer_lag(commits, records).groupBy("group_id", "topic").agg(F.sum("lag").cast("long").alias("lag"))
    lag = commits.select("group_id", "topic").distinct().join(lag, ["group_id", "topic"], "left").fillna(0, ["lag"])
    seconds = (F.unix_micros(rate_end) - F.unix_micros(rate_start)) / F.lit(float(MICROS_PER_SECOND))
    recent = distinct_records(
        records.where((F.col("timestamp") >= rate_start) & (F.col("timestamp") < rate_end)), []
    )
    rates = recent.groupBy("topic").agg((F.count(F.lit(1)) / seconds).alias("input_rate"))
    out = lag.join(rates, "topic", "left").fillna(0.0, ["input_rate"])
    return out.select(
        "group_id", "topic", "lag", "input_rate",
        (F.col("lag") / F.lit(float(target_s)) + F.col("input_rate")).alias("required_rate"),
    )


def lag_over_time(commits: DataFrame, records: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """For every distinct commit: ``end_at`` = largest offset + 1 among records of the
    partition stamped at or before the commit time, and the lag behind it.

    Records and commit times form one timeline per partition.  It is shuffled
    once, by (topic, partition, time chunk); inside that partitioning records
    collapse to the largest offset per timestamp and a running max of offsets
    (records sort before commits at equal times) gives each commit its log end,
    without pairing commits with records.  Per-chunk maxima come from the scan.
    """
    distinct = distinct_commits(commits)
    probes = distinct.select("topic", "partition", F.col("committed_at").alias("t")).distinct()
    timeline = records.select(
        "topic", "partition", F.col("timestamp").alias("t"), F.lit(0).alias("kind"), "offset"
    ).unionByName(probes.select("topic", "partition", "t", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("offset")))
    keys = ["topic", "partition"]
    chunk = bucket_index(F.col("t"), chunk_seconds)
    staged = with_chunk_partitioning(timeline, keys, chunk)
    stamped = staged.groupBy(*keys, CHUNK, "t", "kind").agg(F.max("offset").alias("offset"))
    ran = running_max(
        stamped, keys, ["t", "kind"], CHUNK, "offset", inclusive=True, out="_max",
        summary_from=timeline.withColumn(CHUNK, chunk),
    )
    ends = ran.where(F.col("kind") == 1).select(
        "topic", "partition", F.col("t").alias("committed_at"), (F.col("_max") + 1).alias("end_at")
    )
    out = distinct.join(ends, ["topic", "partition", "committed_at"], "left")
    lag = F.when(F.col("end_at").isNull(), F.lit(0).cast("long")).otherwise(
        F.greatest(F.lit(0).cast("long"), F.col("end_at") - F.col("next_offset"))
    )
    return out.select(*KEY, "committed_at", "next_offset", "end_at", lag.alias("lag"))


def stalled_consumers(
    commits: DataFrame, records: DataFrame, stall_seconds: int = 3600, chunk_offsets: int = 1 << 20
) -> DataFrame:
    """Per key: the last committed position, since when it has not moved, how many
    records wait at or after it, and whether it is stalled."""
    order = ["committed_at", "next_offset"]
    day = bucket_index(F.col("committed_at"), 86_400)
    commits_before = previous_row(distinct_commits(commits), KEY, order, day, ["next_offset"])
    moved = ~F.col("next_offset").eqNullSafe(F.col("_prev.next_offset"))
    state = commits_before.groupBy(*KEY).agg(
        F.max(F.struct(*order)).alias("_last"), F.max(F.when(moved, F.col("committed_at"))).alias("unchanged_since")
    )
    state = state.select(
        *KEY,
        F.col("_last.next_offset").alias("last_offset"),
        "unchanged_since",
        F.col("_last.committed_at").alias("last_commit_at"),
    )
    # Records at or after each position: count records before it on one offset
    # timeline per partition (probes sort before records at equal offsets).
    probes = state.select("topic", "partition", F.col("last_offset").alias("offset")).distinct()
    timeline = records.select("topic", "partition", "offset", F.lit(1).alias("kind"), F.lit(1).alias("w")).unionByName(
        probes.select("topic", "partition", "offset", F.lit(0).alias("kind"), F.lit(0).alias("w"))
    )
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    # One shuffle by (topic, partition, offset chunk) removes repeated records and
    # feeds the chunk windows.
    staged = with_chunk_partitioning(timeline, ["topic", "partition"], chunk, dedup=["offset", "kind"])
    totals = staged.groupBy("topic", "partition").agg(F.sum("w").alias("_total"))
    counted = running_count(staged, ["topic", "partition"], ["offset", "kind"], CHUNK, "w", out="_before")
    before = counted.where(F.col("kind") == 0).select("topic", "partition", F.col("offset").alias("last_offset"), "_before")
    out = state.join(before, ["topic", "partition", "last_offset"], "left").join(totals, ["topic", "partition"], "left")
    pending = F.coalesce(F.col("_total") - F.col("_before"), F.lit(0)).cast("long")
    stalled = (pending > 0) & (
        (F.unix_micros("last_commit_at") - F.unix_micros("unchanged_since")) >= F.lit(stall_seconds * MICROS_PER_SECOND)
    )
    return out.select(*KEY, "last_offset", "unchanged_since", "last_commit_at", pending.alias("pending"), stalled.alias("stalled"))


def commit_regressions(commits: DataFrame, chunk_seconds: int = 86_400) -> DataFrame:
    """Commits that moved a key's position backwards, with the previous position."""
    distinct = distinct_commits(commits)
    chunk = bucket_index(F.col("committed_at"), chunk_seconds)
    prev = previous_row(distinct, KEY, ["committed_at", "next_offset"], chunk, ["next_offset"])
    return prev.where(F.col("next_offset") < F.col("_prev.next_offset")).select(
        *KEY, "committed_at", "next_offset", F.col("_prev.next_offset").alias("previous_next_offset")
    )


def commit_validity(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct commits per group, topic and status against the archive's offset range."""
    bounds = partition_bounds(records)
    joined = distinct_commits(commits).join(bounds, ["topic", "partition"], "left")
    status = (
        F.when(F.col("lo").isNull(), "unknown_partition")
        .when(F.col("next_offset") < F.col("lo"), "before_start")
        .when(F.col("next_offset") > F.col("hi"), "beyond_end")
        .otherwise("ok")
    )
    return joined.groupBy("group_id", "topic", status.alias("status")).agg(F.count(F.lit(1)).alias("commits"))


def relay_job_lag(jobs: DataFrame, commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per relay job that commits positions: how far its group trails its source topic."""
    per_group = consumer_lag(commits, records).groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("lag").cast("long").alias("lag"),
        F.max("lag").alias("max_partition_lag"),
    )
    catalogue = broadcast_if_small(
        jobs.where(F.col("group_id").isNotNull()).select(
            "job_id", "job_name", "group_id", F.col("source_topic").alias("topic"),
            F.col("retired_at").isNull().alias("running"),
        )
    )
    joined = catalogue.join(per_group, ["group_id", "topic"], "left")
    return joined.select(
        "job_id", "job_name", "group_id", F.col("topic").alias("source_topic"), "running",
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        "lag", "max_partition_lag",
    )


def commit_cadence(commits: DataFrame, accuracy: int = 10_000, chunk_seconds: int = 86_400) -> DataFrame:
    """Per key: distinct commits, the approximate median and the longest gap between
    consecutive commit times (seconds), and commits per hour over the key's span.

    Several commits at one time count once for the gaps; ordering is chunked by day.
    """
    times = commits.select(*KEY, "committed_at").distinct()
    prev = previous_row(times, KEY, ["committed_at"], bucket_index(F.col("committed_at"), chunk_seconds), ["committed_at"])
    gap = (F.unix_micros("committed_at") - F.unix_micros("_prev.committed_at")) / F.lit(float(MICROS_PER_SECOND))
    stats = prev.groupBy(*KEY).agg(
        F.percentile_approx(gap, 0.5, accuracy).alias("median_gap_s"),
        F.max(gap).alias("max_gap_s"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )
    counts = distinct_commits(commits).groupBy(*KEY).agg(F.count(F.lit(1)).alias("commits"))
    span_h = (F.unix_micros("last_commit_at") - F.unix_micros("first_commit_at")) / F.lit(3600.0 * MICROS_PER_SECOND)
    out = counts.join(stats, KEY)
    return out.select(
        *KEY, "commits", "first_commit_at", "last_commit_at", "median_gap_s", "max_gap_s",
        F.when(span_h > 0, F.col("commits") / span_h).alias("commits_per_hour"),
    )
