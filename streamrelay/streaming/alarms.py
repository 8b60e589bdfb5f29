"""Alarms for what does not happen in time: records that no sink holds, groups that read nothing.

The inputs are events in order of time ``t`` (microseconds), up to a given delay.  A clock follows the latest event, so
an alarm needs no event of its own key; ``tick`` events move the clock while nothing else happens.  What later batches
need is kept beside the checkpoint, a version for each batch, so a repeated batch raises the same alarms
into the same folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamrelay.functions.time import MICROS_PER_SECOND
from streamrelay.operators.offsets import KEY
from streamrelay.operators.reconcile import relayed_texts, with_sink_text
from streamrelay.operators.sequence import previous_row, running_max
from streamrelay.session import written
from streamrelay.sources.versioned import VersionedTable

RELAY_EVENT = "kind string, t long, partition int, offset long, texts array<string>"
GROUP_EVENT = "kind string, t long, group_id string, topic string, partition int, offset long, since long, raised boolean"
OVERDUE = "partition int, offset long, due_at timestamp"
STALLED = "group_id string, topic string, partition int, next_offset long, stalled_since timestamp, alarm_at timestamp"
DAY = 86_400 * MICROS_PER_SECOND


def _events(rows: DataFrame, kind: str, stamp: str, schema: str, **columns: Column | str) -> DataFrame:
    """``rows`` as events of ``schema``; columns that are not given are NULL."""
    given = {"kind": F.lit(kind), "t": F.unix_micros(stamp)} | {c: F.col(v) if isinstance(v, str) else v for c, v in columns.items()}
    fields = [field.split(" ") for field in schema.split(", ")]
    return rows.select(*[given.get(name, F.lit(None)).cast(type_name).alias(name) for name, type_name in fields])


def tick(rows: DataFrame, stamp: str, schema: str) -> DataFrame:
    """Events that only say what time it is, from the timestamp column ``stamp``."""
    return _events(rows, "tick", stamp, schema)


def relay_events(records: DataFrame, sink: DataFrame) -> DataFrame:
    """Source and sink records as events that carry digests of their texts.  Works on tables and on streams."""
    dated = records.where(F.unix_micros("timestamp") >= 0)
    source = _events(dated, "source", "timestamp", RELAY_EVENT, partition="partition", offset="offset", texts=relayed_texts(F.col("value")))
    held = with_sink_text(sink).where("d is not null")
    return source.unionByName(_events(held, "sink", "timestamp", RELAY_EVENT, texts=F.array("d")))


def group_events(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Commits and records as events.  Works on tables and on streams."""
    place = {"topic": "topic", "partition": "partition"}
    dated = records.where(F.unix_micros("timestamp") >= 0)
    read = _events(commits, "commit", "committed_at", GROUP_EVENT, group_id="group_id", offset="next_offset", **place)
    return read.unionByName(_events(dated, "record", "timestamp", GROUP_EVENT, offset="offset", **place))


def _start(events: DataFrame, schema: str, output: str, checkpoint: str, advance, trigger) -> StreamingQuery:
    """Run ``advance(events with what was kept, batch folder) -> kept`` on each batch."""
    state = VersionedTable(events.sparkSession, f"{checkpoint.rstrip('/')}-state", schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clock = Observation()
        known = batch.unionByName(state.read(below=batch_id).select(batch.columns)).observe(clock, F.max("t").alias("latest"))
        known = written(known, "known-events")
        latest = clock.get["latest"]
        if latest is None:
            return
        # The time is kept as a tick: it never goes back, and a version always has a row.
        now = known.sparkSession.range(1).select(F.timestamp_micros(F.lit(latest)).alias("now"))
        state.write(advance(known.where("kind <> 'tick'"), latest, f"{output}/batch_id={batch_id}").unionByName(tick(now, "now", schema)), batch_id)

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def in_time(source: DataFrame, sink: DataFrame, within: int, now: int) -> DataFrame:
    """``source`` events, each once, with ``relayed``: whether a sink event holds one of its texts at most ``within`` later.

    Only events that can still be relayed at the time ``now`` keep their texts; for others these are NULL.

    Time is cut into slots of that length.  A sink event in the same slot counts if it isn't earlier, one in the next slot if it
    isn't too late, and no other can.  So the last and first event of each text and slot are enough, and no pairs are made.
    """
    slot = F.floor(F.col("t") / F.lit(within)).cast("long")
    held = sink.select(F.explode("texts").alias("d"), slot.alias("slot"), "t")
    # A row for the event's own slot and one for the slot before.
    none = F.lit(None).cast("long")
    both = held.select("d", F.stack(F.lit(2), "slot", "t", none, F.col("slot") - 1, none, "t").alias("slot", "last", "next"))
    # Written first, so that a text shared by very many records is split over tasks.
    seen = written(both.groupBy("d", "slot").agg(F.max("last").alias("last"), F.min("next").alias("next")), "sink-slots")
    texts = F.when(F.col("t") + within >= now, F.col("texts"))
    asked = source.select("partition", "offset", "t", texts.alias("texts"), slot.alias("slot"), F.explode("texts").alias("d"))
    relayed = F.coalesce(F.col("last") >= F.col("t"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("t") + within, F.lit(False))
    found = asked.join(seen, ["d", "slot"], "left").withColumn("relayed", relayed)
    return found.groupBy("partition", "offset").agg(F.max("relayed").alias("relayed"), F.first("t").alias("t"), F.first("texts").alias("texts"))


def overdue_relays(
    events: DataFrame, output: str, checkpoint: str, until: int, within_s: int = 300, delay_s: int = 0, trigger=None
) -> StreamingQuery:
    """An alarm for each source record that is not in the sink ``within_s`` after its timestamp, up to the time ``until``.

    ``events`` are those of ``relay_events``, in order of time but for ``delay_s``.  A source record is kept until it is relayed or
    overdue, a sink record only while source records of its time or before can still arrive.
    """
    within = within_s * MICROS_PER_SECOND

    def advance(known: DataFrame, latest: int, folder: str) -> DataFrame:
        now = latest - delay_s * MICROS_PER_SECOND
        sink = known.where("kind = 'sink'")
        waiting = in_time(known.where((F.col("kind") == "source") & (F.col("t") + within <= until)), sink, within, now).where("not relayed")
        waiting = written(waiting, "waiting")
        due = F.col("t") + within
        waiting.where(due < now).select("partition", "offset", F.timestamp_micros(due).alias("due_at")).write.mode("overwrite").parquet(folder)
        kept = waiting.where(due >= now).select(F.lit("source").alias("kind"), "t", "partition", "offset", "texts")
        return kept.unionByName(sink.where(F.col("t") >= now).select(kept.columns).distinct())

    return _start(events, RELAY_EVENT, output, checkpoint, advance, trigger)


def held_positions(commits: DataFrame) -> DataFrame:
    """Each run of commits with one position, with its first time ``t`` and the time ``left`` at which the next run starts."""
    order = ["t", "offset"]
    day = F.floor(F.col("t") / F.lit(DAY)).cast("long")
    once = commits.groupBy(*KEY, *order).agg(F.max("since").alias("since"), F.max("raised").alias("raised"))
    moved = previous_row(once, KEY, order, day, ["offset"]).where("_prev is null or _prev.offset <> offset").drop("_prev")
    moved = written(moved, "moved-positions")  # read twice below
    back = moved.withColumns({"back_t": -F.col("t"), "back_offset": -F.col("offset")})
    return previous_row(back, KEY, ["back_t", "back_offset"], -day, ["t"]).select(*moved.columns, F.col("_prev.t").alias("left"))


def first_unread(positions: DataFrame, records: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """``positions`` with ``unread``: the earliest time of a record at or after the position's offset, NULL without one."""
    place = ["topic", "partition"]
    asked = positions.select(*place, "offset").distinct().select("*", F.lit(None).cast("long").alias("age"), F.lit(1).alias("asked"))
    stamped = records.groupBy(*place, "offset").agg((-F.min("t")).alias("age")).withColumn("asked", F.lit(0))
    line = stamped.unionByName(asked).withColumn("back", -F.col("offset"))
    chunk = F.floor(F.col("back") / F.lit(chunk_offsets)).cast("long")
    oldest = running_max(line, place, ["back", "asked"], chunk, "age").where("asked = 1")
    return positions.join(oldest.select(*place, "offset", (-F.col("_running_max")).alias("unread")), [*place, "offset"])


def stalled_group_alarms(
    events: DataFrame, output: str, checkpoint: str, until: int, after_s: int = 3600, delay_s: int = 0, trigger=None
) -> StreamingQuery:
    """An alarm each time a group holds a position for ``after_s`` while records wait there, up to the time ``until``.

    ``events`` are those of ``group_events``, in order of time but for ``delay_s``.  Kept are each group's present position, the
    largest offset of each partition, and events that the clock has not passed yet.
    """
    after = after_s * MICROS_PER_SECOND

    def advance(known: DataFrame, latest: int, folder: str) -> DataFrame:
        now = latest - delay_s * MICROS_PER_SECOND
        known = known.where(F.col("t") <= until)
        passed = known.where(F.col("t") < now)
        records = passed.where("kind = 'record'")
        held = first_unread(written(held_positions(passed.where("kind = 'commit'")), "held-positions"), records)
        # A position keeps the time at which records first waited, since older records are no longer there.
        held = held.withColumn("since", F.coalesce("since", F.when(F.col("unread").isNotNull(), F.greatest("t", "unread"))))
        alarm = F.col("since") + after
        stalled = F.coalesce((alarm <= until) & (alarm < F.coalesce("left", F.lit(now))), F.lit(False))
        held = written(held.withColumn("stalled", stalled), "held")
        alarms = held.where("stalled and raised is not true").select(
            *KEY, F.col("offset").alias("next_offset"), F.timestamp_micros("since").alias("stalled_since"), F.timestamp_micros(alarm).alias("alarm_at")
        )
        alarms.write.mode("overwrite").parquet(folder)
        present = held.where("left is null").withColumns({"kind": F.lit("commit"), "raised": F.col("stalled") | F.coalesce("raised", F.lit(False))})
        ends = records.groupBy("topic", "partition").agg(F.max_by(F.struct(*records.columns), "offset").alias("last")).select("last.*")
        return known.where(F.col("t") >= now).unionByName(present.select(known.columns)).unionByName(ends)

    return _start(events, GROUP_EVENT, output, checkpoint, advance, trigger)
