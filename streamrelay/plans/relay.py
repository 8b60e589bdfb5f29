"""The relay itself: streaming runs, resume, quarantine, replays, backfills and commits.

The archive of the source topic stands in for the topic: it is read as a file
stream with the envelope schema, exactly as a Kafka source would be, and the
sink is a folder (Kafka needs only a different ``TopicSpec``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamrelay.functions.text import relayed_value
from streamrelay.functions.time import utc_date, utc_timestamp
from streamrelay.operators import offsets as off
from streamrelay.operators.records import archive_dedup
from streamrelay.operators.relay import RELAY_SELECT, relay_records
from streamrelay.session import work_dir
from streamrelay.sources.tables import SCHEMAS, read_table, table_path
from streamrelay.sources.topics import TopicSpec, named_tables, read_sink, topic_source
from streamrelay.sources.versioned import read_if_written
from streamrelay.streaming.resends import relay_without_resends as start_without_resends
from streamrelay.streaming.relay import (
    bounded_projection,
    dataframe_insert,
    pinned_positions,
    relay_and_commit,
    relay_with_quarantine as start_quarantine,
    resumed_source,
    sql_insert_select,
)
from streamrelay.streaming.runner import DRAIN, await_drained

SOURCE_TOPIC = "ingest.readings"
SINK_TOPIC = "ingest.readings.json"
RELAY_GROUP = "relay-sql"
REPLAY_FROM = "2026-03-08 00:00:00"
REPLAY_TO = "2026-03-09 00:00:00"

SINK_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


QUARANTINE_SCHEMA = "partition int, offset long, status string, value string, raw_value binary"

# Files per micro-batch when an archive is read as a stream: a large archive is
# relayed in many bounded, separately committed batches instead of one.
ARCHIVE_FILES_PER_BATCH = 1024


def archive_topic(folder: str, topic: str = SOURCE_TOPIC, table: str = "topic_records") -> TopicSpec:
    """A topic read from its archive table (a file, or a folder of files)."""
    path = table_path(folder, table)
    if os.path.isfile(path):
        return TopicSpec(name=topic, path=folder, file_glob=f"{table}.parquet", max_files_per_trigger=ARCHIVE_FILES_PER_BATCH)
    return TopicSpec(name=topic, path=path, max_files_per_trigger=ARCHIVE_FILES_PER_BATCH)


def folder_sink(root: str, topic: str = SINK_TOPIC) -> TopicSpec:
    """A fresh folder sink for a relay run below ``root``."""
    return TopicSpec(name=topic, path=f"{root}/sink")


def relay_topic_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the source topic through the SQL relay into a folder sink and read it back.

    The source is declared as the named table ``readings_source`` for the
    SELECT; the sink folder is then declared as ``readings_sink`` and read by name.
    """
    out = work_dir(spark, "relay")
    sink = folder_sink(out)
    source = topic_source(spark, archive_topic(folder))
    await_drained(sql_insert_select(spark, source, sink, f"{out}/checkpoint", RELAY_SELECT, trigger=DRAIN))
    named_tables(spark, {"readings_sink": read_sink(spark, sink, SINK_SCHEMA)})
    return spark.table("readings_sink")


def relay_bounded_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The DataFrame relay keeping at most 100 characters after the prefix."""
    out = work_dir(spark, "relay_bounded")
    sink = folder_sink(out)
    source = topic_source(spark, archive_topic(folder))
    await_drained(dataframe_insert(source, bounded_projection, sink, f"{out}/checkpoint", trigger=DRAIN))
    return read_sink(spark, sink, SINK_SCHEMA)


def relay_resume_from_group(spark: SparkSession, folder: str, group_id: str = RELAY_GROUP) -> DataFrame:
    """Start each partition at the group's committed position (earliest when unusable).

    Positions are read once, before the query starts; after that the query's
    own checkpoint decides where it continues.
    """
    out = work_dir(spark, "relay_resume")
    sink = folder_sink(out)
    # Materialised once (a reliable checkpoint): one row per partition of the topic.
    positions = off.resume_positions(
        read_table(spark, folder, "group_offsets"), read_table(spark, folder, "topic_records"), group_id, SOURCE_TOPIC
    ).checkpoint()
    source = resumed_source(spark, archive_topic(folder), positions, f"{out}/checkpoint")
    await_drained(sql_insert_select(spark, source, sink, f"{out}/checkpoint", RELAY_SELECT, trigger=DRAIN))
    return read_sink(spark, sink, SINK_SCHEMA)


def relay_as_group(spark: SparkSession, folder: str, group_id: str = RELAY_GROUP) -> DataFrame:
    """Relay the source topic as a consumer group: from its positions on, publishing new ones as it goes.

    Returns per partition where the group started, how many rows it relayed and the position it then had.
    """
    out = work_dir(spark, "relay_group")
    checkpoint, table = f"{out}/checkpoint", f"{out}/offsets"
    commits, records = read_table(spark, folder, "group_offsets"), read_table(spark, folder, "topic_records")
    start = off.resume_positions(commits, records, group_id, SOURCE_TOPIC)
    source = resumed_source(spark, archive_topic(folder), start, checkpoint)
    # The group stands at its start positions until rows are relayed.
    opening = pinned_positions(spark, start, checkpoint)
    off.append_commits(
        opening.select(F.lit(group_id).alias("group_id"), "topic", "partition", F.col("position").alias("next_offset")), table
    )
    await_drained(relay_and_commit(spark, source, SOURCE_TOPIC, folder_sink(out), table, group_id, checkpoint, trigger=DRAIN))
    relayed = read_if_written(spark, f"{out}/sink", SINK_SCHEMA).groupBy("partition").agg(F.count(F.lit(1)).alias("relayed"))
    published = off.latest_commits(read_if_written(spark, table, SCHEMAS["group_offsets"])).select("partition", "next_offset")
    return (
        opening.select("partition", F.col("position").alias("start_offset"))
        .join(relayed, "partition", "left").fillna(0, ["relayed"])
        .join(published, "partition")
        .select("partition", "start_offset", "relayed", "next_offset")
    )


def relay_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Relay deliverable records; send bad UTF-8 and oversize ones to a dead-letter output."""
    out = work_dir(spark, "relay_quarantine")
    source = topic_source(spark, archive_topic(folder))
    await_drained(start_quarantine(source, f"{out}/output", f"{out}/checkpoint", trigger=DRAIN))
    relayed = read_if_written(spark, f"{out}/output", QUARANTINE_SCHEMA)
    return relayed.select("partition", "offset", "status", "value")


def relay_without_resends(spark: SparkSession, folder: str, slices: int = 3) -> DataFrame:
    """Relay the source topic without messages that the producer sent again after a timeout.

    The archive is replayed in order of time, in ``slices`` that arrive one after another; the relay resumes from its checkpoint for each.
    """
    out = work_dir(spark, "relay_unique")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == SOURCE_TOPIC)
    source = TopicSpec(name=SOURCE_TOPIC, path=f"{out}/source")
    t = F.unix_micros("timestamp")
    cuts = records.agg(F.percentile_approx(t, [i / slices for i in range(1, slices)])).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        after = F.lit(True) if low is None else t >= low
        until = F.lit(True) if high is None else t < high
        archive_dedup(records.where(after & until)).write.mode("append").parquet(source.path)
        await_drained(start_without_resends(topic_source(spark, source), out, f"{out}/checkpoint", trigger=DRAIN))
    return read_if_written(spark, f"{out}/sink", SINK_SCHEMA).select(*SINK_SCHEMA.names)


def replay_time_range(
    spark: SparkSession, folder: str, start: str = REPLAY_FROM, end: str = REPLAY_TO
) -> DataFrame:
    """Relay again the source records stamped in [start, end), into a separate sink."""
    out = work_dir(spark, "replay")
    records = read_table(spark, folder, "topic_records").where(
        (F.col("topic") == SOURCE_TOPIC)
        & (F.col("timestamp") >= utc_timestamp(start))
        & (F.col("timestamp") < utc_timestamp(end))
    )
    relay_records(records).write.parquet(f"{out}/sink")
    return spark.read.schema(SINK_SCHEMA).parquet(f"{out}/sink")


def backfill_by_day(records: DataFrame, path: str) -> None:
    """Relay archived records into JSON files partitioned by UTC day.

    A rerun into the same folder replaces the day folders it writes (dynamic
    partition overwrite) and leaves every other day untouched.
    """
    out = records.select(
        utc_date(F.col("timestamp")).alias("day"), "partition", "offset", relayed_value(F.col("value")).alias("value")
    )
    (
        out.sortWithinPartitions("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .json(path)
    )


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def backfill_relay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Batch relay of the archive into JSON folders per UTC day; reruns replace only their days."""
    out = work_dir(spark, "backfill")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == SOURCE_TOPIC)
    backfill_by_day(records, f"{out}/sink")
    return spark.read.schema(BACKFILL_SCHEMA).json(f"{out}/sink").select("day", "partition", "offset", "value")


def commit_group_offsets(spark: SparkSession, folder: str, group_id: str = RELAY_GROUP) -> DataFrame:
    """Relay the source topic, then publish the group's next offset per partition.

    The commit is computed from what the sink holds (its lineage columns) and
    appended only after the sink write has succeeded; readers take the latest
    commit per key, so a repeated commit is harmless.
    """
    out = work_dir(spark, "commit")
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == SOURCE_TOPIC)
    relay_records(records).write.parquet(f"{out}/sink")
    written = spark.read.schema(SINK_SCHEMA).parquet(f"{out}/sink").select("partition", "offset")
    off.append_commits(off.commit_offsets(written, group_id, SOURCE_TOPIC), f"{out}/group_offsets")
    commits = spark.read.parquet(f"{out}/group_offsets")
    return off.latest_commits(commits).select("group_id", "topic", "partition", "next_offset")


COMMIT_GROUP_OFFSETS_SQL = """
SELECT 'relay-sql' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM topic_records WHERE topic = 'ingest.readings' GROUP BY topic, "partition"
"""


def relay_job_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every catalogued relay job's projection over its source topic's archive:
    records, NULL outputs, output bytes and outputs over the sink's request limit."""
    from streamrelay.functions.text import REQUEST_LIMIT_BYTES
    from streamrelay.operators.relay import dry_run

    catalogue = read_table(spark, folder, "relay_jobs").select("job_id", "job_name", "source_topic", "projection")
    # One row per deployed job: the catalogue is configuration, not data.
    jobs = [row.asDict() for row in catalogue.collect()]
    return dry_run(spark, jobs, read_table(spark, folder, "topic_records"), REQUEST_LIMIT_BYTES)
