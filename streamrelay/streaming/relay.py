"""The relay as a streaming job: topic in, six characters cut, one-field JSON out.

Two equivalent front ends: ``sql_insert_select`` runs a SELECT over the decoded
source declared as a named table, ``dataframe_insert`` applies a DataFrame
function.  Both end in the same JSON encoding and sink, checkpointed so that a
restart on the same checkpoint continues where the last committed micro-batch
ended, and so that the file sink never holds a replayed batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamrelay.functions.text import REQUEST_LIMIT_BYTES, cut_prefix, decode_utf8, is_utf8, relay_json
from streamrelay.operators.offsets import (
    append_commits,
    commit_offsets,
    kafka_starting_positions,
    latest_commits,
    resume_from_offsets,
    resume_positions,
)
from streamrelay.operators.relay import RELAY_SELECT, decode_raw, encode_json, substring_bounded
from streamrelay.sources.tables import SCHEMAS
from streamrelay.sources.versioned import read_if_written
from streamrelay.sources.topics import TopicSpec, kafka_sink_options, named_tables, starting_offsets_json, topic_sink, topic_source
from streamrelay.streaming.runner import DRAIN, await_drained


def sql_insert_select(
    spark: SparkSession,
    source: DataFrame,
    sink: TopicSpec,
    checkpoint: str,
    select_sql: str = RELAY_SELECT,
    source_name: str = "readings_source",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Continuous ``INSERT INTO sink SELECT ... FROM source``.

    The source is decoded to ``value_string`` (plus partition and offset as
    lineage) and declared as ``source_name``; ``select_sql`` may name it as
    ``{source}``.  Streaming INSERT is not SQL in Spark, so the SELECT and the
    sink are given separately.
    """
    named_tables(spark, {source_name: decode_raw(source)})
    projected = spark.sql(select_sql.format(source=source_name))
    return topic_sink(encode_json(projected), sink, checkpoint, query_name, trigger).start()


def dataframe_insert(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink: TopicSpec,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """The same relay without SQL: decode, ``transform``, encode, append."""
    return topic_sink(encode_json(transform(decode_raw(source))), sink, checkpoint, query_name, trigger).start()


def bounded_projection(df: DataFrame) -> DataFrame:
    """The DataFrame relay's projection: at most 100 characters after the prefix."""
    return substring_bounded(df, "value_string")


def run_relay_once(
    spark: SparkSession,
    source: DataFrame,
    sink: TopicSpec,
    checkpoint: str,
    select_sql: str = RELAY_SELECT,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Process everything the source holds now, then stop (a restartable run)."""
    query = sql_insert_select(spark, source, sink, checkpoint, select_sql, trigger=DRAIN)
    return await_drained(query, timeout_s)


def upgrade_projection(
    spark: SparkSession,
    running: StreamingQuery | None,
    source: DataFrame,
    sink: TopicSpec,
    checkpoint: str,
    new_select_sql: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deploy changed logic and keep the read position.

    The running query is stopped (between micro-batches, so its last committed
    batch is its position) and the new projection starts on the same
    checkpoint: rows already written are not recomputed.  The set of sources
    and any state must not change.
    """
    if running is not None and running.isActive:
        running.stop()
    return sql_insert_select(spark, source, sink, checkpoint, new_select_sql, trigger=trigger)


def quarantine_columns(records: DataFrame, limit: int = REQUEST_LIMIT_BYTES) -> DataFrame:
    """``partition, offset, status, value, raw_value``: relayed JSON, or for a record
    that cannot be delivered the reason (``invalid_utf8``, ``oversize``) and its raw
    bytes, kept for the dead-letter output."""
    value = F.col("value")
    encoded = relay_json(cut_prefix(decode_utf8(value)))
    status = (
        F.when(value.isNotNull() & ~is_utf8(value), "invalid_utf8")
        .when(F.octet_length(encoded) > F.lit(limit), "oversize")
        .otherwise("relayed")
    )
    staged = records.select("partition", "offset", status.alias("status"), encoded.alias("_json"), F.col("value").alias("_raw"))
    relayed = F.col("status") == "relayed"
    return staged.select(
        "partition", "offset", "status",
        F.when(relayed, F.col("_json")).alias("value"),
        F.when(~relayed, F.col("_raw")).alias("raw_value"),
    )


def relay_with_quarantine(
    source: DataFrame,
    output: str,
    checkpoint: str,
    limit: int = REQUEST_LIMIT_BYTES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Relay deliverable records to ``output/route=relayed`` and the rest, with a
    status, to ``output/route=dead_letter``, in one query with one checkpoint.

    Each micro-batch writes both outputs in a single pass, into folders keyed
    by its batch id, so a replayed batch overwrites its own rows instead of
    adding them again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = quarantine_columns(batch, limit)
        route = F.when(F.col("status") == "relayed", "relayed").otherwise("dead_letter")
        (
            rows.withColumn("route", route)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("route", "batch_id")
            .parquet(output)
        )

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def pinned_positions(spark: SparkSession, positions: DataFrame, checkpoint: str) -> DataFrame:
    """The positions a checkpoint was first started with; ``positions`` if this is its first start.

    They are kept beside the checkpoint, so commits made since then do not move a restart.
    """
    kept = f"{checkpoint.rstrip('/')}-start/version=0"
    if read_if_written(spark, kept) is None:
        # A topic without records has no positions; that is kept, too.
        positions.select("topic", "partition", "position").write.mode("overwrite").parquet(kept)
    return spark.read.parquet(kept)


def resumed_source(spark: SparkSession, spec: TopicSpec, positions: DataFrame, checkpoint: str) -> DataFrame:
    """The topic as a stream for a query on ``checkpoint``, starting at ``positions``
    (topic, partition, position), one row per partition.

    An existing checkpoint wins over the positions.  On Kafka they become
    ``startingOffsets``, which a query with a checkpoint ignores.  On a file archive
    they filter the records, always by those of the checkpoint's first start.
    """
    positions = pinned_positions(spark, positions, checkpoint)
    if spec.transport == "kafka":
        known = kafka_starting_positions(positions)
        start = starting_offsets_json(known) if known else "earliest"
        return topic_source(spark, spec, starting_offsets=start)
    return resume_from_offsets(topic_source(spark, spec), positions)


def group_source(
    spark: SparkSession, spec: TopicSpec, offsets_table: str, group_id: str, checkpoint: str, partitions: int | None = None
) -> DataFrame:
    """The topic as a stream that starts where ``group_id`` stands in ``offsets_table``.

    A partition without a usable position starts at its earliest record.  On Kafka the
    topic's number of ``partitions`` is needed, as every partition must be given a start.
    """
    commits = read_if_written(spark, offsets_table)
    if commits is None:
        commits = spark.createDataFrame([], SCHEMAS["group_offsets"])
    if spec.transport == "kafka":
        own = latest_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == spec.name)))
        layout = spark.range(partitions).select(F.lit(spec.name).alias("topic"), F.col("id").cast("int").alias("partition"))
        positions = layout.join(own.select("partition", F.col("next_offset").alias("position")), "partition", "left")
    else:
        positions = resume_positions(commits, topic_source(spark, spec, streaming=False), group_id, spec.name)
    return resumed_source(spark, spec, positions, checkpoint)


def relay_and_commit(
    spark: SparkSession,
    source: DataFrame,
    topic: str,
    sink: TopicSpec,
    offsets_table: str,
    group_id: str,
    checkpoint: str,
    select_sql: str = RELAY_SELECT,
    source_name: str = "readings_source",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Relay each micro-batch of ``topic`` to ``sink`` and only then append the
    group's next offsets to ``offsets_table``.

    In a folder sink the batch's rows go to a folder keyed by batch id (a replay
    rewrites its own folder), and the commit is computed from what it holds.  A
    batch for Kafka is kept until its commit is computed, so the source is read
    once; a replay sends it again.  Readers take the latest commit per partition,
    so a commit appended again changes nothing.
    """
    named_tables(spark, {source_name: decode_raw(source)})
    encoded = encode_json(spark.sql(select_sql.format(source=source_name)))

    def write_folder(batch: DataFrame, batch_id: int) -> None:
        # A batch may have no row of this topic; its folder then holds an empty file.
        own = f"{sink.path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        commits = commit_offsets(batch.sparkSession.read.parquet(own), group_id, topic)
        if not commits.isEmpty():
            append_commits(commits, offsets_table)

    def send(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.select(F.col("value").cast("binary")).write.format("kafka").options(**kafka_sink_options(sink)).save()
            append_commits(commit_offsets(batch, group_id, topic), offsets_table)
        finally:
            batch.unpersist()

    writer = encoded.writeStream.foreachBatch(send if sink.transport == "kafka" else write_folder).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
