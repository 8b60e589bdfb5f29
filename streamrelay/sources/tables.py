"""The relay's tables: topic archives, offsets, checkpoints, receipts, metrics.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder (a single
file or a directory of part files).  Schemas are declared, never inferred, so a
stream over a table starts with the same columns a batch read gives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": ENVELOPE,
    "sink_records": ENVELOPE,
    "topic_configs": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partitions", T.IntegerType()),
            T.StructField("replication_factor", T.IntegerType()),
            T.StructField("max_message_bytes", T.LongType()),
            T.StructField("retention_hours", T.IntegerType()),
            T.StructField("cleanup_policy", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "relay_jobs": T.StructType(
        [
            T.StructField("job_id", T.LongType()),
            T.StructField("job_name", T.StringType()),
            T.StructField("group_id", T.StringType()),
            T.StructField("source_topic", T.StringType()),
            T.StructField("sink_topic", T.StringType()),
            T.StructField("projection", T.StringType()),
            T.StructField("parallelism", T.IntegerType()),
            T.StructField("language", T.StringType()),
            T.StructField("deployed_at", T.TimestampType()),
            T.StructField("retired_at", T.TimestampType()),
        ]
    ),
    "delivery_receipts": T.StructType(
        [
            T.StructField("receipt_id", T.LongType()),
            T.StructField("client_id", T.StringType()),
            T.StructField("msg_seq", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("error", T.StringType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("reported_at", T.TimestampType()),
            T.StructField("value_bytes", T.IntegerType()),
        ]
    ),
    "group_offsets": T.StructType(
        [
            T.StructField("group_id", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("next_offset", T.LongType()),
            T.StructField("committed_at", T.TimestampType()),
            T.StructField("metadata", T.StringType()),
        ]
    ),
    "checkpoint_history": T.StructType(
        [
            T.StructField("job_id", T.LongType()),
            T.StructField("checkpoint_id", T.LongType()),
            T.StructField("trigger_ts", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("failure_reason", T.StringType()),
            T.StructField("restored_from", T.LongType()),
        ]
    ),
    "task_utilization": T.StructType(
        [
            T.StructField("job_id", T.LongType()),
            T.StructField("vertex", T.StringType()),
            T.StructField("subtask", T.IntegerType()),
            T.StructField("pod", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("busy_ms_per_s", T.LongType()),
            T.StructField("backpressured_ms_per_s", T.LongType()),
            T.StructField("idle_ms_per_s", T.LongType()),
            T.StructField("records_in", T.LongType()),
        ]
    ),
    "metric_samples": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("scope", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
            T.StructField("value", T.DoubleType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = 1024
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A directory ``<name>.parquet/`` is streamed as it is.  A single file is
    streamed from its folder with a glob filter, since a file stream needs a
    directory to watch.  Micro-batches take at most ``max_files_per_trigger``
    files, so a large table is processed in bounded, separately committed steps.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
