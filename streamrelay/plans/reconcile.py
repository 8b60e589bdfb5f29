"""Source-to-sink jobs: reconciliation, relay latency, unrelayed ranges, sink validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.operators import reconcile as rc
from streamrelay.session import work_dir
from streamrelay.sources.tables import read_table

SOURCE_TOPIC = "ingest.readings"
VALIDATED = "partition int, offset long, valid boolean, value_string string, raw_value binary"


def _sides(spark: SparkSession, folder: str):
    expected = rc.expected_digests(read_table(spark, folder, "topic_records"), SOURCE_TOPIC)
    actual = rc.actual_digests(read_table(spark, folder, "sink_records"))
    return expected, actual


def reconcile_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Compare, text by text, what the relay should have written with the sink topic."""
    return rc.reconcile(*_sides(spark, folder))


def relay_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Milliseconds from the first source record of a text to each sink record with it."""
    return rc.relay_latency(*_sides(spark, folder))


def unrelayed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset runs of source records whose relayed text never reached the sink."""
    return rc.unrelayed_ranges(*_sides(spark, folder))


def sink_json_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every sink record; invalid ones land in a quarantine folder with their raw bytes."""
    out = work_dir(spark, "sink_validation")
    checked = rc.validate_sink_json(read_table(spark, folder, "sink_records"), keep_raw=True)
    route = F.when(F.col("valid"), "valid").otherwise("quarantine")
    checked.withColumn("route", route).write.partitionBy("route").parquet(out)
    return spark.read.schema(VALIDATED).parquet(out).select("partition", "offset", "valid", "value_string")


def sink_replay_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of sink records that repeat text written earlier in the same partition."""
    return rc.replay_blocks(rc.actual_digests(read_table(spark, folder, "sink_records")))



def relay_latency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Relay latency per sink partition and hour: matched records, mean, p50, p95 and max ms."""
    return rc.latency_by_hour(*_sides(spark, folder))
