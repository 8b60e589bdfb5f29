"""Jobs over the meter readings in the source topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.operators import readings as rd
from streamrelay.session import work_dir
from streamrelay.sources.tables import read_table
from streamrelay.sources.versioned import read_if_written

READINGS_TOPIC = "ingest.readings"


def meter_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Load the meter readings into a typed table, quarantine other keyed records, and report usage per meter and day."""
    records = read_table(spark, folder, "topic_records").where(F.col("topic") == READINGS_TOPIC)
    readings, _ = rd.write_readings(rd.parse_readings(records), work_dir(spark, "meter_readings"))
    return rd.daily_usage(read_if_written(spark, readings, rd.READINGS))
