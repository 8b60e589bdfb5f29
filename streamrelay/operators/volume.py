"""Daily summaries of a topic that answer for any range of days.

A day's summary holds its record count, a theta sketch of its keys and a quantile sketch of its value
sizes.  Summaries of several days merge into that of the range, so no record is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.text import byte_length
from streamrelay.functions.time import utc_date

KEY_ENTRIES_LOG2 = 14  # exact up to 16,384 keys, then within 2.5% (three standard deviations)
SIZE_ACCURACY = 1600  # ranks within about 0.2%, merged days included
QUANTILES = {"p50": 0.5, "p99": 0.99}
SUMMARY = "topic string, records long, keys binary, sizes binary, day date"


def summarise_days(records: DataFrame) -> DataFrame:
    """One summary per topic and UTC day."""
    return records.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.theta_sketch_agg("key", KEY_ENTRIES_LOG2).alias("keys"),
        F.kll_sketch_agg_bigint(byte_length(F.col("value")), SIZE_ACCURACY).alias("sizes"),
    )


def add_days(records: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``records``, a folder each.  Days stored before are replaced only if they are among them."""
    summaries = summarise_days(records)
    # A few rows for each day; one task for each folder keeps it to one file.
    summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def volume_of_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records, distinct keys and value sizes per topic and range of days (``first_day`` to ``last_day``, both included).

    Ranges without records give no row.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = summaries.join(days, "day").groupBy("topic", "first_day", "last_day").agg(
        F.sum("records").alias("records"),
        F.theta_sketch_estimate(F.theta_union_agg("keys", KEY_ENTRIES_LOG2)).alias("keys"),
        F.kll_merge_agg_bigint("sizes", SIZE_ACCURACY).alias("sizes"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("topic", "first_day", "last_day", "records", "keys", *quantiles)
