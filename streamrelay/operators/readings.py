"""Meter readings: keyed records of the source topic as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.text import cut_prefix, decode_utf8
from streamrelay.functions.time import utc_date

FAULT = "fault"
NUMBERS = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)\b"
READINGS = "partition int, offset long, timestamp timestamp, day date, meter string, kwh double, volt double, status string"


def strict_json(text: Column) -> Column:
    """``text`` as a variant if it is one JSON value with nothing but white space around it, else NULL.

    Spark's parser stops after the first value.  So the text is parsed as the first of two array elements;
    the second, the text's own digest, is only found where the text ends with its first value.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    ends = F.try_variant_get(parsed, "$[1]", "string") == F.md5(text)
    return F.when(ends, F.try_variant_get(parsed, "$[0]", "variant"))


def _member(document: Column, name: str, kind: str, types: str) -> Column:
    """A member as ``kind`` if its JSON type fits, else NULL.  Names are case-sensitive."""
    own = F.schema_of_variant(F.try_variant_get(document, f"$.{name}", "variant"))
    return F.when(own.rlike(types), F.try_variant_get(document, f"$.{name}", kind))


def parse_readings(records: DataFrame) -> DataFrame:
    """Keyed records, each position once, with the typed columns of a reading.

    ``is_reading`` tells whether the text after the prefix is a JSON object with ``meter`` and ``status`` as
    strings and ``kwh`` and ``volt`` as numbers.  All other records have their raw value in ``raw_value`` and no typed
    columns.
    """
    text = cut_prefix(decode_utf8(F.col("value")))
    parsed = records.where("key is not null").select(
        "partition", "offset", "timestamp", utc_date(F.col("timestamp")).alias("day"), strict_json(text).alias("json"), "value"
    )
    typed = parsed.withColumns({
        "meter": _member(F.col("json"), "meter", "string", "^STRING$"),
        "kwh": _member(F.col("json"), "kwh", "double", NUMBERS),
        "volt": _member(F.col("json"), "volt", "double", NUMBERS),
        "status": _member(F.col("json"), "status", "string", "^STRING$"),
    })
    columns = ["meter", "kwh", "volt", "status"]
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    typed = typed.withColumn("is_reading", complete)
    return typed.select(
        "partition", "offset", "timestamp", "day", *[F.when(F.col("is_reading"), F.col(c)).alias(c) for c in columns],
        "is_reading", F.when(~F.col("is_reading"), F.col("value")).alias("raw_value"),
    ).dropDuplicates(["partition", "offset"])


def write_readings(parsed: DataFrame, path: str) -> tuple[str, str]:
    """One pass writes readings to ``path/route=readings`` and all other records to ``path/route=quarantine``."""
    routed = parsed.withColumn("route", F.when(F.col("is_reading"), "readings").otherwise("quarantine")).drop("is_reading")
    routed.write.partitionBy("route").parquet(path)
    return f"{path}/route=readings", f"{path}/route=quarantine"


def daily_usage(readings: DataFrame) -> DataFrame:
    """Per meter and day: readings, energy, voltage range and faults."""
    return readings.groupBy("meter", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("kwh").alias("kwh"), F.min("volt").alias("min_volt"), F.max("volt").alias("max_volt"),
        F.count_if(F.col("status") == FAULT).cast("long").alias("faults"),
    )
