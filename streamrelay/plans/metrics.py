"""Jobs over pushed metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.functions.time import utc_timestamp
from streamrelay.operators import metrics as mt
from streamrelay.sources.tables import read_table

LATEST_AS_OF = "2026-03-16 00:00:00"

# NaN is tested on the value's text: DuckDB folds isnan() to false when the
# Parquet statistics of the column show no NaN, which they never do.
# Series identity in SQL: scope:name{k=v,...} with labels sorted by key.
_SERIES = """scope || ':' || name || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)),
              lambda e: e.key || '=' || coalesce(e.value, '')), ','), '') || '}'"""


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def metric_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Samples kept by the reporter's include and exclude rules."""
    return mt.metric_filter(_samples(spark, folder))


def metric_filter_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Samples each rule matches on its own."""
    return mt.rule_hits(_samples(spark, folder))


def metric_rollup_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute count, NaN count, min, max and mean per series."""
    return mt.rollup(_samples(spark, folder))


ROLLUP_SQL = f"""
SELECT {_SERIES} AS series, to_timestamp(floor(epoch_us(ts) / 300000000)::BIGINT * 300) AS bucket_start,
       count(*) FILTER (WHERE value::VARCHAR <> 'nan') AS samples, count(*) FILTER (WHERE value::VARCHAR = 'nan') AS nan_samples,
       min(value) FILTER (WHERE value::VARCHAR <> 'nan') AS min, max(value) FILTER (WHERE value::VARCHAR <> 'nan') AS max,
       avg(value) FILTER (WHERE value::VARCHAR <> 'nan') AS avg
FROM metric_samples GROUP BY ALL
"""


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rates of cumulative counters, resets handled."""
    return mt.counter_rates(_samples(spark, folder))


COUNTER_RATES_SQL = f"""
WITH s AS (SELECT {_SERIES} AS series, ts, max(value) AS v FROM metric_samples
           WHERE name IN ('numRecordsIn', 'numRecordsOut', 'numBytesIn', 'record-error-total', 'ClassesLoaded') AND value::VARCHAR <> 'nan'
           GROUP BY ALL),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(v) OVER w AS pv FROM s WINDOW w AS (PARTITION BY series ORDER BY ts))
SELECT series, ts, (CASE WHEN v >= pv THEN v - pv ELSE v END) / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS rate
FROM p WHERE pts IS NOT NULL
"""


def latest_metric_values(spark: SparkSession, folder: str, as_of: str = LATEST_AS_OF) -> DataFrame:
    """Latest value of every series at a given time."""
    return mt.latest_values(_samples(spark, folder), utc_timestamp(as_of))


LATEST_VALUES_SQL = f"""
SELECT {_SERIES} AS series, max(ts) AS ts, arg_max(value, (ts, value)) AS value FROM metric_samples
WHERE value::VARCHAR <> 'nan' AND ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY ALL
"""


def metric_series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Series and hosts reporting each metric name."""
    return mt.series_cardinality(_samples(spark, folder))


CARDINALITY_SQL = f"""
SELECT name, count(*) AS samples, count(DISTINCT {_SERIES}) AS series, count(DISTINCT labels['host']) AS hosts
FROM metric_samples GROUP BY name
"""


def restart_count_from_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Restarts per uptime series, from drops of the gauge."""
    return mt.restarts_from_uptime(_samples(spark, folder))


RESTARTS_SQL = f"""
WITH s AS (SELECT {_SERIES} AS series, ts, max(value) AS v FROM metric_samples WHERE name = 'uptime' AND value::VARCHAR <> 'nan' GROUP BY ALL),
p AS (SELECT *, lag(v) OVER (PARTITION BY series ORDER BY ts) AS pv FROM s)
SELECT series, count(*) AS samples, count(*) FILTER (WHERE v < pv) AS restarts, max(v) AS max_uptime_ms FROM p GROUP BY series
"""
