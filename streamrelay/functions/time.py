"""Time arithmetic on UTC microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_micros(text: str) -> int:
    """'YYYY-MM-DD HH:MM:SS' read as UTC, in microseconds since the epoch."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond


def utc_timestamp(text: str) -> Column:
    """A UTC timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the Unix epoch."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (before 1970 included)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
