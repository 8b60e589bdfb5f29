"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension only after checking its size; otherwise shuffle-join it.

    The check runs a count over the (small, configuration-sized) table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as BIGINT."""
    return F.count_if(cond).cast("long")


def distinct_records(records: DataFrame, columns: list) -> DataFrame:
    """One row per (topic, partition, offset), keeping only ``columns``.

    Rows sharing topic, partition and offset are copies, so any copy serves;
    projecting first keeps payload bytes out of the shuffle unless asked for.
    """
    keys = ["topic", "partition", "offset"]
    extra = [c for c in columns if not (isinstance(c, str) and c in keys)]
    cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in extra]
    return records.select(*cols).dropDuplicates(keys)
