"""A bounded choice of rows that is the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEADING_BITS = 16


def smallest_hashes(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """The ``limit`` rows whose ids have the smallest hashes, or all if there are fewer.  ``rows`` has each id once.

    Counts by the hashes' leading bits show first up to where rows are needed, so the one task that
    orders them gets little more than ``limit`` rows, however many there are.
    """
    code = F.xxhash64(id_col)
    lead = F.shiftright(code, 64 - LEADING_BITS)
    reached = 0
    for last, n in sorted(map(tuple, rows.groupBy(lead.alias("lead")).count().collect())):  # 2**LEADING_BITS rows at most
        reached += n
        if reached >= limit:
            rows = rows.where(lead <= last)
            break
    return rows.orderBy(code, id_col).limit(limit)
