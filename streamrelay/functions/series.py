"""Identity of a metric series: scope, name and sorted labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(scope: Column, name: Column, labels: Column) -> Column:
    """``scope:name{k1=v1,k2=v2}`` with labels sorted by key.

    NULL labels give ``{}``; a NULL label value gives ``key=``.
    """
    pairs = F.transform(
        F.array_sort(F.map_entries(labels)),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    body = F.coalesce(F.array_join(pairs, ","), F.lit(""))
    return F.concat(scope, F.lit(":"), name, F.lit("{"), body, F.lit("}"))
