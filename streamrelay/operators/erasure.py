"""Erasing what is stored about given keys, relayed copies without a key included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.operators.common import broadcast_if_small, count_if
from streamrelay.operators.reconcile import relayed_texts, with_sink_text

POSITION = ["topic", "partition", "offset"]


def flag_keys(records: DataFrame, keys: Sequence[bytes]) -> DataFrame:
    """``records`` with ``erased``: whether the key is one of ``keys``, byte for byte."""
    asked = F.col("key").isin([F.lit(bytearray(k)) for k in keys]) if keys else F.lit(False)
    return records.withColumn("erased", F.coalesce(asked, F.lit(False)))


def flag_copies(sink: DataFrame, flagged: DataFrame) -> DataFrame:
    """``sink`` with ``erased``: whether a record holds a text that only erased records of ``flagged`` were relayed as.

    A text that a remaining record shares stays, since nothing tells whose copy it is.
    """
    texts = flagged.select("erased", F.explode(relayed_texts(F.col("value"))).alias("d"))
    gone = texts.groupBy("d").agg(F.every("erased").alias("erased")).where("erased")
    return with_sink_text(sink).join(broadcast_if_small(gone), "d", "left").drop("d").fillna(False, ["erased"])


def erasure_report(flagged: DataFrame) -> DataFrame:
    """Erased and remaining records per topic partition, each position counted once."""
    once = flagged.select(*POSITION, "erased").dropDuplicates(POSITION)
    return once.groupBy("topic", "partition").agg(count_if(F.col("erased")).alias("erased"), count_if(~F.col("erased")).alias("remaining"))
