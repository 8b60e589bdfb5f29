"""Writing a topic anew from its archive: with new offsets, or in other partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.operators.offsets import latest_commits, partition_bounds
from streamrelay.operators.sequence import CHUNK, positions, running_sums, with_chunk_partitioning

KEY = ["topic", "partition"]
COLUMNS = [*KEY, "offset", "key", "value", "timestamp"]


def _chunk(size: int) -> Column:
    return F.floor(F.col("offset") / F.lit(size)).cast("long")


def renumbered(records: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Each record once, with ``new_offset``: 0, 1, 2, ... within its partition, in order of its old offset.

    Payloads are shuffled once, by chunks of offsets, so a partition may hold most records.
    """
    staged = with_chunk_partitioning(records.select(*COLUMNS), KEY, _chunk(chunk_offsets), dedup=["offset"])
    return positions(staged, KEY, ["offset"], CHUNK).withColumnRenamed("_pos", "new_offset")


def carried_positions(commits: DataFrame, restored: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Every group's latest position translated to a restored log (topic, partition, old ``offset``), and what remains from there.

    A position in a gap moves to the next record.  One outside the old log starts at the earliest record, 0.
    """
    latest = latest_commits(commits).select("group_id", *KEY, F.col("next_offset").alias("old_offset"))
    log = restored.select(*KEY, "offset", F.lit(1).alias("n"))
    asked = latest.select(*KEY, F.col("old_offset").alias("offset"), F.lit(0).alias("n")).distinct()
    # On one timeline a position stands before the record with its offset, so the sum counts the records below it.
    counted = running_sums(log.unionByName(asked), KEY, ["offset", "n"], _chunk(chunk_offsets), {"n": "below"})
    below = counted.where("n = 0").select(*KEY, F.col("offset").alias("old_offset"), "below")
    sizes = log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("size"))
    found = latest.join(below, [*KEY, "old_offset"]).join(partition_bounds(restored), KEY, "left").join(sizes, KEY, "left")
    start = F.when(F.col("old_offset").between(F.col("lo"), F.col("hi")), F.col("below")).otherwise(0).cast("long")
    return found.select("group_id", *KEY, "old_offset", start.alias("new_offset"), (F.coalesce("size", F.lit(0)) - start).cast("long").alias("remaining"))


def repartitioned(records: DataFrame, partitions: int, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Each record of a topic once, with ``new_partition`` and ``new_offset`` for a topic of ``partitions`` partitions.

    Keyed records go where a producer with the CRC-32 partitioner puts their key; those with a NULL or empty key
    are spread evenly.  Records of one old partition keep their order wherever they meet.
    """
    once = with_chunk_partitioning(records.select(*COLUMNS), KEY, _chunk(chunk_offsets), dedup=["offset"]).drop(CHUNK)
    keyed = F.octet_length("key") > 0
    place = F.when(keyed, F.crc32("key")).otherwise(F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)))
    placed = once.withColumn("new_partition", (place % partitions).cast("int"))
    numbered = positions(placed, ["new_partition"], ["offset", "partition"], _chunk(chunk_offsets))
    return numbered.withColumnRenamed("_pos", "new_offset")
