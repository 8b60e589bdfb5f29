"""The relay without messages that a producer sent again after a timeout."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamrelay.functions.text import relayed_value, sha256_hex
from streamrelay.functions.time import MICROS_PER_SECOND
from streamrelay.operators.common import broadcast_if_small
from streamrelay.sources.versioned import VersionedTable

MESSAGE_TIMEOUT_S = 120
SENT = "message string, t long, partition int, offset long"
RELAYED = -1  # stands for the partition of messages that an earlier batch relayed


def message_digest() -> Column:
    """One digest for the key and value of a record; NULL keys are equal."""
    return F.concat(F.coalesce(sha256_hex(F.col("key")), F.lit("null")), F.lit(":"), sha256_hex(F.col("value")))


def first_sends(sends: DataFrame, timeout_s: int = MESSAGE_TIMEOUT_S) -> DataFrame:
    """``sends`` (message, t, partition, offset) with ``first``: whether no relayed one precedes them by the timeout or less.

    Each message's sends are looked at in order of time and position.  Tasks read them as a sorted stream and remember one
    time only, so a message sent very often takes no memory.
    """
    timeout = timeout_s * MICROS_PER_SECOND
    order = ["message", "t", "partition", "offset"]

    def relay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message, relayed, place = None, 0, None
        for batch in batches:
            first = []
            for name, t, *position in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if name != message or t > relayed + timeout:
                    message, relayed, place = name, t, position
                first.append(position == place)  # also true for a copy of the relayed record
            marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(first, pa.bool_())], [*order, "first"])
            yield marked.filter(pc.not_equal(batch.column(2), RELAYED))

    return sends.select(*order).repartition("message").sortWithinPartitions(*order).mapInArrow(relay, f"{SENT}, first boolean")


def relay_without_resends(source: DataFrame, output: str, checkpoint: str, timeout_s: int = MESSAGE_TIMEOUT_S, trigger=None) -> StreamingQuery:
    """Relay a topic to ``output``, leaving out records with the key and value of one relayed at most ``timeout_s`` before.

    Batches must arrive in order of timestamp; within a batch any order will do.  A NULL value is never a resend.
    What later batches need, the messages relayed within the last ``timeout_s``, is kept beside
    the checkpoint, a version for each batch, so a repeated batch gives the same rows again.
    """
    recent = VersionedTable(source.sparkSession, f"{checkpoint.rstrip('/')}-recent", SENT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, name: str) -> DataFrame:
            path = f"{output}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return batch.sparkSession.read.schema(rows.schema).parquet(path)

        clock = Observation()
        stamped = batch.where("value is not null").select(message_digest().alias("message"), F.unix_micros("timestamp").alias("t"), "partition", "offset")
        sends = stored(stamped.observe(clock, F.max("t").alias("latest")), "sends")
        latest = clock.get["latest"]
        recently = F.col("t") >= F.lit(latest) - timeout_s * MICROS_PER_SECOND
        before = recent.read(below=batch_id)
        # Of all sends, only the resends and what later batches need are looked at again.
        marked = stored(first_sends(sends.unionByName(before), timeout_s).where(~F.col("first") | recently), "marked")
        resends = marked.where("not first").select("partition", "offset")
        rows = batch.join(broadcast_if_small(resends), ["partition", "offset"], "left_anti")
        rows.select("partition", "offset", relayed_value(F.col("value")).alias("value")).write.mode("overwrite").parquet(f"{output}/sink/batch_id={batch_id}")
        if latest is not None:
            kept = marked.where("first").drop("first").withColumn("partition", F.lit(RELAYED)).unionByName(before).where(recently)
            recent.write(kept, batch_id)

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
