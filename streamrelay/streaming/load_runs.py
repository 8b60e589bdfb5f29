"""Load-test runs found in producers' delivery receipts, which may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamrelay.functions.time import bucket_index
from streamrelay.operators.common import count_if
from streamrelay.operators.sequence import previous_row, running_count

MESSAGE_TIMEOUT_S = 120
SENDS = "client_id string, slot long, msg_seq long, first timestamp, last timestamp, delivered boolean, bytes long"


def sends(receipts: DataFrame, gap_s: int = MESSAGE_TIMEOUT_S) -> DataFrame:
    """Receipts summed by message and time slot of ``gap_s``.  Receipts in one slot always belong to one run."""
    ok = F.col("error").isNull()
    return receipts.groupBy("client_id", bucket_index(F.col("sent_at"), gap_s).alias("slot"), "msg_seq").agg(
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.max(ok).alias("delivered"),
        F.coalesce(F.sum(F.when(ok, F.col("value_bytes").cast("long"))), F.lit(0)).alias("bytes"),
    )


def collect_sends(receipts: DataFrame, path: str, checkpoint: str, gap_s: int = MESSAGE_TIMEOUT_S, trigger=None) -> StreamingQuery:
    """Keep ``sends`` of a receipt stream below ``path``, a folder for each batch, which a repeated batch replaces."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sends(batch, gap_s).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = receipts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def load_runs(sent: DataFrame, gap_s: int = MESSAGE_TIMEOUT_S) -> DataFrame:
    """One row per run of a producer: a run ends where nothing was sent for more than ``gap_s``.

    Runs are found among time slots, of which a producer has few however much it sends, and messages are then counted by run.
    """
    slots = sent.groupBy("client_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    chunk = F.floor(F.col("slot") / F.lit(4096)).cast("long")
    before = previous_row(slots, ["client_id"], ["slot"], chunk, ["last"])
    apart = F.unix_micros("first") - F.unix_micros("_prev.last") > F.lit(gap_s * 1_000_000)
    starts = before.select("client_id", "slot", F.coalesce(apart, F.lit(True)).cast("long").alias("starts"))
    runs = running_count(starts, ["client_id"], ["slot"], chunk, "starts", out="run").select("client_id", "slot", "run")
    messages = sent.join(runs, ["client_id", "slot"]).groupBy("client_id", "run", "msg_seq").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("delivered").alias("delivered"), F.sum("bytes").alias("bytes")
    )
    return messages.groupBy("client_id", "run").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_sent_at"), F.count(F.lit(1)).alias("messages"),
        count_if(F.col("delivered")).alias("delivered"), F.sum("bytes").alias("bytes"),
    ).drop("run")
