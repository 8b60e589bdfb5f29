"""Producer delivery receipts: delivery reports, losses and error kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.text import normalise_text
from streamrelay.functions.time import floor_time
from streamrelay.operators.common import count_if


def delivery_report(receipts: DataFrame) -> DataFrame:
    """Per topic and partition (NULLs as their own group): delivered and failed
    sends and the delivered offset range.  Works on batch and streaming input."""
    ok = F.col("error").isNull()
    return receipts.groupBy("topic", "partition").agg(
        count_if(ok).alias("delivered"),
        count_if(~ok).alias("failed"),
        F.min(F.when(ok, F.col("offset"))).alias("first_offset"),
        F.max(F.when(ok, F.col("offset"))).alias("last_offset"),
    )


def lost_after_ack(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Acknowledged receipts whose (topic, partition, offset) is not in the archive."""
    acked = receipts.where(
        F.col("error").isNull() & F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    ).select("receipt_id", "client_id", "msg_seq", "topic", "partition", "offset")
    positions = records.select("topic", "partition", "offset")
    return acked.join(positions, ["topic", "partition", "offset"], "left_anti").select(
        "receipt_id", "client_id", "msg_seq", "topic", "partition", "offset"
    )


def ambiguous_deliveries(receipts: DataFrame) -> DataFrame:
    """Messages (client_id, msg_seq) with both a failed and a delivered receipt."""
    ok = F.col("error").isNull()
    position = F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"))
    latest = F.max_by(F.when(ok, position), F.when(ok, F.struct("reported_at", "receipt_id")))
    out = receipts.groupBy("client_id", "msg_seq").agg(
        count_if(~ok).alias("failed_receipts"),
        count_if(ok).alias("delivered_receipts"),
        latest.alias("_last"),
    )
    return out.where((F.col("failed_receipts") > 0) & (F.col("delivered_receipts") > 0)).select(
        "client_id", "msg_seq", "failed_receipts", "delivered_receipts",
        F.col("_last.p").alias("last_partition"), F.col("_last.o").alias("last_offset"),
    )


def producer_error_summary(receipts: DataFrame) -> DataFrame:
    """Failures per UTC hour and normalised error kind, with distinct clients."""
    failed = receipts.where(F.col("error").isNotNull())
    return failed.groupBy(
        floor_time(F.col("reported_at"), 3600).alias("hour"), normalise_text(F.col("error")).alias("error_kind")
    ).agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("client_id").alias("clients"))


def delivery_latency_quantiles(receipts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 acknowledgement latency (ms) per client."""
    latency = ((F.unix_micros("reported_at") - F.unix_micros("sent_at")) / F.lit(1000.0)).alias("latency_ms")
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    out = receipts.where(F.col("error").isNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("receipts"), q.alias("_q")
    )
    return out.select("client_id", "receipts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def retry_chains(receipts: DataFrame) -> DataFrame:
    """Messages (client_id, msg_seq) with more than one receipt: attempts, failures,
    the first send, the first delivery and the time spent getting there."""
    ok = F.col("error").isNull()
    chains = receipts.groupBy("client_id", "msg_seq").agg(
        F.count(F.lit(1)).alias("receipts"),
        count_if(~ok).alias("failures"),
        F.min("sent_at").alias("first_sent_at"),
        F.min(F.when(ok, F.col("reported_at"))).alias("delivered_at"),
    )
    retry_ms = F.floor((F.unix_micros("delivered_at") - F.unix_micros("first_sent_at")) / F.lit(1000)).cast("long")
    return chains.where(F.col("receipts") > 1).withColumn("retry_ms", retry_ms)
