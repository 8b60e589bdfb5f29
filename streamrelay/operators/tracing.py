"""Load-test messages followed from the producer through the source topic to the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.time import utc_date
from streamrelay.operators.common import count_if
from streamrelay.operators.reconcile import relayed_texts, with_sink_text
from streamrelay.session import written

POSITION = ["topic", "partition", "offset"]
MESSAGE = ["client_id", "msg_seq"]


def sink_texts(sink: DataFrame) -> DataFrame:
    """The digest ``d`` of every text that valid sink records hold, each once."""
    return with_sink_text(sink).select("d").where("d is not null").distinct()


def accepted_texts(records: DataFrame) -> DataFrame:
    """Per record position, the digests of the ``texts`` that count as its relayed text: whole, or cut to the bounded length."""
    return records.select(*POSITION, relayed_texts(F.col("value")).alias("texts")).dropDuplicates(POSITION)


def load_test_audit(receipts: DataFrame, records: DataFrame, sink: DataFrame) -> DataFrame:
    """Per producer and day of first sending: messages, and how many of them were acknowledged, are in the
    source topic and reached the sink.

    Payloads are digested where they are read; shuffles carry digests only.
    """
    messages = receipts.groupBy(*MESSAGE).agg(F.min("sent_at").alias("first_sent_at"), F.max(F.col("error").isNull()).alias("acknowledged"))
    acknowledged = receipts.where("error is null").select(*MESSAGE, *POSITION).distinct()
    logged = acknowledged.join(accepted_texts(records), POSITION)
    # Written first, so that a text shared by very many messages is split over tasks.
    relayed = written(sink_texts(sink).withColumn("relayed", F.lit(True)), "sink-texts")
    traced = logged.select(*MESSAGE, F.explode("texts").alias("d")).join(relayed, "d", "left")
    traced = traced.groupBy(*MESSAGE).agg(F.lit(True).alias("logged"), F.max("relayed").alias("relayed"))
    return messages.join(traced, MESSAGE, "left").groupBy("client_id", utc_date(F.col("first_sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), *[count_if(F.col(c)).alias(c) for c in ("acknowledged", "logged", "relayed")]
    )
