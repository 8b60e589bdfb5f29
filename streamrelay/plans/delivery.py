"""Jobs over the load producers' delivery receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamrelay.operators import delivery as dl
from streamrelay.operators import tracing
from streamrelay.sources.tables import read_table


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_receipts")


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and failed sends and delivered offset range per partition."""
    return dl.delivery_report(_receipts(spark, folder))


DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) FILTER (WHERE error IS NULL) AS delivered, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       min("offset") FILTER (WHERE error IS NULL) AS first_offset, max("offset") FILTER (WHERE error IS NULL) AS last_offset
FROM delivery_receipts GROUP BY ALL
"""


def lost_after_ack(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledged records missing from the archive."""
    return dl.lost_after_ack(_receipts(spark, folder), read_table(spark, folder, "topic_records"))


LOST_AFTER_ACK_SQL = """
SELECT receipt_id, client_id, msg_seq, topic, "partition", "offset" FROM delivery_receipts d
WHERE error IS NULL AND topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM topic_records r WHERE r.topic = d.topic AND r."partition" = d."partition" AND r."offset" = d."offset")
"""


def ambiguous_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with both a failed and a delivered receipt."""
    return dl.ambiguous_deliveries(_receipts(spark, folder))


AMBIGUOUS_SQL = """
SELECT client_id, msg_seq, count(*) FILTER (WHERE error IS NOT NULL) AS failed_receipts,
       count(*) FILTER (WHERE error IS NULL) AS delivered_receipts,
       arg_max("partition", (reported_at, receipt_id)) FILTER (WHERE error IS NULL) AS last_partition,
       arg_max("offset", (reported_at, receipt_id)) FILTER (WHERE error IS NULL) AS last_offset
FROM delivery_receipts GROUP BY ALL
HAVING count(*) FILTER (WHERE error IS NOT NULL) > 0 AND count(*) FILTER (WHERE error IS NULL) > 0
"""


def producer_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per hour and normalised error kind."""
    return dl.producer_error_summary(_receipts(spark, folder))


ERROR_SUMMARY_SQL = """
SELECT to_timestamp(floor(epoch_us(reported_at) / 3600000000)::BIGINT * 3600) AS hour,
       lower(regexp_replace(regexp_replace(error, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS error_kind,
       count(*) AS failures, count(DISTINCT client_id) AS clients
FROM delivery_receipts WHERE error IS NOT NULL GROUP BY ALL
"""


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail acknowledgement latency per client."""
    return dl.delivery_latency_quantiles(_receipts(spark, folder))


def producer_retry_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once: attempts, failures and time until delivered."""
    return dl.retry_chains(_receipts(spark, folder))


RETRY_CHAINS_SQL = """
SELECT client_id, msg_seq, count(*) AS receipts, count(*) FILTER (WHERE error IS NOT NULL) AS failures,
       min(sent_at) AS first_sent_at, min(reported_at) FILTER (WHERE error IS NULL) AS delivered_at,
       floor((epoch_us(min(reported_at) FILTER (WHERE error IS NULL)) - epoch_us(min(sent_at))) / 1000)::BIGINT AS retry_ms
FROM delivery_receipts GROUP BY ALL HAVING count(*) > 1
"""


def load_test_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer and day: messages sent, acknowledged, found in the source topic and found in the sink."""
    return tracing.load_test_audit(_receipts(spark, folder), read_table(spark, folder, "topic_records"), read_table(spark, folder, "sink_records"))
