"""Streaming relay recovery: restarts, replays of uncommitted batches, upgrades, batch parity."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from streamrelay.plans import live
from streamrelay.sources.tables import ENVELOPE, read_table
from streamrelay.streaming.runner import DRAIN, await_drained


def _rows(spark, ids, prefix="event-"):
    # Made-up source records for the test: numbered keyless readings.
    data = [(None, f"{prefix}{i}:payload-{i}".encode(), "ingest.readings", i % 3, i // 3, None, 0) for i in ids]
    return spark.createDataFrame(data, ENVELOPE).withColumn("timestamp", F.current_timestamp())


def _drop_last_commit(checkpoint):
    commits = sorted((p for p in glob.glob(f"{checkpoint}/commits/*") if os.path.basename(p).isdigit()), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_stream_reports_equal_batch_over_many_batches(spark, sf001, scratch):
    # Stage the receipts as several files so the stream sees several micro-batches.
    receipts = read_table(spark, sf001, "delivery_receipts")
    receipts.repartition(5).write.parquet(f"{scratch}/in/delivery_receipts.parquet")
    from streamrelay.operators.delivery import delivery_report
    from streamrelay.sources.tables import stream_table
    from streamrelay.sources.changelog import ChangeLogTable
    from streamrelay.streaming.reports import delivery_report_stream

    table = ChangeLogTable(spark, f"{scratch}/report", ["topic", "partition"])
    stream = stream_table(spark, f"{scratch}/in", "delivery_receipts", max_files_per_trigger=1)
    await_drained(delivery_report_stream(stream, table, f"{scratch}/cp", DRAIN))
    # Restart on the same checkpoint with nothing new: nothing is counted twice.
    stream = stream_table(spark, f"{scratch}/in", "delivery_receipts", max_files_per_trigger=1)
    await_drained(delivery_report_stream(stream, table, f"{scratch}/cp", DRAIN))
    got = Counter(tuple(r) for r in table.read().select(*delivery_report(receipts).columns).collect())
    assert got == Counter(tuple(r) for r in delivery_report(receipts).collect())


def test_metric_filter_stream_equals_batch(spark, odd):
    from streamrelay.plans import metrics

    got = Counter(str(tuple(r)) for r in live.metric_filter_stream(spark, odd).collect())
    assert got == Counter(str(tuple(r)) for r in metrics.metric_filter(spark, odd).collect())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_relay_as_group_ends_at_the_log_end(spark, data_root, folder_name):
    from streamrelay.plans import relay
    from streamrelay.sources.tables import read_table

    folder = f"{data_root}/{folder_name}"
    got = {r["partition"]: tuple(r)[1:] for r in relay.relay_as_group(spark, folder).collect()}
    offsets = {}
    for r in read_table(spark, folder, "topic_records").where("topic = 'ingest.readings'").select("partition", "offset").collect():
        offsets.setdefault(r["partition"], []).append(r["offset"])
    latest = {}
    for c in read_table(spark, folder, "group_offsets").where("group_id = 'relay-sql' and topic = 'ingest.readings'").collect():
        latest[c["partition"]] = max(latest.get(c["partition"], (c.committed_at, c.next_offset)), (c.committed_at, c.next_offset))
    want = {}
    for p, own in offsets.items():
        low, high = min(own), max(own) + 1
        start = latest[p][1] if p in latest and low <= latest[p][1] <= high else low
        want[p] = (start, sum(o >= start for o in own), high)
    assert got == want


def test_unreadable_state_is_an_error(spark, scratch):
    from streamrelay.sources.versioned import VersionedTable

    table = VersionedTable(spark, f"{scratch}/state")
    assert table.read() is None
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/state/version=1")
    with pytest.raises(Exception, match="(?i)parquet|schema"):
        table.read()
