"""Plan shapes that carry the jobs' scale: payloads stay out of shuffles."""

import contextlib
import hashlib
import io
import re

import pytest

from streamrelay.operators.records import repeated_payloads
from streamrelay.plans import archive, offsets, reconcile


def exchange_inputs(df) -> list[list[str]]:
    """Column names entering each shuffle of the physical plan."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    inputs = []
    for block in buf.getvalue().split("\n\n"):
        block = block.strip()
        if re.match(r"\(\d+\) Exchange", block):
            line = next(line for line in block.splitlines() if line.startswith("Input"))
            inputs.append([re.sub(r"#\d+L?$", "", c.strip()) for c in line.split(":", 1)[1].strip(" []").split(",")])
    return inputs


@pytest.mark.parametrize(
    "job",
    [
        reconcile.reconcile_sink,
        reconcile.relay_latency,
        reconcile.unrelayed_ranges,
        reconcile.sink_replay_blocks,
        archive.repeated_payloads,
        archive.late_records_report,
        archive.daily_topic_summary,
        archive.hot_keys_topk,
        archive.throughput_sliding_windows,
        offsets.lag_over_time,
        offsets.stalled_consumers,
    ],
    ids=lambda f: f.__name__,
)
def test_no_payload_in_any_shuffle(spark, sf001, job):
    # Plan the joins as for tables too large to broadcast, so that their shuffles show.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = exchange_inputs(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles, "expected at least one shuffle"
    assert all("value" not in cols for cols in shuffles), shuffles


def test_repeated_payloads_shuffle_digests_as_bytes(spark):
    # Made-up records: copies of one record, an empty value, NULL values and one value in two topics and partitions.
    rows = [("t", 0, 1, b"a"), ("t", 0, 1, b"a"), ("t", 0, 70_000, b"a"), ("t", 1, 1, b"a"), ("u", 0, 1, b"a"), ("t", 0, 2, b""), ("t", 0, 3, b"")]
    rows += [("t", 0, 4, None), ("t", 0, 5, None), ("t", 1, 6, b"b"), ("t", 1, 6, b"b"), ("t", None, 7, b"c"), ("t", None, 8, b"c")]
    found = repeated_payloads(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    want = {("t", b"a", 3, 2), ("t", b"", 2, 1), ("t", b"c", 2, 0)}
    assert {tuple(r) for r in found.collect()} == {(t, hashlib.sha256(v).hexdigest(), n, p) for t, v, n, p in want}
    shuffles = exchange_inputs(found)
    assert shuffles and all("digest" in cols and "value_sha256" not in cols for cols in shuffles), shuffles
