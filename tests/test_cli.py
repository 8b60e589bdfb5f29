"""The command line runs jobs and the relay."""

import pytest

import streamrelay.__main__ as cli
from streamrelay.plans.registry import jobs
from streamrelay.plans.relay import SINK_SCHEMA
from streamrelay.sources.tables import ENVELOPE


def test_registry_lists_every_job():
    names = set(jobs())
    assert {"relay_topic_to_json", "consumer_lag", "checkpoint_health", "metric_filter", "delivery_report_stream"} <= names
    assert "archive_topic" not in names and len(names) >= 75


def test_list(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "consumer_lag" in out and "relay_topic_to_json" in out


def test_run_writes_parquet(spark, odd, scratch):
    assert cli.main(["run", "delivery_report", odd, "--out", f"{scratch}/report"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/report").columns == ["topic", "partition", "delivered", "failed", "first_offset", "last_offset"]


def test_relay_once_between_folders(spark, odd, scratch):
    import os

    src = os.path.join(odd, "topic_records.parquet")
    assert cli.main([
        "relay", "--source-topic", "ingest.readings", "--source-path", src, "--sink-topic", "out",
        "--sink-path", f"{scratch}/sink", "--checkpoint", f"{scratch}/cp", "--once",
    ], spark=spark) == 0
    expected = spark.read.parquet(src).where("topic = 'ingest.readings'").count()
    assert spark.read.schema(SINK_SCHEMA).parquet(f"{scratch}/sink").count() == expected


def test_relay_as_a_group_goes_on_where_the_group_stands(spark, scratch):
    # Made-up readings: ten in each of two partitions, then five more.
    def add(offsets):
        rows = [(None, f"event-{p}-{o}".encode(), "readings", p, o, None, 0) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(f"{scratch}/source")

    def relay(run):
        assert cli.main([
            "relay", "--source-topic", "readings", "--source-path", f"{scratch}/source", "--sink-topic", "out",
            "--sink-path", f"{scratch}/{run}", "--checkpoint", f"{scratch}/{run}-checkpoint", "--once",
            "--group", "g", "--offsets", f"{scratch}/offsets",
        ], spark=spark) == 0
        return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/{run}").collect())

    add(range(10))
    assert relay("first") == [(p, o) for p in (0, 1) for o in range(10)]
    add(range(10, 15))
    assert relay("second") == [(p, o) for p in (0, 1) for o in range(10, 15)]


def test_group_options_come_together(spark):
    relay = ["relay", "--source-topic", "a", "--source-servers", "b:9092", "--sink-topic", "c", "--checkpoint", "d", "--group", "g"]
    for options in ([], ["--offsets", "e"]):
        with pytest.raises(SystemExit):
            cli.main(relay + options, spark=spark)
