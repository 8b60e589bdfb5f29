"""Merging positions and catching up, on small made-up logs."""

import datetime as dt

from pyspark.sql import functions as F

from streamrelay.operators.offsets import catch_up_requirement, latest_commits, merge_positions

COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
DAY = dt.datetime(2026, 3, 4)


def test_an_older_slice_does_not_move_positions_back(spark):
    newer = spark.createDataFrame([("g", "t", 0, 100, DAY + dt.timedelta(days=1)), ("g", "t", 1, 7, DAY)], COMMITS)
    older = spark.createDataFrame([("g", "t", 0, 50, DAY), ("g", "t", 2, 3, DAY)], COMMITS)
    merged = merge_positions(latest_commits(newer), older)
    assert {(r.partition, r.next_offset) for r in merged.collect()} == {(0, 100), (1, 7), (2, 3)}


def test_a_topic_without_records_needs_no_catching_up(spark):
    commits = spark.createDataFrame([("g", "busy", 0, 0, DAY), ("g", "silent", 0, 5, DAY)], COMMITS)
    records = spark.createDataFrame([("busy", 0, i, DAY) for i in range(10)], "topic string, partition int, offset long, timestamp timestamp")
    rows = catch_up_requirement(commits, records, F.lit(DAY), F.lit(DAY + dt.timedelta(seconds=10))).collect()
    assert {(r.topic, r.lag, r.input_rate) for r in rows} == {("busy", 10, 1.0), ("silent", 0, 0.0)}
