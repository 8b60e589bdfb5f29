"""Reports on small made-up logs, with every expected row worked out by hand."""

import datetime as dt

from streamrelay.operators import checkpoints, delivery, metrics, offsets, utilization

COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
RECORDS = "topic string, partition int, offset long, timestamp timestamp"
RECEIPTS = (
    "receipt_id long, client_id string, msg_seq long, topic string, partition int, offset long, error string, reported_at timestamp"
)
SAMPLES = "scope string, name string, labels map<string,string>, ts timestamp, value double"
HOUR = 3600


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 4) + dt.timedelta(seconds=seconds)


def commit_log(spark, *rows):
    return spark.createDataFrame([("g", "t", p, n, at(s)) for p, n, s in rows], COMMITS)


def record_log(spark, *rows):
    return spark.createDataFrame([("t", p, o, at(s)) for p, o, s in rows], RECORDS)


def rows_of(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_consumer_lag(spark):
    commits = commit_log(spark, (0, 5, 0), (0, 8, 9), (0, 8, 9), (0, 6, 9), (2, 1, 0), (3, 99, 0), (4, 1, 0))
    records = record_log(spark, (0, 2, 0), (0, 9, 0), (0, 9, 0), (1, 4, 0), (1, 7, 0), (2, 3, 0), (3, 0, 0), (3, 1, 0))
    got = rows_of(offsets.consumer_lag(commits, records), "partition", "end_offset", "next_offset", "lag")
    assert got == {
        (0, 10, 8, 2),  # of two commits at one time the larger counts
        (1, 8, 4, 4),  # no commit: from the first record
        (2, 4, 3, 1),  # committed before the log's start
        (3, 2, 0, 2),  # committed beyond its end
    }


def test_lag_over_time(spark):
    commits = commit_log(spark, (0, 0, 4), (0, 0, 5), (0, 0, 5), (0, 3, 20))
    records = record_log(spark, (0, 0, 10), (0, 1, 5), (0, 2, 20))
    got = rows_of(offsets.lag_over_time(commits, records), "committed_at", "next_offset", "end_at", "lag")
    assert got == {(at(4), 0, None, 0), (at(5), 0, 2, 2), (at(20), 3, 3, 0)}


def test_stalled_consumers(spark):
    commits = commit_log(
        spark,
        (0, 10, 0), (0, 20, HOUR), (0, 20, 2 * HOUR), (0, 20, 2.5 * HOUR),
        (1, 5, 0), (1, 7, HOUR), (1, 5, 2 * HOUR),
        (2, 3, 0), (2, 3, 30 * HOUR),
        (3, 4, 0), (3, 9, 0), (3, 9, HOUR),
    )
    records = record_log(spark, (0, 15, 0), (0, 20, 0), (0, 25, 0), (0, 25, 0), (1, 5, 0), (3, 9, 0))
    columns = ["partition", "last_offset", "unchanged_since", "last_commit_at", "pending", "stalled"]
    assert rows_of(offsets.stalled_consumers(commits, records), *columns) == {
        (0, 20, at(HOUR), at(2.5 * HOUR), 2, True),
        (1, 5, at(2 * HOUR), at(2 * HOUR), 1, False),  # back at an earlier position: it did move
        (2, 3, at(0), at(30 * HOUR), 0, False),  # nothing waits; commits lie in different chunks
        (3, 9, at(0), at(HOUR), 1, True),  # exactly an hour
    }


def test_commits_that_move_back(spark):
    commits = commit_log(spark, (0, 10, 0), (0, 4, 1), (0, 12, 1), (0, 11, 2), (0, 11, 2))
    got = rows_of(offsets.commit_regressions(commits), "committed_at", "next_offset", "previous_next_offset")
    assert got == {(at(1), 4, 10), (at(2), 11, 12)}


def test_commit_validity(spark):
    commits = commit_log(spark, (0, 4, 0), (0, 5, 0), (0, 8, 0), (0, 8, 0), (0, 9, 0), (1, 0, 0))
    got = rows_of(offsets.commit_validity(commits, record_log(spark, (0, 5, 0), (0, 7, 0))), "status", "commits")
    assert got == {("before_start", 1), ("ok", 2), ("beyond_end", 1), ("unknown_partition", 1)}


def test_delivery_reports(spark):
    receipts = spark.createDataFrame(
        [
            (1, "c", 1, "t", 0, 5, None, at(0)),
            (2, "c", 2, "t", 0, 3, None, at(0)),
            (3, "c", 3, "t", 0, None, "", at(0)),  # an empty error is an error
            (4, "c", 4, "t", None, None, "timed out", at(0)),
            (5, "c", 4, "t", 1, 9, None, at(2)),
            (6, "c", 4, "t", 1, 7, None, at(2)),  # reported at the same time: the larger receipt counts
        ],
        RECEIPTS,
    )
    columns = ["partition", "delivered", "failed", "first_offset", "last_offset"]
    assert rows_of(delivery.delivery_report(receipts), *columns) == {(0, 2, 1, 3, 5), (None, 0, 1, None, None), (1, 2, 0, 7, 9)}
    columns = ["client_id", "msg_seq", "failed_receipts", "delivered_receipts", "last_partition", "last_offset"]
    assert rows_of(delivery.ambiguous_deliveries(receipts), *columns) == {("c", 4, 1, 2, 1, 7)}
    archive = record_log(spark, (0, 5, 0), (1, 7, 0), (1, 7, 0))
    assert rows_of(delivery.lost_after_ack(receipts, archive), "receipt_id", "partition", "offset") == {(2, 0, 3), (5, 1, 9)}


def test_failure_streaks(spark):
    statuses = [
        (1, "COMPLETED"), (2, "FAILED"), (2, "FAILED"), (3, "FAILED"), (3, "COMPLETED"), (4, "FAILED"),
        (5, "IN_PROGRESS"), (7, "FAILED"), (8, "COMPLETED"), (9, "FAILED"),
    ]
    history = spark.createDataFrame(
        [(1, i, at(i), status, 1, 1, None) for i, status in statuses],
        "job_id long, checkpoint_id long, trigger_ts timestamp, status string, duration_ms long, size_bytes long, failure_reason string",
    )
    columns = ["first_checkpoint_id", "last_checkpoint_id", "length", "started_at", "ended_at"]
    assert rows_of(checkpoints.failure_streaks(history), *columns) == {
        (2, 2, 1, at(2), at(2)), (4, 7, 2, at(4), at(7)), (9, 9, 1, at(9), at(9)),
    }


def test_counter_rates_and_restarts(spark):
    labels = {"b": "2", "a": None}
    samples = spark.createDataFrame(
        [("s", "numRecordsIn", labels, at(s), v) for s, v in [(0, 10.0), (0, 12.0), (10, 32.0), (15, float("nan")), (20, 5.0)]]
        + [("s", "numRestarts", labels, at(s), float(s)) for s in (0, 10)]
        + [("s", "uptime", None, at(s), v) for s, v in [(0, 100.0), (1, 200.0), (2, 50.0), (2, 60.0), (3, 70.0), (4, 10.0)]],
        SAMPLES,
    )
    series = "s:numRecordsIn{a=,b=2}"
    assert rows_of(metrics.counter_rates(samples), "series", "ts", "rate") == {(series, at(10), 2.0), (series, at(20), 0.5)}
    columns = ["series", "samples", "restarts", "max_uptime_ms"]
    assert rows_of(metrics.restarts_from_uptime(samples), *columns) == {("s:uptime{}", 5, 2, 200.0)}


def test_utilization_bands_and_scaling(spark):
    busy = [
        (1, 0, 800), (1, 299, 800),  # on the upper boundary
        (1, 300, 801), (1, 600, 400), (1, 900, 399), (1, 901, None),
        (2, 0, 900), (3, 0, 1000), (4, 0, 1000),
    ]
    samples = spark.createDataFrame(
        [(job, "map", at(s), b) for job, s, b in busy], "job_id long, vertex string, ts timestamp, busy_ms_per_s int"
    )
    columns = ["job_id", "window_start", "samples", "utilization", "band"]
    assert rows_of(utilization.utilization_bands(samples), *columns) == {
        (1, at(0), 2, 0.8, "ok"), (1, at(300), 1, 0.801, "high"), (1, at(600), 1, 0.4, "ok"), (1, at(900), 1, 0.399, "low"),
        (2, at(0), 1, 0.9, "high"), (3, at(0), 1, 1.0, "high"), (4, at(0), 1, 1.0, "high"),
    }
    jobs = spark.createDataFrame([(1, 12), (2, 2), (3, 30)], "job_id long, parallelism int")
    assert rows_of(utilization.scaling_recommendation(samples, jobs), "job_id", "window_start", "parallelism", "recommended") == {
        (1, at(0), 12, 12), (1, at(300), 12, 17), (1, at(600), 12, 12), (1, at(900), 12, 8),
        (2, at(0), 2, 3),  # 2 x 900 / 600 is 3 exactly
        (3, at(0), 30, 36),  # at most 36; job 4 is unknown
    }
