"""The table of current values holds for any batches, order, replay and restart."""

import random

import pytest

from streamrelay.operators import checkpoints
from streamrelay.sources.keyed import KeyedStateTable
from streamrelay.sources.tables import ENVELOPE, SCHEMAS
from streamrelay.streaming.reports import keyed_state_stream
from streamrelay.streaming.runner import DRAIN, await_drained
from tests.test_hand_worked import at
from tests.test_streaming import _drop_last_commit


def current(rows):
    newest = {}
    for key, value, topic, partition, offset, stamp, _ in rows:
        if key is not None and offset >= newest.get((topic, partition, key), (0, -1))[1]:
            newest[topic, partition, key] = (value, offset, stamp)
    return {k: v for k, v in newest.items() if v[0] is not None}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restarts(spark, scratch, seed):
    rng = random.Random(seed)
    keys, values = [None, b"", b"a", b"A", b"b"], [None, None, b"", b"x", b"y"]
    rows = [(rng.choice(keys), rng.choice(values), "t", i % 2, i // 2, at(rng.randrange(99)), 0) for i in range(120)]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    table = KeyedStateTable(spark, f"{scratch}/state")
    for i in range(7):
        spark.createDataFrame(rows[i * 20 : i * 20 + 20], ENVELOPE).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in")
        await_drained(keyed_state_stream(stream, table, f"{scratch}/cp", DRAIN))
        if i in (2, 5):
            _drop_last_commit(f"{scratch}/cp")  # the next run repeats the last batch
    got = {(r.topic, r.partition, bytes(r.key)): (r.value, r.offset, r.timestamp) for r in table.read().collect()}
    assert got == current(rows)


def test_no_records(spark, scratch):
    assert KeyedStateTable(spark, f"{scratch}/state").read().collect() == []


def test_restart_exposure(spark):
    # Job 1 restarts twice with overlapping spans, job 2 reads the same topic, job 3 another; job 4 is unknown.
    history = [
        (1, 10, 100, None), (1, 10, 90, None), (1, 11, 200, 10), (1, 12, 150, 10), (1, 13, 9000, 11), (1, 14, 9000, 11),
        (2, 5, 0, None), (2, 6, 8000, 5), (3, 1, 0, None), (3, 2, 50, 1), (4, 1, 0, None), (4, 2, 50, 1), (2, 7, 60, 99), (2, 8, 10, 6),
    ]
    history = spark.createDataFrame([(j, c, at(t), "FAILED", None, None, None, r) for j, c, t, r in history] * 2, SCHEMAS["checkpoint_history"])
    jobs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "job_id long, source_topic string")
    records = [(0, 90, b"12345"), (1, 149, None), (2, 150, b"1"), (3, 200, b"22"), (4, 7999, b"333"), (5, 8000, b"4444"), (6, 9000, b"5")]
    records = spark.createDataFrame([(None, v, "a", 0, o, at(t), 0) for o, t, v in records] * 2, ENVELOPE)
    got = {tuple(r) for r in checkpoints.restart_exposure(history, jobs, records).collect()}
    assert got == {
        (1, 10, at(90), at(150), 2, 5),
        (1, 11, at(200), at(9000), 3, 9),
        (2, 5, at(0), at(8000), 5, 11),
        (2, 6, at(8000), at(10), 0, 0),  # went on before its checkpoint: the clock was set back
        (3, 1, at(0), at(50), 0, 0),
    }
