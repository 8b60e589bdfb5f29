"""Restore lineage against a plain walk, including chains through missing ids and cycles."""

import datetime as dt

import pytest

from streamrelay.operators.checkpoints import restore_lineage


def _walk(rows):
    r = {}
    for job, cid, rf in rows:
        key = (job, cid)
        if rf is not None:
            r[key] = min(r.get(key, rf), rf) if r.get(key) is not None else rf
        else:
            r.setdefault(key, None)
    out = set()
    for (job, cid), first in r.items():
        if first is None:
            continue
        seen, cur, depth = {cid}, cid, 0
        while True:
            nxt = r.get((job, cur)) if (job, cur) in r else None
            if (job, cur) not in r or nxt is None:
                break
            cur, depth = nxt, depth + 1
            if cur in seen:
                break
            seen.add(cur)
        out.add((job, cid, cur, depth))
    return out


def test_restore_lineage(spark):
    ts = dt.datetime(2026, 3, 2)
    # Made-up restore histories for the test.
    rows = [
        (1, 1, None), (1, 2, None), (1, 3, 2), (1, 4, 2), (1, 5, 4), (1, 6, 5), (1, 6, 5), (1, 7, 5),
        (1, 8, 100),  # restored from an id with no row
        (2, 1, 2), (2, 2, 1), (2, 3, 1),  # a cycle
        (3, 1, 1),  # restored from itself
        (3, 2, 1), (3, 2, None), (3, 3, 2), (3, 4, 9), (3, 4, 3),
    ]
    df = spark.createDataFrame(
        [(j, c, ts, "COMPLETED", 1, 1, None, r) for j, c, r in rows],
        "job_id long, checkpoint_id long, trigger_ts timestamp, status string, duration_ms long, size_bytes long, failure_reason string, restored_from long",
    )
    got = {tuple(r) for r in restore_lineage(df).collect()}
    assert got == _walk(rows)


def test_restore_lineage_follows_long_chains_and_circles(spark):
    # Made-up histories: a chain of 12,000 restores, and one of 40 that runs into a circle of 7.
    long = [(1, i, i - 1 if i > 1 else None) for i in range(1, 12_001)]
    circle = [(2, i, i % 7 + 1) for i in range(1, 8)] + [(2, i, i - 1 if i > 8 else 3) for i in range(8, 48)]
    df = spark.createDataFrame(long + circle, "job_id long, checkpoint_id long, restored_from long")
    got = {tuple(r) for r in restore_lineage(df).collect()}
    assert got == {(1, i, 1, i - 1) for i in range(2, 12_001)} | _walk(circle)


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_restore_lineage_on_table(spark, data_root, folder_name):
    from streamrelay.plans.checkpoints import restore_lineage as job
    from streamrelay.sources.tables import read_table

    folder = f"{data_root}/{folder_name}"
    rows = [(r.job_id, r.checkpoint_id, r.restored_from) for r in read_table(spark, folder, "checkpoint_history").collect()]
    got = {tuple(r) for r in job(spark, folder).collect()}
    assert got == _walk(rows)
