"""Chunked ordered operators equal plain single-window versions, across chunk edges."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamrelay.operators.sequence import positions, previous_row, running_count, running_max, runs


def _data(spark, n=600, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        order = rnd.sample(range(5000), n // keys)
        for o in order:
            rows.append((k, o, rnd.random() < 0.4, rnd.choice([None, rnd.randint(0, 100)])))
    # A hot key holding most rows.
    for o in range(5000, 5000 + n):
        rows.append((99, o, rnd.random() < 0.6, rnd.randint(0, 100)))
    return spark.createDataFrame(rows, "k int, o int, f boolean, v int")


def test_positions_and_runs(spark):
    df = _data(spark)
    chunk = F.floor(F.col("o") / 37)
    got = {(r.k, r.o): (r._pos, r._flag_pos if r.f else None) for r in positions(df, ["k"], ["o"], chunk, "f").collect()}
    rows = sorted((r.k, r.o, r.f) for r in df.collect())
    pos, fpos, want = {}, {}, {}
    for k, o, f in rows:
        p = pos.get(k, 0)
        pos[k] = p + 1
        fp = None
        if f:
            fp = fpos.get(k, 0)
            fpos[k] = fp + 1
        want[(k, o)] = (p, fp)
    assert got == want
    run_rows = runs(df, ["k"], ["o"], chunk, "f").groupBy("k", "_run").agg(F.min("o"), F.max("o"), F.count("*")).collect()
    w = Window.partitionBy("k").orderBy("o")
    plain = (
        df.withColumn("g", F.row_number().over(w) - F.row_number().over(Window.partitionBy("k", "f").orderBy("o")))
        .where("f").groupBy("k", "g").agg(F.min("o"), F.max("o"), F.count("*")).collect()
    )
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in run_rows) == sorted(tuple(r)[0:1] + tuple(r)[2:] for r in plain)


def test_previous_row_and_running(spark):
    df = _data(spark)
    chunk = F.floor(F.col("o") / 53)
    w = Window.partitionBy("k").orderBy("o")
    plain = {(r.k, r.o): (r.pv, r.rm, r.rmx, r.rc) for r in df.select(
        "k", "o",
        F.lag("v").over(w).alias("pv"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("rm"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rmx"),
        F.sum(F.col("f").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rc"),
    ).collect()}
    prev = {(r.k, r.o): (r._prev.v if r._prev else None) for r in previous_row(df, ["k"], ["o"], chunk, ["v"]).collect()}
    rm = {(r.k, r.o): r._running_max for r in running_max(df, ["k"], ["o"], chunk, "v", inclusive=False).collect()}
    rmx = {(r.k, r.o): r._running_max for r in running_max(df, ["k"], ["o"], chunk, "v").collect()}
    rc = {(r.k, r.o): r._running_count for r in running_count(df.withColumn("w", F.col("f").cast("int")), ["k"], ["o"], chunk, "w").collect()}
    for key, (pv, m, mx, c) in plain.items():
        assert prev[key] == pv
        assert rm[key] == m
        assert rmx[key] == mx
        assert rc[key] == c
