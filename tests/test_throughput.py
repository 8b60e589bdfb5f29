"""Streaming windows and the traffic forecast."""

import datetime as dt


from streamrelay.operators.throughput import throughput_forecast
from streamrelay.plans import archive, live


def test_watermarked_windows_are_complete_batch_windows(spark, sf001):
    streamed = {tuple(r) for r in live.throughput_stream_watermarked(spark, sf001).collect()}
    batch = {tuple(r) for r in archive.throughput_windows(spark, sf001).collect()}
    assert streamed and streamed <= batch


def test_forecast_of_steady_traffic_is_steady(spark):
    start = dt.datetime(2026, 3, 2)
    # Made-up steady traffic: two records of 10 bytes every hour for 14 days.
    rows = [("t", b"0123456789", start + dt.timedelta(hours=h, minutes=m)) for h in range(14 * 24) for m in (5, 35)]
    df = spark.createDataFrame(rows, "topic string, value binary, timestamp timestamp")
    out = throughput_forecast(df, "2026-03-02 00:00:00", "2026-03-16 00:00:00").collect()
    assert len(out) == 24
    assert {round(r.records_forecast, 9) for r in out} == {2.0}
    assert {round(r.bytes_forecast, 9) for r in out} == {20.0}
    assert min(r.hour_start for r in out) == dt.datetime(2026, 3, 16)


def test_forecast_beats_a_flat_mean_on_a_held_out_day(spark, data_root):
    from streamrelay.sources.tables import read_table

    records = read_table(spark, f"{data_root}/sf0.1", "topic_records")
    forecast = throughput_forecast(records, "2026-03-02 00:00:00", "2026-03-15 00:00:00")
    actual = {}
    history = {}
    for r in records.select("topic", "timestamp").collect():
        if dt.datetime(2026, 3, 15) <= r.timestamp < dt.datetime(2026, 3, 16):
            key = (r.topic, r.timestamp.replace(minute=0, second=0, microsecond=0))
            actual[key] = actual.get(key, 0) + 1
        elif dt.datetime(2026, 3, 2) <= r.timestamp < dt.datetime(2026, 3, 15):
            history[r.topic] = history.get(r.topic, 0) + 1
    model_err, flat_err = 0.0, 0.0
    for row in forecast.collect():
        truth = actual.get((row.topic, row.hour_start), 0)
        model_err += abs(row.records_forecast - truth)
        flat_err += abs(history[row.topic] / (13 * 24) - truth)
    assert model_err < flat_err


def test_future_record_does_not_close_windows(spark, scratch):
    """Batches in time order, the first with a record stamped a year ahead: nothing within the delay is lost."""
    from pyspark.sql import functions as F

    from streamrelay.streaming.reports import misdated_stream, throughput_stream
    from streamrelay.streaming.runner import await_drained

    start, schema = dt.datetime(2026, 3, 2), "topic string, value binary, timestamp timestamp"
    for batch in range(4):
        # Made-up traffic: a record a minute, and one that is two hours late in each batch but the first.
        times = [start + dt.timedelta(hours=6 * batch, minutes=m) for m in range(360)]
        times += [start + dt.timedelta(days=400)] if batch == 0 else [times[0] - dt.timedelta(hours=2)]
        rows = [("t", b"x", t) for t in times]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    bound = F.lit(start + dt.timedelta(days=14))
    drain = {"availableNow": True}
    await_drained(throughput_stream(records, f"{scratch}/out", f"{scratch}/cp", not_after=bound, trigger=drain))
    await_drained(misdated_stream(records, f"{scratch}/odd", f"{scratch}/cp-odd", bound, trigger=drain))
    written = spark.read.parquet(f"{scratch}/out").agg(F.sum("records"), F.max("window_start")).first()
    closed = start + dt.timedelta(hours=24, minutes=-1) - dt.timedelta(hours=4)
    assert spark.read.parquet(f"{scratch}/odd").count() == 1
    assert written[0] == 20 * 60 - 1 + 3  # every minute before the watermark, and the late records
    assert written[1] < closed
