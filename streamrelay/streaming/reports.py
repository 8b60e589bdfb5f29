"""Reports kept current while their inputs stream in.

Stateful aggregations keep their running totals in Spark's state store (restored
from the checkpoint after a restart, so nothing is counted twice); each
micro-batch logs the rows it changed (``ChangeLogTable``), and the report is the
newest row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamrelay.functions.text import byte_length
from streamrelay.operators.delivery import delivery_report
from streamrelay.operators.metrics import metric_filter
from streamrelay.operators.offsets import KEY, lag_from, positions_from
from streamrelay.operators.utilization import window_load, with_band
from streamrelay.sources.changelog import ChangeLogTable
from streamrelay.sources.keyed import KeyedStateTable
from streamrelay.sources.versioned import VersionedTable


def _log_each_batch(agg: DataFrame, table: ChangeLogTable, checkpoint: str, trigger, finish=None):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(finish(batch) if finish else batch, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def delivery_report_stream(receipts: DataFrame, table: ChangeLogTable, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per-partition delivery report; each micro-batch logs the partitions it changed."""
    return _log_each_batch(delivery_report(receipts), table, checkpoint, trigger)


def utilization_bands_stream(samples: DataFrame, table: ChangeLogTable, checkpoint: str, trigger=None) -> StreamingQuery:
    """Five-minute utilization bands, revised whenever late samples reach a window.

    No watermark: a late sample still updates its window, as the batch report
    would.  Each micro-batch logs only the windows it changed.
    """

    def finish(batch: DataFrame) -> DataFrame:
        return with_band(batch).select("job_id", "vertex", "window_start", "samples", "utilization", "band")

    return _log_each_batch(window_load(samples), table, checkpoint, trigger, finish)


def metric_filter_stream(samples: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the samples the reporter rules keep to a metrics folder."""
    writer = metric_filter(samples).writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def throughput_stream(
    records: DataFrame, path: str, checkpoint: str, seconds: int = 15, delay: str = "4 hours",
    not_after: Column | None = None, trigger=None,
) -> StreamingQuery:
    """Records and bytes per topic in tumbling windows over a stream; a window is
    written once the watermark (``delay`` behind the latest event time) passes
    its end, and records arriving after that are dropped.

    Records stamped after ``not_after`` (an hour from now, unless given) are left to ``misdated_stream``: a single one
    would move the watermark past everything that is still to come."""
    if not_after is None:
        not_after = F.current_timestamp() + F.expr("INTERVAL 1 HOUR")
    records = records.where(F.col("timestamp") <= not_after)
    window = F.window("timestamp", f"{seconds} seconds")
    agg = (
        records.withWatermark("timestamp", delay)
        .groupBy("topic", window.alias("w"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("value"))).cast("long").alias("bytes"))
        .select(
            "topic",
            F.col("w.start").alias("window_start"),
            "records",
            "bytes",
            (F.col("records") / F.lit(float(seconds))).alias("records_per_s"),
            (F.col("bytes") / F.lit(float(seconds))).alias("bytes_per_s"),
        )
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def misdated_stream(records: DataFrame, path: str, checkpoint: str, not_after: Column, trigger=None) -> StreamingQuery:
    """The records that ``throughput_stream`` leaves out for their timestamps."""
    writer = records.where(F.col("timestamp") > not_after).writeStream.format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def consumer_lag_stream(
    records: DataFrame, commits: DataFrame, state_root: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Consumer lag kept current as records and commits arrive on two streams.

    Both streams feed one query (one checkpoint holds both read positions).
    Each micro-batch folds its records into per-partition offset bounds and its
    commits into per-key latest commits, both small versioned tables, and
    writes a new version of the lag table from them.
    """
    spark = records.sparkSession
    bounds_t = VersionedTable(spark, f"{state_root}/bounds")
    latest_t = VersionedTable(spark, f"{state_root}/latest")
    lag_t = VersionedTable(spark, f"{state_root}/lag")
    null_s, null_l, null_t = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    r = records.select(F.lit("r").alias("kind"), null_s.alias("group_id"), "topic", "partition", "offset",
                       null_l.alias("next_offset"), null_t.alias("committed_at"))
    c = commits.select(F.lit("c").alias("kind"), "group_id", "topic", "partition", null_l.alias("offset"),
                       "next_offset", "committed_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_bounds = batch.where(F.col("kind") == "r").groupBy("topic", "partition").agg(
            F.min("offset").alias("lo"), (F.max("offset") + 1).alias("hi")
        )
        prev_bounds = bounds_t.read_exact(batch_id - 1) if batch_id > 0 else None
        if prev_bounds is None:
            prev_bounds = bounds_t.read(below=batch_id)
        if prev_bounds is not None:
            new_bounds = new_bounds.unionByName(prev_bounds.select(*new_bounds.columns)).groupBy("topic", "partition").agg(
                F.min("lo").alias("lo"), F.max("hi").alias("hi")
            )
        new_latest = batch.where(F.col("kind") == "c").select(*KEY, F.struct("committed_at", "next_offset").alias("_c"))
        prev_latest = latest_t.read_exact(batch_id - 1) if batch_id > 0 else None
        if prev_latest is None:
            prev_latest = latest_t.read(below=batch_id)
        if prev_latest is not None:
            new_latest = new_latest.unionByName(
                prev_latest.select(*KEY, F.struct("committed_at", "next_offset").alias("_c"))
            )
        new_latest = new_latest.groupBy(*KEY).agg(F.max("_c").alias("_c")).select(
            *KEY, F.col("_c.committed_at").alias("committed_at"), F.col("_c.next_offset").alias("next_offset")
        )
        bounds_t.write(new_bounds, batch_id)
        latest_t.write(new_latest, batch_id)
        bounds, latest = bounds_t.read_exact(batch_id), latest_t.read_exact(batch_id)
        # Until both streams have delivered rows there is no lag to report.
        if bounds is not None and latest is not None:
            lag_t.write(lag_from(positions_from(latest, bounds)), batch_id)

    writer = r.unionByName(c).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def keyed_state_stream(records: DataFrame, table: KeyedStateTable, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the newest value of every key current; a record with a NULL value deletes its key, one without a key is left out."""
    keyed = records.where("key is not null").select("topic", "partition", "key", "value", "offset", "timestamp")
    writer = keyed.writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def size_guard_stream(records: DataFrame, path: str, checkpoint: str, limit: int | None = None, trigger=None) -> StreamingQuery:
    """Route a record stream by size: ``path/route=accepted`` for records within the
    request limit, ``path/route=quarantine`` for the rest, each with ``size_bytes``.

    One file-sink query writes both routes, so its commit log makes them
    exactly-once together.
    """
    from streamrelay.operators.records import size_guard

    guarded = size_guard(records) if limit is None else size_guard(records, limit)
    routed = guarded.withColumn("route", F.when(F.col("accepted"), "accepted").otherwise("quarantine"))
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
