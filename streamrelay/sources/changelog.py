"""A report kept as a log of changed rows: each micro-batch appends only what it changed.

Batch ``N`` writes its rows to ``batch_id=N`` (a replay of ``N`` rewrites that
folder, through Spark's dynamic partition overwrite); the current report is the
newest row per key across all batches.  Writing costs the rows a batch changed,
not the size of the report, so a long-running stream of window updates stays
cheap; reading is one aggregation over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.sources.versioned import read_if_written


class ChangeLogTable:
    """Log of changed report rows under ``root``, keyed by ``keys``.

    With ``schema``, a report without rows reads as an empty one instead of None.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.keys = keys

    def append(self, changes: DataFrame, batch_id: int) -> None:
        (
            changes.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.root)
        )

    def read(self) -> DataFrame | None:
        """The current report: for each key (NULL is a key value), its row from the latest batch."""
        log = read_if_written(self.spark, self.root)
        if log is None:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
