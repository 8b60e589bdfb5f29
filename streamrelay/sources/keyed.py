"""The current value of every key, kept in files while records arrive in any order.

Each micro-batch adds the newest record of every key it holds, deletions included.  A reader takes the newest
record of each key over all batches and leaves out deleted keys, so the order of arrival
does not matter, and a replayed batch only rewrites its own folder.

The batches are merged into a new base whenever they hold as many rows as the last one, so a read
never goes through more than twice the number of keys (plus the last batch), and each row is rewritten a
logarithmic number of times.  Merged folders are left in place for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.sources.versioned import read_if_written

KEY = ["topic", "partition", "key"]
STATE = "topic string, partition int, key binary, value binary, offset long, timestamp timestamp"


def newest(records: DataFrame) -> DataFrame:
    """The record with the largest offset of each key.  Tasks reduce their own records first, so a hot key is no burden."""
    last = F.max_by(F.struct("value", "offset", "timestamp"), "offset")
    return records.groupBy(*KEY).agg(last.alias("last")).select(*KEY, "last.*")


class KeyedStateTable:
    """Newest records by key below ``root``: ``base/version=N`` holds all batches up to N, ``changes/batch_id=N`` one batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.base, self.changes = f"{root.rstrip('/')}/base", f"{root.rstrip('/')}/changes"

    def _merged_to(self, below: int | None = None) -> int:
        """The newest base (before batch ``below``), or -1."""
        versions = read_if_written(self.spark, self.base, f"{STATE}, version long").select("version")
        if below is not None:
            versions = versions.where(F.col("version") < below)
        found = versions.agg(F.max("version")).first()[0]
        return -1 if found is None else found

    def _parts(self, base: int, to: int | None = None) -> tuple[DataFrame, DataFrame]:
        merged = read_if_written(self.spark, f"{self.base}/version={base}", STATE)
        since = read_if_written(self.spark, self.changes, f"{STATE}, batch_id long").where(F.col("batch_id") > base)
        return merged, (since if to is None else since.where(F.col("batch_id") <= to)).drop("batch_id")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Record the newest row per key of a batch, and merge all batches once that pays."""
        newest(records).write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")
        base = self._merged_to(below=batch_id)
        merged, since = self._parts(base, batch_id)
        if since.count() >= max(merged.count(), 1):  # counts come from the files' footers
            newest(merged.unionByName(since)).write.mode("overwrite").parquet(f"{self.base}/version={batch_id}")

    def read(self) -> DataFrame:
        """The newest value of each key that is not deleted."""
        merged, since = self._parts(self._merged_to())
        return newest(merged.unionByName(since)).where("value is not null")
