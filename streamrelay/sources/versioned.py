"""A table kept as numbered versions: each write adds ``version=N``, readers take the highest.

Writes go through Spark's file commit protocol with dynamic partition overwrite,
so rewriting version N (a replayed micro-batch) replaces only that version and a
failed write leaves no visible rows.  Used for small merged state such as current
consumer positions and the lag stream's partition bounds and latest commits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet files below ``path``.  Where there is no folder or no file yet: an empty
    table of ``schema``, or None if it isn't given.

    Files that are there but cannot be read are an error, never an empty table.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None if schema is None else spark.createDataFrame([], schema)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA" and files.isEmpty():
            return None
        raise


class VersionedTable:
    """Numbered full versions of a small table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str | None = None):
        """With ``schema``, a table without rows reads as an empty one instead of None."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _all(self) -> DataFrame | None:
        return read_if_written(self.spark, self.root)

    def latest_version(self, below: int | None = None) -> int | None:
        df = self._all()
        # The folders tell the versions; their rows need not be read.
        folders = [] if df is None else [re.search(r"/version=(\d+)/[^/]+$", file) for file in df.inputFiles()]
        versions = [int(folder[1]) for folder in folders if folder]
        return max((v for v in versions if below is None or v < below), default=None)

    def read(self, version: int | None = None, below: int | None = None) -> DataFrame | None:
        """Rows of ``version`` (default: the latest, or the latest below ``below``)."""
        v = self.latest_version(below) if version is None else version
        if v is None:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.root}/version={v}")

    def write(self, df: DataFrame, version: int) -> None:
        (
            df.withColumn("version", F.lit(int(version)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(self.root)
        )

    def read_exact(self, version: int) -> DataFrame | None:
        """Rows of one version, found by its folder alone (no scan of other versions)."""
        return read_if_written(self.spark, f"{self.root}/version={version}")
