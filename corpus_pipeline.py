"""A crawl of documents made into a training mix, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and
``folder`` holds the other tables.  Stages are written out in between, so a lost executor
costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.llm import decontamination, line_chunks, mixing, simhash, toxicity
from streamrelay.llm.queries import TOXIC_FROM, table
from streamrelay.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic.  Null and empty texts stay."""
    model = toxicity.learn(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without chunks of lines that stand earlier in the corpus."""
    return line_chunks.drop_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.  Null and empty texts are one group."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    indexes = decontamination.build_indexes(docs, table(spark, folder, "benchmark"))
    return docs.where(F.size(decontamination.benchmark_hits(F.col("text"), indexes)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: the documents it takes, with how many ``copies`` and how many words (``taken``) of each.

    Documents with one id but different texts or sources are documents of their own.  Equal rows, which the stages before
    leave out, would each get the copies of all.
    """
    keyed = docs.withColumn("mix_key", F.struct("doc_id", "source", F.xxhash64("text").alias("text")))
    mixed = mixing.mix(keyed, "mix_key").where("taken > 0").groupBy("mix_key").agg(
        *[F.sum(c).alias(c) for c in ("copies", "taken")], *[F.first(c).alias(c) for c in ("size", "source_size", "target")]
    )
    return keyed.join(mixed, "mix_key").drop("mix_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
