"""Training-data jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.llm import decontamination, language, licenses, line_chunks, mixing, quality, repeats, simhash, toxicity, url_filter, warc
from streamrelay.session import work_dir

TOXIC_FROM = 0.3  # score from which a document counts as toxic

# Which pages to keep: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, by its id's checksum."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each capture's payload."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.payloads(warc.read_records(spark, path)).select(
        warc.page_id(F.col("capture_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by their weights takes."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a grammar learned on three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.learn(docs.where(~held_out), table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents: a row for each document and item."""
    docs = table(spark, folder, "documents")
    indexes = decontamination.build_indexes(docs, table(spark, folder, "benchmark"))
    hits = docs.select("doc_id", decontamination.benchmark_hits(F.col("text"), indexes).alias("hits"))
    return hits.select("doc_id", F.inline("hits"))


def line_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the multi-line chunks that stand earlier in the corpus."""
    return line_chunks.drop_repeated_chunks(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by samples from two of three folds."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    samples = language.language_samples(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    scans = table(spark, folder, "documents").select("doc_id", licenses.license_scan(F.col("text")).alias("scan"))
    places, labels = F.col("scan.places"), F.col("scan.labels")
    return scans.select(
        "doc_id",
        "scan.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"),
        F.array_max(places["word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(places["label"])), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "scan.score",
        "scan.spans",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that also stand elsewhere."""
    left = repeats.drop_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the quality verdict of every document."""
    docs = table(spark, folder, "documents")
    trusted = quality.trusted_ids(table(spark, folder, "labels"))
    counts = quality.gram_counts(docs, trusted)
    return docs.select("doc_id", quality.quality(F.col("text"), counts).alias("report")).select("doc_id", "report.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and the rule that decides."""
    rules = url_filter.broadcast_rules(spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    pages = table(spark, folder, "pages").select("page_id", url_filter.host_and_path(F.col("url")).alias("at"))
    judged = url_filter.url_verdict(F.col("at.host"), F.col("at.path"), rules)
    return pages.select("page_id", "at.*", judged.alias("judged")).select("page_id", "host", "path", "judged.*")
