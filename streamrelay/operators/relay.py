"""The relay's per-record transforms, as projections over whole topics.

Decode raw bytes, cut the six-character prefix, encode one-field JSON.  All of it
is built-in expressions, so a relay stage is a single generated projection with
no shuffle and no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.functions.text import (
    BOUNDED_LENGTH,
    PREFIX_LENGTH,
    cut_prefix,
    cut_prefix_bounded,
    decode_utf8,
    relay_json,
)

# Statement of the relay as SQL over the named source table; the bounded variant
# keeps at most 100 characters.
RELAY_SELECT = "SELECT partition, offset, SUBSTRING(value_string, 7) AS value_string FROM {source}"
RELAY_SELECT_BOUNDED = (
    "SELECT partition, offset, SUBSTRING(value_string, 7, 100) AS value_string FROM {source}"
)

LINEAGE = ["partition", "offset"]


def decode_raw(df: DataFrame, column: str = "value_string", keep: list[str] | None = None) -> DataFrame:
    """The whole raw value becomes one UTF-8 string column (bad bytes to U+FFFD)."""
    keep = LINEAGE if keep is None else keep
    return df.select(*keep, decode_utf8(F.col("value")).alias(column))


def project_alias(df: DataFrame, **exprs: Column | str) -> DataFrame:
    """``SELECT expr AS name, ...``; string expressions are SQL."""
    cols = [(F.expr(e) if isinstance(e, str) else e).alias(name) for name, e in exprs.items()]
    return df.select(*cols)


def substring_from(df: DataFrame, column: str = "value_string", start: int = PREFIX_LENGTH + 1) -> DataFrame:
    """Keep ``column`` from code point ``start`` to the end (positional cut)."""
    return df.withColumn(column, cut_prefix(F.col(column), start - 1))


def substring_bounded(
    df: DataFrame, column: str = "value_string", start: int = PREFIX_LENGTH + 1, length: int = BOUNDED_LENGTH
) -> DataFrame:
    """Keep at most ``length`` code points of ``column`` from ``start``."""
    return df.withColumn(column, cut_prefix_bounded(F.col(column), start - 1, length))


def encode_json(df: DataFrame, columns: list[str] | None = None, out: str = "value",
                keep: list[str] | None = None) -> DataFrame:
    """Each row's ``columns`` become one compact JSON object (NULL as null); other
    columns (lineage such as partition and offset, or tags) are kept as they are."""
    columns = columns or ["value_string"]
    keep = [c for c in df.columns if c not in columns] if keep is None else keep
    encoded = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(*keep, encoded.alias(out))


def relay_records(records: DataFrame, bounded: bool = False) -> DataFrame:
    """Source envelope rows to ``partition, offset, value`` sink rows.

    One row per input row; nothing is filtered, merged or deduplicated.
    """
    text = decode_utf8(F.col("value"))
    cut = cut_prefix_bounded(text) if bounded else cut_prefix(text)
    return records.select("partition", "offset", relay_json(cut).alias("value"))


def source_view_name(topic: str) -> str:
    """Name under which a relay projection reads its source: the topic's last
    dotted segment plus ``_source`` (``ingest.readings`` -> ``readings_source``)."""
    return topic.rsplit(".", 1)[-1] + "_source"


DRY_RUN = "job_id long, job_name string, source_topic string, records long, null_values long, output_bytes long, oversize long"


def dry_run(spark, jobs: list[dict], records: DataFrame, limit: int) -> DataFrame:
    """Apply each job's projection SQL to the archive of its source topic and
    measure what it would send: records, NULL outputs, output bytes and outputs
    over ``limit`` bytes.  ``jobs`` holds job_id, job_name, source_topic and
    projection for each job (the job catalogue is configuration-sized).

    Each different projection of a topic is measured once, as a scalar subquery; the
    optimizer merges those over one topic into a single scan.
    """
    if not jobs:
        return spark.createDataFrame([], DRY_RUN)
    measures: dict[tuple[str, str], Column] = {}
    for job in jobs:
        if (job["source_topic"], job["projection"]) in measures:
            continue
        if not job["projection"].lstrip().upper().startswith("SELECT"):
            raise ValueError(f"job {job['job_name']}: a projection must be a SELECT")
        view = source_view_name(job["source_topic"])
        source = records.where(F.col("topic") == job["source_topic"])
        decoded = source.select(decode_utf8(F.col("value")).alias("value_string"))
        decoded.createOrReplaceTempView(view)
        projected = spark.sql(job["projection"])
        encoded = F.to_json(F.struct(*[F.col(c) for c in projected.columns]), {"ignoreNullFields": "false"})
        size = F.octet_length(encoded)
        first = F.col(projected.columns[0])
        measured = projected.agg(
            F.struct(
                F.count(F.lit(1)).alias("records"),
                F.count_if(first.isNull()).cast("long").alias("null_values"),
                F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("output_bytes"),
                F.count_if(size > F.lit(limit)).cast("long").alias("oversize"),
            ).alias("measured")
        )
        measures[job["source_topic"], job["projection"]] = measured.scalar()
    names = {key: f"m{i}" for i, key in enumerate(measures)}
    rows = [
        F.struct(
            F.lit(job["job_id"]).cast("long").alias("job_id"),
            F.lit(job["job_name"]).alias("job_name"),
            F.lit(job["source_topic"]).alias("source_topic"),
            F.col(names[job["source_topic"], job["projection"]]).alias("measured"),
        )
        for job in jobs
    ]
    once = spark.range(1).select(*[measure.alias(names[key]) for key, measure in measures.items()])
    return once.select(F.inline(F.array(*rows))).select("job_id", "job_name", "source_topic", "measured.*")
