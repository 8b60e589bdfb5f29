"""Source-to-sink checks: what the relay should have written against what the sink holds.

Texts are compared through their SHA-256 digests, computed where the rows are
read, so shuffles carry 64-character digests instead of payloads of up to
megabytes.

Joins of records with one row per digest write the latter out first.  Adaptive
execution splits a very common text over many tasks only where both sides of a join
come straight from a shuffle, which an aggregation in the same plan prevents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamrelay.functions.text import cut_prefix, cut_prefix_bounded, decode_utf8, is_utf8, relayed_value, sha256_hex
from streamrelay.operators.sequence import CHUNK, runs, with_chunk_partitioning
from streamrelay.session import written

# A NULL text groups under this digest placeholder, which no SHA-256 hex can equal.
NULL_DIGEST = "null"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text, or ``NULL_DIGEST``."""
    return F.coalesce(sha256_hex(text), F.lit(NULL_DIGEST))


def expected_digests(records: DataFrame, topic: str) -> DataFrame:
    """One row per distinct (partition, offset) of ``topic`` with the digest of its relayed text.

    The digest is taken before de-duplication (copies share it), so the
    de-duplicating shuffle carries digests, not payloads.
    """
    digested = records.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", text_digest(relayed_value(F.col("value"))).alias("d")
    )
    return digested.dropDuplicates(["partition", "offset"])


def actual_digests(sink: DataFrame) -> DataFrame:
    """Digest of every sink record's text, decoded like the source."""
    return sink.select("partition", "offset", "timestamp", text_digest(decode_utf8(F.col("value"))).alias("d"))


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per distinct text (by digest): expected and actual counts and a status.

    Counts are aggregated map-side on each side before the join, so a text
    repeated millions of times costs one row per task.
    """
    e = expected.groupBy("d").agg(F.count(F.lit(1)).alias("expected_count"))
    a = actual.groupBy("d").agg(F.count(F.lit(1)).alias("actual_count"))
    joined = e.join(a, "d", "full").fillna(0, ["expected_count", "actual_count"])
    status = (
        F.when(F.col("expected_count") == 0, "unexpected")
        .when(F.col("actual_count") < F.col("expected_count"), "missing")
        .when(F.col("actual_count") > F.col("expected_count"), "duplicated")
        .otherwise("ok")
    )
    return joined.select(
        F.when(F.col("d") != NULL_DIGEST, F.col("d")).alias("value_sha256"),
        F.col("expected_count").cast("long").alias("expected_count"),
        F.col("actual_count").cast("long").alias("actual_count"),
        status.alias("status"),
    )


def _first_seen(expected: DataFrame) -> DataFrame:
    """The earliest source timestamp of each text."""
    return written(expected.groupBy("d").agg(F.min("timestamp").alias("_src_ts")), "first-seen")


def relay_latency(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per sink record whose text was expected: ms from the earliest source record
    with that text to the sink record."""
    joined = actual.join(_first_seen(expected), "d")
    latency = F.floor((F.unix_micros("timestamp") - F.unix_micros("_src_ts")) / F.lit(1000)).cast("long")
    return joined.select("partition", "offset", latency.alias("latency_ms"))


def unrelayed_ranges(expected: DataFrame, actual: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Per partition, maximal offset runs of records whose relayed text never reached the sink."""
    seen = written(actual.select("d").distinct().withColumn("_seen", F.lit(True)), "seen")
    flagged = expected.join(seen, "d", "left").withColumn("_missing", F.col("_seen").isNull())
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    # Partitioned once by (partition, chunk); the run windows and their per-chunk
    # counts both read that one exchange.
    staged = with_chunk_partitioning(flagged.select("partition", "offset", "_missing"), ["partition"], chunk)
    ran = runs(staged, ["partition"], ["offset"], CHUNK, "_missing")
    return ran.groupBy("partition", "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records")
    ).drop("_run")


# One JSON object with exactly one member whose value is a string or null, with
# optional JSON white space around every token and nothing after the object.
_WS = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
ONE_MEMBER_OBJECT = f"^{_WS}\\{{{_WS}{_STRING}{_WS}:{_WS}(?:null|{_STRING}){_WS}\\}}{_WS}\\z"


def validate_sink_json(sink: DataFrame, field: str = "value_string", keep_raw: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Flag sink records that are not a JSON object whose only member is ``field``
    holding a string or null; return the parsed string of valid ones, and the columns ``keep`` as they are.

    A regular expression checks the shape (one member, string or null, nothing
    after the object); ``try_parse_json`` then decodes it strictly, so the member
    name is compared after unescaping and escapes such as \\u001f are resolved.
    """
    text = F.col("value").cast("string")
    shaped = F.col("value").isNotNull() & is_utf8(F.col("value")) & text.rlike(ONE_MEMBER_OBJECT)
    # Parse once per row in its own projection; both outputs read the parsed value.
    raw = [F.col("value").alias("raw_value")] if keep_raw else []
    parsed = sink.select("partition", "offset", F.when(shaped, F.try_parse_json(text)).alias("_p"), *raw, *keep)
    schema = F.schema_of_variant(F.col("_p"))
    valid = F.coalesce(schema.isin(f"OBJECT<{field}: STRING>", f"OBJECT<{field}: VOID>"), F.lit(False))
    value = F.when(valid, F.variant_get(F.col("_p"), f"$.{field}", "string"))
    # With ``keep_raw`` the original bytes ride along for records that fail, so a
    # quarantine output can be inspected and replayed.
    raw_out = [F.when(~valid, F.col("raw_value")).alias("raw_value")] if keep_raw else []
    return parsed.select("partition", "offset", valid.alias("valid"), value.cast(T.StringType()).alias(field), *raw_out, *keep)


def relayed_texts(value: Column) -> Column:
    """Digests of the texts that count as a raw source value's relayed text: whole, or cut to the bounded length."""
    text = decode_utf8(value)
    return F.array_distinct(F.array(text_digest(cut_prefix(text)), text_digest(cut_prefix_bounded(text))))


def with_sink_text(sink: DataFrame) -> DataFrame:
    """Sink records with ``d``, the digest of the text each holds; NULL where the value is no valid JSON of the relay."""
    decoded = sink.select("partition", "offset", decode_utf8(F.col("value")).cast("binary").alias("value"), F.struct("*").alias("_record"))
    return validate_sink_json(decoded, keep=["_record"]).select("_record.*", F.when(F.col("valid"), text_digest(F.col("value_string"))).alias("d"))


def replay_blocks(actual: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Runs of sink records, per partition in offset order, whose text was already
    written at a lower offset of the same partition: blocks written again after
    a restart.  ``replayed_from`` is the lowest offset where the block's texts
    first appeared.

    First appearances come from an aggregation per (partition, digest) joined
    back, not from a window over each digest, so a text repeated millions of
    times is spread by the join's skew handling instead of landing in one task.
    """
    first = written(actual.groupBy("partition", "d").agg(F.min("offset").alias("_first")), "first-offsets")
    flagged = actual.join(first, ["partition", "d"]).withColumn("_again", F.col("offset") > F.col("_first"))
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")
    staged = with_chunk_partitioning(flagged.select("partition", "offset", "_first", "_again"), ["partition"], chunk)
    ran = runs(staged, ["partition"], ["offset"], CHUNK, "_again")
    return ran.groupBy("partition", "_run").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("_first").alias("replayed_from"),
    ).drop("_run")


def latency_by_hour(expected: DataFrame, actual: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Relay latency per sink partition and UTC hour of the sink record: matched
    records, mean, approximate p50 and p95, and the largest latency in ms."""
    matched = actual.join(_first_seen(expected), "d").select(
        "partition",
        F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)).cast("long") * F.lit(3_600_000_000)).alias("hour_start"),
        F.floor((F.unix_micros("timestamp") - F.unix_micros("_src_ts")) / F.lit(1000)).cast("long").alias("ms"),
    )
    q = F.percentile_approx("ms", [0.5, 0.95], accuracy)
    out = matched.groupBy("partition", "hour_start").agg(
        F.count(F.lit(1)).alias("records"), F.avg("ms").alias("mean_ms"), q.alias("_q"), F.max("ms").alias("max_ms")
    )
    return out.select("partition", "hour_start", "records", "mean_ms", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), "max_ms")
