"""Ordered computations that stay parallel when one key holds a large share of rows.

A window partitioned only by a business key (a topic partition, a job, a metric
series) sends every row of that key to one task.  These operators split each key
into chunks of its ordering column (``chunk`` must never decrease along the
order), compute within each chunk with a window, and stitch chunks together with
a per-chunk summary that is tiny (one row per chunk).

The summary is aggregated from the operator's input with map-side partial
aggregation, so it costs a scan and a shuffle of one row per chunk and task;
only the chunk windows shuffle whole rows.  ``chunk`` is a column expression,
or the name of a column the input already holds (for input already partitioned
by keys and chunk, which the windows then reuse without another shuffle).

The order columns must be unique within ``keys`` and never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _chunked(df: DataFrame, chunk: Column | str) -> tuple[DataFrame, str]:
    if isinstance(chunk, str):
        return df, chunk
    return df.withColumn(CHUNK, chunk), CHUNK


def _attach(local: DataFrame, summary: DataFrame, keys: list[str], ck: str) -> DataFrame:
    """Join the per-chunk summary back to the rows of each chunk.

    The match is null-safe: an inner equality join would make Spark infer
    not-null filters and push them differently into the two branches, which
    stops it from reusing the input's scan and shuffle for both.
    """
    cols = [*keys, ck]
    renamed = summary.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(cols)],
                             *[c for c in summary.columns if c not in cols])
    cond = None
    for i, c in enumerate(cols):
        term = F.col(c).eqNullSafe(F.col(f"_s{i}"))
        cond = term if cond is None else cond & term
    return local.join(renamed, cond).drop(*[f"_s{i}" for i in range(len(cols))])


def _before(keys: list[str], ck: str):
    """Earlier chunks of the same key, in the small per-chunk summary."""
    return Window.partitionBy(*keys).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)


def with_chunk_partitioning(df: DataFrame, keys: list[str], chunk: Column, dedup: list[str] | None = None) -> DataFrame:
    """Add ``_chunk`` and shuffle once by (keys, chunk); with ``dedup``, drop rows
    repeating (keys, dedup) inside that same shuffle.

    ``chunk`` must be a function of the ``dedup`` columns, so copies of a row
    always share a chunk; the de-duplication then needs no shuffle of its own
    and the chunk windows reuse the partitioning.
    """
    staged = df.withColumn(CHUNK, chunk).repartition(*keys, CHUNK)
    if dedup:
        staged = staged.dropDuplicates([*keys, CHUNK, *dedup])
    return staged


def positions(
    df: DataFrame, keys: list[str], order: list[str], chunk: Column | str, flag: str | None = None
) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row within ``keys`` by ``order``.

    With ``flag`` (a boolean column) also add ``_flag_pos``: for flagged rows,
    the 0-based rank among the flagged rows of the key.
    """
    df, ck = _chunked(df, chunk)
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(w))
    # Counting the (non-NULL) order column keeps it in the summary branch, so both
    # branches read the same columns and Spark can reuse one shuffle for both.
    aggs = [F.count(F.col(order[0])).alias("_n")]
    if flag:
        flag_long = F.col(flag).cast("long")
        local = local.withColumn("_frn", F.sum(flag_long).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        aggs.append(F.sum(flag_long).alias("_fn"))
    summary = df.groupBy(*keys, ck).agg(*aggs)
    cols = [F.coalesce(F.sum("_n").over(_before(keys, ck)), F.lit(0)).alias("_before")]
    if flag:
        cols.append(F.coalesce(F.sum("_fn").over(_before(keys, ck)), F.lit(0)).alias("_fbefore"))
    summary = summary.select(*keys, ck, *cols)
    out = _attach(local, summary, keys, ck).withColumn("_pos", F.col("_before") + F.col("_rn") - 1)
    drop = ["_rn", "_before", ck]
    if flag:
        out = out.withColumn("_flag_pos", F.col("_fbefore") + F.col("_frn") - 1)
        drop += ["_frn", "_fbefore"]
    return out.drop(*drop)


def runs(df: DataFrame, keys: list[str], order: list[str], chunk: Column | str, flag: str) -> DataFrame:
    """Flagged rows with ``_run``: an id shared by each maximal run of consecutive
    flagged rows within ``keys`` (rank of the row minus its rank among flagged rows)."""
    ranked = positions(df, keys, order, chunk, flag)
    return (
        ranked.where(F.col(flag))
        .withColumn("_run", F.col("_pos") - F.col("_flag_pos"))
        .drop("_pos", "_flag_pos")
    )


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], chunk: Column | str, columns: list[str]
) -> DataFrame:
    """Add ``_prev``: a struct of ``columns`` of the previous row within ``keys``
    (NULL for the first row)."""
    df, ck = _chunked(df, chunk)
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    payload = F.struct(*[F.col(c) for c in columns])
    local = df.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(payload).over(w))
    last = df.groupBy(*keys, ck).agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_last"))
    carry = last.select(*keys, ck, F.lag("_last").over(Window.partitionBy(*keys).orderBy(ck)).alias("_carry"))
    out = _attach(local, carry, keys, ck)
    return out.withColumn(
        "_prev", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    ).drop("_rn", "_lag", "_carry", ck)


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | str,
    column: str,
    inclusive: bool = True,
    out: str = "_running_max",
    summary_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: max of ``column`` over the rows before (and with ``inclusive``,
    at) each row within ``keys``; NULL values are skipped.

    A maximum ignores repeated rows, so ``summary_from`` may name the input
    before its de-duplication (with the same keys, ``chunk`` column and
    ``column``): the per-chunk maxima then come straight from the scan.
    """
    df, ck = _chunked(df, chunk)
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = df.withColumn("_local_max", F.max(column).over(w))
    source = df if summary_from is None else _chunked(summary_from, chunk)[0]
    summary = source.groupBy(*keys, ck).agg(F.max(column).alias("_chunk_max"))
    carry = summary.select(*keys, ck, F.max("_chunk_max").over(_before(keys, ck)).alias("_carry"))
    joined = _attach(local, carry, keys, ck)
    return joined.withColumn(out, F.greatest("_local_max", "_carry")).drop("_local_max", "_carry", ck)


def running_sums(df: DataFrame, keys: list[str], order: list[str], chunk: Column | str, columns: dict[str, str]) -> DataFrame:
    """For each numeric column, add the sum over rows up to and including each row, under the name it maps to."""
    df, ck = _chunked(df, chunk)
    w = Window.partitionBy(*keys, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumns({f"_local_{c}": F.sum(c).over(w) for c in columns})
    summary = df.groupBy(*keys, ck).agg(*[F.sum(c).alias(f"_chunk_{c}") for c in columns])
    before = _before(keys, ck)
    carry = summary.select(*keys, ck, *[F.coalesce(F.sum(f"_chunk_{c}").over(before), F.lit(0)).alias(f"_carry_{c}") for c in columns])
    joined = _attach(local, carry, keys, ck).withColumns({out: F.col(f"_local_{c}") + F.col(f"_carry_{c}") for c, out in columns.items()})
    return joined.drop(*[f"_{part}_{c}" for c in columns for part in ("local", "carry")], ck)


def running_count(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    chunk: Column | str,
    column: str,
    out: str = "_running_count",
) -> DataFrame:
    """Add ``out``: sum of the numeric ``column`` over rows up to and including each row."""
    return running_sums(df, keys, order, chunk, {column: out})
