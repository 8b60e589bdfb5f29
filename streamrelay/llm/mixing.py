"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all ways to give documents rates
(expected copies) that meet the targets, the mix takes the one closest to taking each
document once, in relative entropy.  Its rates are exp(tilt * size), with one tilt per
source, capped at the most copies allowed.  The tilts solve a convex dual problem, here by
Newton steps over the sources' size histograms, and rates are then rounded into copies.

Documents of one source and size have one rate, so everything but the final ranks works on a
table of sizes per source, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.session import written

WEIGHTS = (5, 2, 1)  # weights of the sources in order, repeating
SHARE = 1.5  # words the mix takes for each word there is
MAX_COPIES = 2
TOLERANCE = 1e-9  # relative error of a source's expected words at which its tilt is final
RANK_BUCKETS = 1024  # documents of one source and size are ranked in so many parts


def word_count(text: Column) -> Column:
    """Runs of characters other than space and \\t\\n\\v\\f\\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of each ``source`` in ``sizes`` (source, source_size).

    Sources in code point order, null last, have the given weights in turn.  A source stops at
    MAX_COPIES times its words, and what that leaves is shared by weight among the others.

    A source is capped where the common level (words per unit of weight) reaches its own, so with
    sources ordered by their own, the first one that stays open gives the common level.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))))
    table = table.withColumn("cap", F.lit(float(MAX_COPIES)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    open_words = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("level", open_words / open_weight)
    table = table.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap"))
    return table.select("source", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(tilt * size))


def balanced_rates(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """The rate of each (source, size) in ``histogram`` (source, size, n) that meets the sources' targets.

    A Newton step that would leave the interval known to hold a tilt is replaced by its middle.
    """
    scale = F.greatest("source_size", F.lit(1)) / F.col("docs")  # the mean size, so tilts are of order one
    counts = histogram.groupBy("source").agg(F.sum("n").alias("docs"))
    full = F.col("target") >= F.col("source_size") * MAX_COPIES
    state = _by_source(targets, counts).select(
        "source", "target", scale.alias("scale"), full.alias("full"),
        F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(0.0).alias("tilt"),
    )
    state = written(state, "tilts")
    while True:
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("tilt"), x)
        sums = (
            _by_source(histogram, state)
            .groupBy("source")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                F.sum(F.when(rate < MAX_COPIES, F.col("n") * F.col("size") * x * rate)).alias("slope"),
            )
        )
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.nullif("slope", F.lit(0.0))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        met = F.col("full") | (F.abs(gap) <= TOLERANCE * F.greatest("target", F.lit(1.0))) | (high - low < 1e-12)
        state = written(
            _by_source(state, sums).select(
                "source", "target", "scale", "full", low.alias("low"), high.alias("high"),
                F.when(met, F.col("tilt")).otherwise(step).alias("tilt"), met.alias("met"),
            ),
            "tilts",
        )
        if state.where(~F.col("met")).isEmpty():
            break
        state = state.drop("met")
    rate = F.when(F.col("full"), F.lit(float(MAX_COPIES))).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("scale")))
    return _by_source(histogram, state).select("source", "size", "n", rate.alias("rate"))


def _by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Inner join on the source (and more columns), where null is a source like any other."""
    keys = ["source", *more]
    right = right.withColumnsRenamed({k: f"{k}_" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return left.join(right, match).drop(*[f"{k}_" for k in keys])


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: ``size``, ``source``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` are whole copies and ``taken`` the words of them.  Rates are rounded so that among
    documents of similar size the copies keep up with the rates.  What rounding still leaves of a
    source's target is evened out by its longest document, of which the mix then takes a part:
    its ``taken`` is not a multiple of its size.  No row gives more than MAX_COPIES times its size.

    The order that rounding follows comes from hashes of id and text, so reruns agree.  Rows without words, null texts
    included, have size 0 and take part with 0 words; a null source is a source.  Repeated rows count
    each.  Columns other than the three named ones are not read.
    """
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"), order.alias("order"),
    )
    rows = written(rows.withColumn("part", F.pmod("order", F.lit(RANK_BUCKETS))), "sizes")
    parts = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    histogram = written(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "histogram")
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = written(source_targets(sizes), "targets")
    rates = balanced_rates(histogram, targets)

    # Systematic rounding: running sums of the rates' fractions, by size; a whole number passed is a copy more.
    up_to = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")
    passed = F.sum(part * F.col("n")).over(up_to)
    rounded = rates.select("source", "size", "n", whole.alias("whole"), part.alias("part_rate"), passed.alias("passed"))
    earlier = F.lag(F.floor(F.col("passed") + 0.5), 1, 0).over(Window.partitionBy("source").orderBy("size"))
    rounded = rounded.withColumn("extra", F.floor(F.col("passed") + 0.5) - earlier)
    given = F.sum(F.col("size") * (F.col("whole") * F.col("n") + F.col("extra"))).over(Window.partitionBy("source"))
    longest = F.max("size").over(Window.partitionBy("source"))
    rounded = rounded.select("source", "size", "whole", "extra", given.alias("given"), (F.col("size") == longest).alias("longest"))
    rounded = written(_by_source(rounded, targets), "rounded")

    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "id"))
    ranked = _by_source(rows.withColumn("rank", rank), written(offsets, "offsets"), "size", "part")
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("offset"))
    copies = F.col("whole") + F.when(F.col("rank") <= F.col("extra"), 1).otherwise(0)
    left = F.round(F.col("target") - F.col("given"))
    fitted = F.greatest(F.lit(0), F.least(F.col("size") * MAX_COPIES, F.col("size") * F.col("copies") + left))
    taken = F.when(F.col("longest") & (F.col("rank") == 1), fitted).otherwise(F.col("size") * F.col("copies"))
    return (
        _by_source(ranked, rounded, "size")
        .withColumn("copies", copies.cast("long"))
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", taken.cast("long").alias("taken"))
    )
