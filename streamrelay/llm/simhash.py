"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit for each bit that more than half of its word
shingles' hashes set.  Fingerprints within a few bits of each other are linked, and
documents linked directly or through others form a component.

Every pair of fingerprints within the radius is found: the comparison is exact, not a
heuristic.  A code is cut into two parts more than the radius has bits, so two codes within the
radius have at least two parts in common.  For each choice of two parts, codes that share both form a
tile, compared by exclusive-or and bit counts in numpy.  Crowded tiles are split by population
count, and of their pieces only those whose counts differ by the radius or less are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.session import written

TILE_ROWS = 4096
BLOCK_ROWS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: lower() and split() know ASCII only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)), strict=False)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    def of_texts(texts: pa.Array) -> pa.Array:
        codes = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(codes.view(np.int64))

    return F.arrow_udf(of_texts, "long")(text)


def shared_parts(code: Column, radius: int) -> Column:
    """A code's tile keys, an array of (``parts``, ``bits``): two codes within ``radius`` bits have one in common."""
    parts = radius + 2
    ends = [64 * i // parts for i in range(parts + 1)]
    width = [end - start for start, end in zip(ends, ends[1:], strict=False)]
    bits = [F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << w) - 1)) for start, w in zip(ends, width, strict=False)]
    keys = [F.shiftleft(bits[i], width[j]).bitwiseOR(bits[j]) for i, j in combinations(range(parts), 2)]
    return F.array(*[F.struct(F.lit(n).alias("parts"), key.alias("bits")) for n, key in enumerate(keys)])


def spanning_links(left: np.ndarray, right: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as left-right do, one for each node at most."""
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[moved], nodes[label[moved]]
        label = new


def compare_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between codes of two tiles that differ in at most ``radius`` bits."""
    found = []
    for at in range(0, len(a), BLOCK_ROWS):
        i, j = np.nonzero(np.bitwise_count(a[at : at + BLOCK_ROWS, None] ^ b[None, :]) <= radius)
        found.append((i + at, j))
    left, right = (np.concatenate(x) for x in zip(*found, strict=True))
    if not len(left):
        return a[:0], a[:0]
    nodes, where = np.unique(np.concatenate([a[left], b[right]]), return_inverse=True)
    return spanning_links(where[: len(left)], where[len(left) :], nodes)


def near_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``code`` values within ``radius`` bits."""
    key, ones = ["parts", "bits"], F.bit_count("code")
    keyed = codes.select("code", F.inline(shared_parts(F.col("code"), radius)))
    shared = keyed.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    splits = F.ceil(F.col("n") / TILE_ROWS)
    piece = F.when(splits > 1, ones * splits + F.pmod(F.xxhash64("code"), splits)).otherwise(0)
    tiles = (
        keyed.join(shared, key)
        .groupBy(*key, piece.alias("piece"))
        .agg(F.collect_list("code").alias("codes"), F.min(ones).alias("low"), F.max(ones).alias("high"))
    )
    tiles = written(tiles, "tiles")
    near = F.expr(f"a.piece <= b.piece and a.low <= b.high + {radius} and b.low <= a.high + {radius}")
    pairs = tiles.alias("a").join(tiles.alias("b"), key).where(near).select(F.col("a.codes").alias("a"), F.col("b.codes").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                compare_tiles(*(np.array(x.values, np.int64).view(np.uint64) for x in row), radius)
                for row in zip(batch.column(0), batch.column(1), strict=True)
            ]
            if links:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*links, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """For each ``node`` in ``links`` (a, b), the smallest node it is connected with as ``root``.

    Each pass takes the smallest root among a node's neighbours, then that root's own
    root, so chains shorten by half or more.  Passes end when no root changes.
    """
    both = written(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    roots = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("root"))
    while True:
        roots = written(roots, "roots")
        heard = (
            both.join(roots.select(F.col("node").alias("other"), "root"), "other")
            .groupBy("node")
            .agg(F.min("root").alias("low"))
        )
        hooked = roots.join(heard, "node").select("node", F.col("root").alias("was"), F.least("root", "low").alias("via"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("top"))
        moved = written(hooked.join(above, "via").select("node", "was", F.least("via", "top").alias("root")), "hops")
        if moved.where("root <> was").isEmpty():
            return roots
        roots = moved.select("node", "root")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Each row's id with its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own included.  Null and
    empty texts and texts of white space have fingerprint zero and link like any other.
    Repeated rows each give a row.  A null id stays null and names no component; a
    component with null ids only has a null ``component_id``.  Other columns are not read.
    """
    prints = written(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("code")), "prints"
    )
    codes = written(prints.groupBy("code").agg(F.min("id").alias("first")), "codes")
    roots = connected(near_codes(codes, radius)).withColumnRenamed("node", "code")
    rooted = written(codes.join(roots, "code", "left").select("code", "first", F.coalesce("root", "code").alias("root")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(rooted.join(groups, "root").select("code", "component_id"), "named")
    return prints.join(named, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps its smallest id.

    Rows without an id can't be named by a group and stay.  Of rows that repeat an id, one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
