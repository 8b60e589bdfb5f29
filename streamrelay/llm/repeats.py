"""Removing byte strings of a fixed length that occur more than once.

Every position of a text starts a suffix, and two suffixes that agree through the length
form a repeat.  Suffixes are ordered by most-significant-digit passes that stop at that depth, and
after each pass only groups that still have several members go on:

1. The first digit is an anchor: of all short grams in a suffix's window, the one with the
   smallest hash.  Equal windows have equal anchors at equal places, and neighbouring windows mostly share
   theirs, so this pass orders one row per anchor instead of one per byte.
2. The second digit is the whole stretch of text that an anchor's windows cover.  Where stretches are equal, all
   their windows repeat.
3. What is left are stretches that share an anchor but differ somewhere, as at the ends of a
   copied passage.  Their windows are compared one by one: a task takes whole anchors with few stretches,
   while windows around crowded anchors are counted as rows of their own, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamrelay.llm.spans import mixed, prefix_sums, window_hash
from streamrelay.session import written

LENGTH = 200  # bytes of a string that counts as a repeat
GRAM = 24  # bytes of an anchor
GROUP_BYTES = 1 << 20  # stretches ordered at once
CROWDED = 1_000  # stretches of one anchor from which on no task takes them all
BATCH_WINDOWS = 1 << 18  # windows around crowded anchors compared within a task

# Windows that start side by side are one number, a "run": first start * RUN + number of starts.
# A run has at most as many starts as a window has places for an anchor, so lengths up to RUN work.
RUN = 1 << 10


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in each window of ``width`` values, the first of equal ones.

    Windows are split at multiples of the width; the minimum is that of a block's end and the next one's start.
    """
    n = len(values)
    padded = -(-n // width) * width
    places = np.arange(padded)
    # Rank by value, then place, in one number: values keep their upper bits.
    bits = np.uint64(max(int(padded - 1).bit_length(), 1))
    keys = np.full(padded, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = (values >> bits) << bits
    keys |= places.astype(np.uint64)
    blocks = keys.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_start = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    best = np.minimum(to_end[: n - width + 1], from_start[width - 1 : n])
    return (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text: its hash, the hash of the stretch its windows cover, and its run."""
    at = np.arange(len(data) - GRAM + 1)
    sums = prefix_sums(data)
    grams = window_hash(sums, at, at + GRAM)
    anchors = sliding_argmin(grams, length - GRAM + 1)
    starts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1]
    ends = np.r_[starts[1:], len(anchors)]
    return grams[anchors[starts]], window_hash(sums, starts, ends + length - 1), starts * RUN + (ends - starts)


def _batch(columns: list, names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def first_digits(texts: DataFrame, length: int) -> DataFrame:
    """One row per anchor: ``gram``, ``stretch``, the text's hash and ``run``, and ``proved``.

    Two copies of a text prove that all of it repeats, so a task leaves out further ones.  Likewise two equal
    stretches prove each other and all further ones; those are marked as ``proved`` and get an anchor of
    their own, so that however common a passage is, few rows of it meet in one group.
    """
    names = "gram stretch text_hash n_bytes run proved"

    def batch_of(parts: list) -> pa.RecordBatch:
        columns = [np.concatenate(c).view(np.int64) for c in zip(*parts, strict=True)]
        grams, stretches, texts, _, runs = columns
        order = np.argsort(stretches, kind="stable")
        ordered = stretches[order]
        proved = np.zeros(len(order), bool)
        proved[order[2:]] = ordered[2:] == ordered[:-2]
        own = mixed((texts + runs * 3)[proved].view(np.uint64))
        grams = grams.copy()
        grams[proved] = own.view(np.int64)
        return _batch([grams, *columns[1:], proved], names)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: dict[int, int] = {}
        for batch in batches:
            parts, size = [], 0
            for text in batch.column(0):
                raw = (text.as_py() or "").encode()
                name = xxhash.xxh64_intdigest(raw, 42)
                if len(raw) < length or copies.get(name, 0) > 1:
                    continue
                copies[name] = copies.get(name, 0) + 1
                grams, stretches, runs = anchored_runs(np.frombuffer(raw, np.uint8), length)
                parts.append([grams, stretches, np.full(len(runs), name, np.uint64), np.full(len(runs), len(raw)), runs])
                size += len(runs)
                if size > 1 << 16:
                    yield batch_of(parts)
                    parts, size = [], 0
            if parts:
                yield batch_of(parts)

    return texts.mapInArrow(order, "gram long, stretch long, text_hash long, n_bytes long, run long, proved boolean")


def repeated_windows(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, offset) of the windows that several of the given stretches have."""
    data = np.frombuffer(b"".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches])
    n = sizes - length + 1
    owner = np.repeat(np.arange(len(stretches)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = (np.cumsum(sizes) - sizes)[owner] + offset
    hashes = window_hash(prefix_sums(data), starts, starts + length)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    return owner[twice], offset[twice]


def _joined(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in sorted (owner, offset) pairs a row of neighbours begins, and how many there are."""
    fresh = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1)]) if len(owner) else owner
    return fresh, np.diff(np.r_[fresh, len(owner)])


def _order_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, from stretches that come sorted by anchor."""
    held: dict[tuple, bytes] = {}
    last, size = None, 0

    def found() -> pa.RecordBatch:
        places = list(held)
        owner, offset = repeated_windows(list(held.values()), length)
        fresh, counts = _joined(owner, offset)
        names = np.array([p[:2] for p in places], np.int64)[owner[fresh]]
        starts = np.array([p[2] // RUN for p in places], np.int64)[owner[fresh]] + offset[fresh]
        return _batch([names[:, 0], names[:, 1], starts * RUN + counts], "text_hash n_bytes run")

    for batch in batches:
        for gram, name, n_bytes, run, stretch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if gram != last and size > GROUP_BYTES:
                yield found()
                held, size = {}, 0
            last = gram
            held[name, n_bytes, run] = stretch  # a copy of a text gives the same entry
            size += len(stretch)
    if held:
        yield found()


PIECES = "gram long, text_hash long, n_bytes long, run long, stretch binary, window long, times long"


def _crowded_windows(stretches: list[tuple], length: int) -> pa.RecordBatch:
    """The windows of (gram, text hash, size, run, bytes) as rows of PIECES.

    Windows that several of these stretches have are known to repeat.  Their places are joined to runs with ``times`` 0,
    and one row with ``times`` 2 stands for them all, so that few rows of a common window are left to count.
    """
    grams, names, sizes, runs, pieces = zip(*stretches, strict=True)
    n = np.array([len(p) - length + 1 for p in pieces])
    owner = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = []
    for piece, count in zip(pieces, n, strict=True):
        at = np.arange(count)
        hashes.append(window_hash(prefix_sums(np.frombuffer(piece, np.uint8)), at, at + length))
    windows, gram = np.concatenate(hashes).view(np.int64), np.array(grams, np.int64)[owner]
    order = np.lexsort((windows, gram))
    first = np.r_[True, (np.diff(windows[order]) != 0) | (np.diff(gram[order]) != 0)]
    times = np.diff(np.r_[np.flatnonzero(first), len(order)])
    single = order[first]
    twice = np.sort(order[np.repeat(times, times) > 1])
    fresh, counts = _joined(owner[twice], offset[twice])
    rows = np.r_[single, twice[fresh]]
    starts = np.array(runs, np.int64)[owner[rows]] // RUN + offset[rows]
    found = starts * RUN + np.r_[np.ones(len(single), np.int64), counts]
    times = np.r_[np.minimum(times, 2), np.zeros(len(fresh), np.int64)]
    columns = [gram[rows], np.array(names, np.int64)[owner[rows]], np.array(sizes, np.int64)[owner[rows]], found]
    return _batch([*columns, pa.nulls(len(rows), pa.binary()), windows[rows], times], "gram text_hash n_bytes run stretch window times")


def _cut_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The unsure stretches of texts as rows of PIECES: whole, or as windows where their anchor is crowded."""
    done, crowded, size = set(), [], 0
    for batch in batches:
        for text, name, n_bytes, places in zip(*batch.columns, strict=True):
            if (key := (name.as_py(), n_bytes.as_py())) in done:
                continue
            done.add(key)
            raw = text.as_py().encode()
            few = []
            for p in places.as_py():
                start, count = divmod(p["run"], RUN)
                row = (p["gram"], *key, p["run"], raw[start : start + count + length - 1])
                if p["crowded"]:
                    crowded.append(row)
                    size += count
                else:
                    few.append(row)
            if few:
                none = pa.nulls(len(few), pa.int64())
                yield _batch([*zip(*few, strict=True), none, none], "gram text_hash n_bytes run stretch window times")
            if size > BATCH_WINDOWS:
                yield _crowded_windows(crowded, length)
                crowded, size = [], 0
    if crowded:
        yield _crowded_windows(crowded, length)


def repeated_runs(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """For each distinct text with repeats, by ``text_hash`` and ``n_bytes``: the ``runs`` of windows that repeat.

    However many rows share an anchor, a stretch or a window, they are only counted and joined to their count, which
    Spark can spread over tasks; the joined tables grow with the corpus, so all these joins are merge joins.
    """
    name = ["text_hash", "n_bytes"]
    texts = docs.select(F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    digits = written(first_digits(texts, length), "anchors")
    rest = digits.where("not proved").drop("proved")
    shared = rest.groupBy("gram").agg(F.count("*").alias("n_gram"), (F.min("stretch") != F.max("stretch")).alias("differ"))
    members = written(rest.join(written(shared.where("n_gram > 1"), "shared").hint("merge"), "gram"), "members")
    place = F.struct(*name, "run")
    equal = members.groupBy("gram", "stretch").agg(F.count("*").alias("n_stretch"), F.min(place).alias("first"))
    members = members.join(written(equal, "stretches").hint("merge"), ["gram", "stretch"])
    unsure = F.when(F.col("differ") & (place == F.col("first")), F.struct("gram", "run", (F.col("n_gram") > CROWDED).alias("crowded")))
    members = members.select(*name, F.when(F.col("n_stretch") > 1, F.col("run")).alias("run"), unsure.alias("unsure"))
    proved = digits.where("proved").select(*name, "run", F.lit(None).cast(members.schema["unsure"].dataType).alias("unsure"))
    found = members.unionByName(proved).groupBy(name).agg(F.collect_list("run").alias("runs"), F.collect_set("unsure").alias("unsure"))
    found = written(found, "found")

    named = texts.select("text", F.xxhash64("text").alias("text_hash"), F.octet_length("text").cast("long").alias("n_bytes"))
    unsure = named.join(found.where("size(unsure) > 0").drop("runs"), name).select("text", *name, "unsure")
    pieces = written(unsure.mapInArrow(lambda b: _cut_stretches(b, length), PIECES), "pieces")
    few = pieces.where("times is null").select("gram", *name, "run", "stretch").repartition("gram").sortWithinPartitions("gram")
    windows = few.mapInArrow(lambda b: _order_windows(b, length), "text_hash long, n_bytes long, run long")
    counts = pieces.where("times > 0").groupBy("gram", "window").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    crowded = pieces.where("times = 1").join(written(counts, "windows").hint("merge"), ["gram", "window"])
    runs = found.select(*name, F.explode("runs").alias("run")).unionByName(windows)
    for more in (pieces.where("times = 0"), crowded):
        runs = runs.unionByName(more.select(*name, "run"))
    return written(runs.groupBy(name).agg(F.collect_list("run").alias("runs")), "repeats")


CUT_TYPE = "kept binary, n_bytes long, n_removed long, n_spans long"


def without_runs(text: Column, runs: Column, length: int = LENGTH) -> Column:
    """A text's bytes without those that the windows of ``runs`` cover: ``kept``, ``n_bytes``, ``n_removed``, ``n_spans``."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            raw = (text.as_py() or "").encode()
            if not own.is_valid:
                rows.append((raw, len(raw), 0, 0))
                continue
            starts, counts = np.divmod(np.array(own.values, np.int64), RUN)
            edges = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), n_spans))
        kept, *counts = zip(*rows, strict=True) if rows else ((), (), (), ())
        columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    return F.arrow_udf(cut, CUT_TYPE)(text, runs)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Each row's id with its text's bytes outside all repeats: ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes over it also starts elsewhere, in any text or the same one; copies may
    overlap, and no first copy stays.  Strings are compared by 128 bits of hashes.  A cut may split a character,
    so ``kept`` is binary.  Stretches around an anchor are compared in one task, or counted as rows where there are over
    CROWDED of them, with the same result.  Null texts are empty; texts shorter than ``length`` stay whole.  Repeated
    rows are copies of each other.  Other columns are not read.
    """
    runs = repeated_runs(docs, text_col, length).withColumnsRenamed({"text_hash": "hash", "n_bytes": "size"})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumns({"text_hash": F.xxhash64("text"), "text_size": F.octet_length("text").cast("long")})
    joined = rows.join(runs, (F.col("text_hash") == F.col("hash")) & (F.col("text_size") == F.col("size")), "left")
    return joined.select(F.col("id").alias(id_col), without_runs(F.col("text"), F.col("runs"), length).alias("cut")).select(id_col, "cut.*")
