"""Document quality: plain counting rules, and how much a text reads like trusted ones.

Two multinomial models over hashed n-grams of bytes are counted, one from documents marked
as trusted and one from the whole corpus.  A document's score is the mean log-likelihood
ratio of its n-grams between the two, so length does not matter, and a fixed threshold
decides about every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.sampling import smallest_hashes
from streamrelay.llm.spans import NOT_SPACE, Texts, chunks, mixed, prefix_sums, window_hash

GRAM = 4  # bytes of an n-gram
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MAX_TRUSTED = 20_000  # trusted documents that shape the trusted model
THRESHOLD = -0.2  # log-likelihood ratio per n-gram below which a document is dropped

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _gram_buckets(text: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of bytes, and how many grams lie before each text's start; none spans two texts."""
    data = text.data.astype(np.uint32)
    n = max(len(data) - GRAM + 1, 0)
    grams = np.zeros(n, np.uint32)
    for i in range(GRAM):
        grams |= data[i : i + n] << np.uint32(8 * i)
    whole = np.ones(n + GRAM, bool)
    whole[n:] = False
    for i in range(1, GRAM):
        whole[np.maximum(text.bounds - i, 0)[text.bounds >= i]] = False
    kept = np.flatnonzero(whole)
    buckets = (grams[kept] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return buckets.astype(np.int64), np.searchsorted(kept, text.bounds)


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """The ids of at most MAX_TRUSTED documents labelled 1, chosen by a hash."""
    good = labels.where(F.col(label_col) == 1).select(id_col).dropna().distinct()
    return smallest_hashes(good, id_col, MAX_TRUSTED)


def gram_counts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Counts of n-grams in all documents and in trusted ones: [2, BUCKETS].

    ``trusted`` has the ids of at most MAX_TRUSTED documents, which bounds its broadcast.
    """
    marks = trusted.select(F.col(id_col).alias("id")).distinct().withColumn("mark", F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(F.broadcast(marks), "id", "left").select("text", F.coalesce("mark", F.lit(False)).alias("mark"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            marked, at = np.array(batch.column(1)), 0
            for chunk in chunks(batch.column(0)):
                buckets, bounds = _gram_buckets(chunk)
                own = np.repeat(marked[at : at + len(chunk)], np.diff(bounds))
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[own], minlength=BUCKETS)
                at += len(chunk)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *totals[:, used])], ["bucket", "n", "n_trusted"])

    counted = rows.mapInArrow(count, "bucket long, n long, n_trusted long")
    counted = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    found = np.zeros((2, BUCKETS), np.int64)
    for bucket, n, n_trusted in counted.collect():  # BUCKETS rows at most
        found[:, bucket] = n, n_trusted
    return found


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """log P(gram | trusted) - log P(gram | corpus) for each bucket, smoothed by the corpus model."""
    raw, trusted = counts.astype(np.float64) + [[0.5], [0.0]]
    raw /= raw.sum()
    weight = 0.1 * max(trusted.sum(), 1.0)
    return np.log((trusted + weight * raw) / (trusted.sum() + weight)) - np.log(raw)


@dataclass
class Rules:
    """Counts that the plain rules use."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_repeat_words: np.ndarray


def rule_counts(text: Texts) -> Rules:
    starts, ends, bounds = text.words()
    n_words = np.diff(bounds)
    words = window_hash(prefix_sums(text.data), starts, ends)
    n_repeat = np.zeros(len(text), np.int64)
    if len(words) >= 3:
        owner = np.repeat(np.arange(len(text)), n_words)
        windows = mixed(words[:-2] + mixed(words[1:-1] + mixed(words[2:] + owner[:-2].astype(np.uint64))))
        whole = owner[:-2] == owner[2:]  # windows within one text
        _, which, times = np.unique(windows[whole], return_inverse=True, return_counts=True)
        twice = np.zeros(len(words), bool)
        twice[:-2][whole] = times[which] > 1
        covered = twice.copy()
        covered[1:] |= twice[:-1]
        covered[2:] |= twice[:-2]
        n_repeat = np.bincount(owner[covered], minlength=len(text))
    characters = NOT_SPACE[text.data] & ((text.data & 0xC0) != 0x80)
    return Rules(n_words, text.count_per_text(characters), text.count_per_text(SYMBOLS[text.data]), n_repeat)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in (text or "").encode().split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


REPORT = pa.struct(
    [(x, pa.int64()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("ratio", pa.float64()), ("kept", pa.bool_())]
)
REPORT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, kept boolean"
)


def quality(text: Column, counts: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """A struct for each text with its rule counts, the model's ``ratio`` and the verdict ``kept``.

    ``base_failed`` texts have fewer than 50 words or more than half of their words in repeated
    three-word windows; they are never kept.  The others are kept if ``ratio`` reaches the
    threshold.  Null and empty texts have zero counts, ratio 0 and fail.
    """
    ratios = likelihood_ratios(counts)

    def report(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunks(texts):
            rules = rule_counts(chunk)
            buckets, bounds = _gram_buckets(chunk)
            sums = np.r_[0.0, np.cumsum(ratios[buckets])]
            parts.append((rules, (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)))
        if not parts:
            return pa.array([], REPORT)
        n_words, word_chars, n_symbols, n_repeat = (
            np.concatenate([getattr(rules, x) for rules, _ in parts])
            for x in ("n_words", "word_chars", "n_symbols", "n_repeat_words")
        )
        ratio = np.concatenate([r for _, r in parts])
        dup_lines = np.array([repeated_lines(t.as_py()) for t in texts], np.int64)
        failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
        columns = [n_words, word_chars, n_symbols, dup_lines, n_repeat, failed, ratio, ~failed & (ratio >= threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(REPORT))

    return F.arrow_udf(report, REPORT_TYPE)(text)
