"""Finding benchmark items in documents, also where they were edited.

Items and documents are compared as passages of a few dozen words in a latent space: a
randomised singular value decomposition of the items' TF-IDF passages.  Passages that are
close there are candidates, and a candidate counts if it holds most of an item's words in
order, its answer included.

Words in order must be there at all, so items of which a text or the place around a
candidate has too few words are left out before each of the two steps.  This loses no hit.

Items of fewer than MIN_WORDS words have no direction to speak of.  They are found as exact phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.spans import LOWER, WORD_BYTES, Vocabulary, chunks, prefix_sums, window_hash

HALF = 12  # words by which passages advance; a passage is two halves
RANK = 256  # dimensions of the latent space
POWER_STEPS = 2
BLOCK_ITEMS = 2_000  # items searched for at once; bounds what every task holds
BLOCK_PASSAGES = 1_000  # passages of a text compared at once
MIN_COSINE = 0.3
MIN_IN_ORDER = 0.6  # share of an item's words that a document must have in order
MIN_ANSWER = 0.5  # and of its answer's words
SURE_IN_ORDER = 0.8  # share from which the answer does not matter
MIN_WORDS = 5  # shorter items count only where they stand word for word

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
HITS = "array<struct<item_id:long, in_order:double, answer:double, first_word:long>>"


@dataclass
class Item:
    item_id: int | None
    words: list[int]
    answer: list[int]  # the words of its last sentence


def _item_words(text: str) -> tuple[list[bytes], list[bytes]]:
    raw = text.encode().lower()
    sentences = [s for s in re.split(rb"[.!?\n]+", raw) if WORD.search(s)]
    return WORD.findall(raw), WORD.findall(sentences[-1]) if sentences else []


def passages(words: np.ndarray) -> list[np.ndarray]:
    """Runs of two halves of HALF words, each starting a half after the one before."""
    return [words[at : at + 2 * HALF] for at in range(0, max(len(words) - HALF, 1), HALF)]


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and how many documents there are."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                chunk.data = LOWER[chunk.data]
                starts, ends, bounds = chunk.words(WORD_BYTES)
                numbers = vocabulary.numbers(window_hash(prefix_sums(chunk.data), starts, ends))
                text = np.repeat(np.arange(len(chunk)), np.diff(bounds))
                seen = np.unique(text[numbers >= 0] * size + numbers[numbers >= 0])
                totals[:size] += np.bincount(seen % size, minlength=size)
                totals[size] += len(chunk)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(totals)], ["word", "n"])

    found = np.zeros(size + 1, np.int64)
    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, n long")
    for word, n in counted.groupBy("word").agg(F.sum("n")).collect():
        found[word] = n
    return found[:size], int(found[size])


def latent_space(rows: DataFrame, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of ``rows`` (words array<long>): [word, dimension].

    A random start is multiplied with the matrix and its transpose in turn.  Rows stay where they are;
    tasks send their part of the product, words by dimensions, which Spark adds up.
    """
    rank = min(rank, len(weights))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(weights), rank)))[0]
    for _ in range(POWER_STEPS):
        start = basis

        def multiply(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            product = np.zeros_like(start)
            for batch in batches:
                for words in batch.column(0):
                    passage = np.array(words.values, np.int64)
                    row = weights[passage] / np.linalg.norm(weights[passage])
                    np.add.at(product, passage, row[:, None] * (row @ start[passage]))
            used = np.flatnonzero(product.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(product[used]), pa.list_(pa.float64()))], ["word", "part"])

        parts = rows.mapInArrow(multiply, "word long, part array<double>").select("word", F.posexplode("part").alias("k", "x"))
        sums = parts.groupBy("word", "k").agg(F.sum("x").alias("x")).groupBy("word").agg(F.sort_array(F.collect_list(F.struct("k", "x"))).alias("row"))
        product = np.zeros_like(start)
        for word, values in sums.select("word", "row.x").collect():
            product[word] = values
        basis = np.linalg.qr(product)[0]
    return basis


class Index:
    """Items in the latent space, ready to be looked for in documents."""

    def __init__(self, items: list[Item], vocabulary: Vocabulary, weights: np.ndarray, basis: np.ndarray):
        self.items, self.vocabulary = items, vocabulary
        # The last vector stands for words of no item.
        self.vectors = np.vstack([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
        own = [(i, self.vectors[p].sum(axis=0)) for i, item in enumerate(items) for p in passages(np.array(item.words))]
        self.owner = np.array([i for i, _ in own])
        self.sizes = np.array([len(item.words) for item in items])
        # For each word, the items that have it, as often as they do.
        self.having = np.repeat(np.arange(len(items)), self.sizes)[np.argsort(np.concatenate([item.words for item in items]), kind="stable")]
        self.having_from = np.r_[0, np.cumsum(np.bincount(np.concatenate([item.words for item in items]), minlength=len(vocabulary)))]
        self.phrases = {i for i, item in enumerate(items) if len(item.words) < MIN_WORDS}
        self.latent = self._unit(np.array([v for _, v in own]))
        self.masks = [self._masks(item.words) for item in items]
        self.answer_masks = [self._masks(item.answer) for item in items]

    @staticmethod
    def _unit(v: np.ndarray) -> np.ndarray:
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    @staticmethod
    def _masks(words: list[int]) -> dict[int, int]:
        masks: dict[int, int] = {}
        for i, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << i
        return masks

    @staticmethod
    def in_order(masks: dict[int, int], size: int, words: list[int]) -> float:
        """The longest common subsequence with an item, as a share of the item (bit-parallel)."""
        full = row = (1 << size) - 1
        for word in words:
            if match := row & masks.get(word, 0):
                row = (row + match | row - match) & full
        return (size - row.bit_count()) / size if size else 1.0

    def possible(self, numbers: np.ndarray) -> np.ndarray:
        """Marks the items of which a text has so many words that it may hold them."""
        words = np.unique(numbers[numbers >= 0])
        starts, ends = self.having_from[words], self.having_from[words + 1]
        sizes = ends - starts
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.having[places], minlength=len(self.items)) / self.sizes >= MIN_IN_ORDER

    def candidates(self, numbers: np.ndarray, possible: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, first word) of a text's passages that are close to one of a possible item's."""
        rows = np.flatnonzero(possible[self.owner])
        known = np.flatnonzero(numbers >= 0)  # other words have no direction
        n_halves = -(-len(numbers) // HALF) if len(rows) else 0
        for start in range(0, n_halves, BLOCK_PASSAGES):
            stop = min(start + BLOCK_PASSAGES, n_halves)
            own = known[slice(*np.searchsorted(known, [start * HALF, (stop + 1) * HALF]))]
            if not len(own):
                continue
            halves, first = np.unique(own // HALF - start, return_index=True)
            sums = np.zeros((stop - start + 1, self.vectors.shape[1]), np.float32)
            sums[halves] = np.add.reduceat(self.vectors[numbers[own]], first)
            near = self._unit(sums[:-1] + sums[1:]) @ self.latent[rows].T >= MIN_COSINE
            for passage, row in zip(*np.nonzero(near), strict=True):
                yield int(self.owner[rows[row]]), (start + int(passage)) * HALF

    def phrase_at(self, i: int, numbers: np.ndarray) -> int:
        """Where a text has all words of an item one after another, or -1."""
        words = self.items[i].words
        places = np.flatnonzero(numbers[: len(numbers) - len(words) + 1] == words[0])
        for nth, word in enumerate(words[1:], 1):
            places = places[numbers[places + nth] == word]
        return int(places[0]) if len(places) else -1

    def hits(self, numbers: np.ndarray) -> list[dict]:
        """The items a text holds, each with its best place."""
        best: dict[int, dict] = {}
        possible = self.possible(numbers)
        for i in self.phrases.intersection(np.flatnonzero(possible).tolist()):
            possible[i] = False
            if (at := self.phrase_at(i, numbers)) >= 0:
                best[i] = {"item_id": self.items[i].item_id, "in_order": 1.0, "answer": 1.0, "first_word": at}
        for i, at in sorted(set(self.candidates(numbers, possible))):
            item = self.items[i]
            size = len(item.words)
            start = max(at - size, 0)
            around = numbers[start : at + 2 * HALF + size].tolist()
            needed = max(MIN_IN_ORDER, best[i]["in_order"] if i in best else 0)
            there = set(around)
            if sum(word in there for word in item.words) / size < needed:
                continue
            share = self.in_order(self.masks[i], size, around)
            if share < MIN_IN_ORDER or share <= best.get(i, {"in_order": 0})["in_order"]:
                continue
            answer = self.in_order(self.answer_masks[i], len(item.answer), around)
            if share >= SURE_IN_ORDER or answer >= MIN_ANSWER:
                best[i] = {"item_id": item.item_id, "in_order": share, "answer": answer, "first_word": start}
        return list(best.values())


def build_indexes(docs: DataFrame, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Index]:
    """Indexes over all items of ``benchmark``, BLOCK_ITEMS to each; word weights come from all of ``docs``.

    Items without a word are left out, as any text holds them.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).dropna(subset=["text"])
    n_blocks = -(-items.count() // BLOCK_ITEMS)
    indexes = []
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(n_blocks)) == block).orderBy("item_id", "text")
        texts = [(r["item_id"], *_item_words(r["text"])) for r in own.collect()]
        texts = [t for t in texts if t[1]]
        if not texts:
            continue
        words = sorted({w for _, own_words, _ in texts for w in own_words})
        number = {w: i for i, w in enumerate(words)}
        vocabulary = Vocabulary(words)
        found = [Item(i, [number[w] for w in own_words], [number[w] for w in answer]) for i, own_words, answer in texts]
        frequency, n_docs = document_frequencies(docs, vocabulary)
        weights = np.log((n_docs + 1) / (frequency + 1)) + 1e-3
        rows = docs.sparkSession.createDataFrame(
            [(p.tolist(),) for item in found for p in passages(np.array(item.words))], "words array<long>"
        )
        basis = latent_space(rows, weights)
        indexes.append(Index(found, vocabulary, weights, basis))
    return indexes


def benchmark_hits(text: Column, indexes: list[Index]) -> Column:
    """The benchmark items that a text holds: an array of ``item_id``, ``in_order``, ``answer`` and ``first_word``.

    ``in_order`` and ``answer`` are the shares of the item's and its answer's words found in order, and
    ``first_word`` is where the search around the passage began.  Null and empty texts hold none.
    """

    def search(index: Index):
        def find(texts: pa.Array) -> pa.Array:
            rows: list[list[dict]] = []
            for chunk in chunks(texts):
                chunk.data = LOWER[chunk.data]
                starts, ends, bounds = chunk.words(WORD_BYTES)
                numbers = index.vocabulary.numbers(window_hash(prefix_sums(chunk.data), starts, ends))
                rows += [index.hits(numbers[a:b]) if b > a else [] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            item = pa.struct([("item_id", pa.int64()), ("in_order", pa.float64()), ("answer", pa.float64()), ("first_word", pa.int64())])
            return pa.array(rows, pa.list_(item))

        return F.arrow_udf(find, HITS)(text)

    return F.concat(F.array().cast(HITS), *[search(index) for index in indexes])
