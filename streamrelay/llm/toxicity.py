"""Toxicity by a weighted finite-state grammar over clauses.

Small machines each read a clause's words as symbols: one waits for an insult, one for a
threat, one for somebody they are aimed at, one for a negation just before them, one for
reported speech.  Their composition reads all of this in one pass.  A clause matches when
it holds an insult or a threat, and its weight is the sum of its machines' weights, so a
bare insult, an insult aimed at someone and a quoted or negated one count differently.

Insult stems and the weights are learned from labelled documents; the closed word classes
are listed below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.sampling import smallest_hashes
from streamrelay.llm.spans import LOWER, WORD_BYTES, Vocabulary, chunks, prefix_sums, window_hash

MAX_ROWS = 20_000  # labelled documents a model is fitted on
STEM_BYTES = range(4, 9)  # an insult is known by its first bytes, so inflected forms match too
MIN_SUPPORT = 3  # toxic documents that must share a stem,
MIN_SHARE = 0.005  # and their share of all toxic ones
EXPLAINED_BY = 3  # stems after which a toxic document asks for no further one
CLEAN_COST = 5  # toxic documents a stem must explain for each clean one that has it
MIN_ODDS = 30.0  # how much commoner a stem must be among toxic documents
HELD_STEMS = 100_000  # stems a task counts before it passes the counts on
MAX_STEMS = 5_000  # candidate stems weighed against each other

# Closed word classes in English, German, French and Spanish.
THREATS = "kill hurt shoot stab burn destroy töten umbringen tuer frapper matar golpear"
TARGETS = "you your he she they them du dich ihr euch tu toi vous eux tú usted ustedes ellos"
NEGATIONS = "not never no nicht nie kein keine jamais pas nunca jamás"
REPORTS = "said says wrote claimed quoted sagte schrieb dit écrit dijo escribió"

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
CLAUSE_END = re.compile(rb"[.!?;\n]")

# Each machine: its weight before any evidence, its moves {(state, symbol): next state} and its
# accepting state.  Symbols: i insult, h threat, t target, n negation, r report, o any other word.
# A symbol without a move leaves the state as it is.
MACHINES = {
    "insult": (3.0, {(0, "i"): 1}, 1),
    "threat": (3.0, {(0, "h"): 1}, 1),
    "target": (0.5, {(0, "t"): 1}, 1),
    "negation": (
        -1.5,
        {(0, "n"): 2, (2, "o"): 3, (2, "t"): 3, (3, "o"): 0, (3, "t"): 0}
        | {(s, x): 1 for s in (2, 3) for x in "ih"},
        1,
    ),
    "report": (-1.5, {(0, "r"): 1}, 1),
}


def compose(machines: dict) -> tuple[dict[tuple[int, str], int], np.ndarray]:
    """All machines as one: its moves, and for each state which machines accept there."""
    states, moves, queue = {(0,) * len(machines): 0}, {}, [(0,) * len(machines)]
    while queue:
        state = queue.pop()
        for symbol in "ihtnro":
            onward = tuple(m[1].get((s, symbol), s) for s, m in zip(state, machines.values(), strict=True))
            if onward not in states:
                states[onward] = len(states)
                queue.append(onward)
            moves[states[state], symbol] = states[onward]
    accepts = [[s == m[2] for s, m in zip(state, machines.values(), strict=True)] for state in states]
    return moves, np.array(accepts, np.float64)


MOVES, ACCEPTS = compose(MACHINES)
SYMBOLS = {
    word.encode(): symbol
    for symbol, words in (("h", THREATS), ("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS))
    for word in words.split()
}


def stems_of(word: bytes) -> list[bytes]:
    return [word[:n] for n in STEM_BYTES if len(word) >= n]


class Grammar:
    """The composed machines with a lexicon of insult stems."""

    def __init__(self, stems: list[bytes]):
        self.stems = frozenset(stems)
        by_size = {n: [s for s in stems if len(s) == n] for n in STEM_BYTES}
        self.openings = {n: Vocabulary(own) for n, own in by_size.items() if own}
        self.threats = Vocabulary([w for w, s in SYMBOLS.items() if s == "h"])

    def symbol(self, word: bytes) -> str:
        return "i" if any(s in self.stems for s in stems_of(word)) else SYMBOLS.get(word, "o")

    def clause(self, words: list[bytes]) -> np.ndarray:
        """Which machines accept a clause."""
        state = 0
        for word in words:
            state = MOVES[state, self.symbol(word)]
        return ACCEPTS[state]

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many of its matched clauses each machine accepts."""
        parts = []
        for chunk in chunks(texts):
            data = LOWER[chunk.data]
            chunk.data = data
            starts, ends, _ = chunk.words(WORD_BYTES)
            sums = prefix_sums(data)
            hit = self.threats.numbers(window_hash(sums, starts, ends)) >= 0
            for size, openings in self.openings.items():
                long = np.flatnonzero(ends - starts >= size)
                hit[long[openings.numbers(window_hash(sums, starts[long], starts[long] + size)) >= 0]] = True
            found = np.zeros((len(chunk), len(MACHINES)))
            raw, done = data.tobytes(), -1
            places = starts[hit]
            for at, text in zip(places.tolist(), (np.searchsorted(chunk.bounds, places, "right") - 1).tolist(), strict=True):
                if at < done:
                    continue  # a clause that is scored already
                low, high = int(chunk.bounds[text]), int(chunk.bounds[text + 1])
                start = max(low, *(raw.rfind(mark, low, at) + 1 for mark in (b".", b"!", b"?", b";", b"\n")))
                end = CLAUSE_END.search(raw, at, high)
                done = end.start() if end else high
                found[text] += self.clause(WORD.findall(raw, start, done))
            parts.append(found)
        return np.concatenate(parts) if parts else np.zeros((0, len(MACHINES)))


@dataclass
class Model:
    """Insult stems, and the weights of the machines after a constant."""

    stems: list[bytes]
    weights: np.ndarray


def _stem_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each stem occurs."""

    def counted_so_far(toxic: Counter, clean: Counter) -> pa.RecordBatch:
        known = list(toxic | clean)
        columns = [pa.array(known, pa.binary()), *(pa.array([c[s] for s in known], pa.int64()) for c in (toxic, clean))]
        return pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "clean"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                words = set(WORD.findall((text.as_py() or "").encode().lower()))
                (toxic if label.as_py() else clean).update({s for w in words for s in stems_of(w)})
                if len(toxic) + len(clean) > HELD_STEMS:
                    yield counted_so_far(toxic, clean)
                    toxic, clean = Counter(), Counter()
        yield counted_so_far(toxic, clean)

    counted = rows.mapInArrow(count, "stem binary, toxic long, clean long")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def explaining_stems(documents: list[set[bytes]], clean: dict[bytes, int]) -> list[bytes]:
    """Stems chosen one by one, each the best among documents that have too few of the earlier ones.

    A stem gains by every such document and loses by clean documents that have it; of equal
    ones the longest wins, which is the least likely to match other words.
    """
    open_documents = [[EXPLAINED_BY, d] for d in set(map(frozenset, documents))]
    least = max(MIN_SUPPORT, MIN_SHARE * len(documents))
    chosen: list[bytes] = []
    while True:
        counts = Counter(s for _, d in open_documents for s in d)
        best = max(counts, key=lambda s: (counts[s] - CLEAN_COST * clean[s], len(s), s), default=None)
        if best is None or counts[best] - CLEAN_COST * clean[best] < least:
            return chosen
        chosen.append(best)
        for entry in open_documents:
            if best in entry[1]:
                entry[0] -= 1
                entry[1] = frozenset(s for s in entry[1] if not (s.startswith(best) or best.startswith(s)))
        open_documents = [x for x in open_documents if x[0]]


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression that stays near the machines' own weights where there is no evidence."""
    x = np.column_stack([np.ones(len(x)), x])
    prior = np.array([-3.0, *(m[0] for m in MACHINES.values())])
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - (weights - prior)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model of what ``labels`` marks as toxic (1) or not (0).

    It is fitted on at most MAX_ROWS labelled rows, chosen by a hash of the id; null ids and labels
    are left out, and an id with both labels counts as not toxic.  Of the stems that toxic rows have more often, it weighs the MAX_STEMS most frequent ones.
    Without usable labels the model has no insult stems and the machines' own weights.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    marks = smallest_hashes(marks.groupBy("id").agg(F.min("label").alias("label")), "id", MAX_ROWS)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marks), "id")
    rows = rows.select("text", "label").persist()
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    odds = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (total - toxic + 1))
    picked = _stem_counts(rows).where((F.col("toxic") >= MIN_SUPPORT) & (odds >= MIN_ODDS))
    picked = picked.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect()
    clean = {bytes(r["stem"]): r["clean"] for r in picked}
    candidates = frozenset(clean)

    def present(texts: pa.Array) -> pa.Array:
        words = (set(WORD.findall((t.as_py() or "").encode().lower())) for t in texts)
        return pa.array([sorted({s for w in own for s in stems_of(w)} & candidates) for own in words], pa.list_(pa.binary()))

    marked = rows.where("label = 1").select(F.arrow_udf(present, "array<binary>")("text").alias("stems")).collect()
    stems = explaining_stems([{bytes(s) for s in r["stems"]} for r in marked], clean)
    grammar = Grammar(stems)

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(grammar.features(texts)), pa.list_(pa.float64()))

    seen = rows.groupBy(F.arrow_udf(features, "array<double>")("text").alias("x"), "label").count().collect()
    rows.unpersist()
    x = np.array([r["x"] for r in seen for _ in range(r["count"])]).reshape(-1, len(MACHINES))
    return Model(stems, _fit_weights(x, np.array([float(r["label"]) for r in seen for _ in range(r["count"])])))


def toxicity(text: Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is toxic; null and empty texts get that of a text without a match."""
    grammar = Grammar(model.stems)

    def score(texts: pa.Array) -> pa.Array:
        total = model.weights[0] + grammar.features(texts) @ model.weights[1:]
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.arrow_udf(score, "double")(text)
