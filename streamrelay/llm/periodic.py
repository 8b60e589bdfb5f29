"""Stretches of a text that repeat the same few words again and again.

A run is a stretch of consecutive words with a smallest period q (words q apart are equal)
that holds at least MIN_PERIODS periods and that no neighbouring word extends.  Such
stretches come from loops in generated text, broken scrapers and keyword stuffing.

A run of period q agrees with itself, q words on, over at least MIN_PERIODS - 1 periods.  So
for each q it is enough to look at every (MIN_PERIODS - 1) * q-th word: over all q this grid
has n log n points.  From a point that fits, the run is extended both ways by a grammar of the
text, made by recompression: in turn, blocks of equal symbols and pairs of neighbours become
new symbols, until few are left.  Equal stretches get equal symbols but for their edges, so
two places are compared in steps that grow with the levels and shrink again near the end.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamrelay.llm.spans import chunks, mixed

MIN_PERIODS = 4
MIN_WORDS = 6
TOP = 32  # symbols from which a level is not compressed further
GRID_POINTS = 1 << 20  # grid points looked at together; bounds memory, not what is found

RUNS = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"
RUNS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


class Grammar:
    """A run-length grammar of a sequence of numbers from 0, as levels of ever fewer symbols.

    Symbols of a level are equal exactly if they stand for equal stretches.  ``up`` leads from a
    symbol to the one of the next level that starts with it (-1: none does), ``down`` back.
    """

    def __init__(self, sequence: np.ndarray):
        self.symbols: list[np.ndarray] = []
        self.up: list[np.ndarray] = []
        self.down: list[np.ndarray] = []
        self.blocks: list[bool] = []
        symbols, turn = sequence.astype(np.int64), 0
        while len(symbols) > TOP:
            if (equal := symbols[1:] == symbols[:-1]).any():
                heads = np.flatnonzero(np.r_[True, ~equal])
                sizes = np.diff(np.r_[heads, len(symbols)])
                names = symbols[heads] * (sizes.max() + 1) + sizes
            else:
                second = self._second_of_pair(symbols, turn)
                turn += 1
                heads = np.flatnonzero(~second)
                paired = np.r_[second, False][heads + 1]
                names = symbols[heads]
                names[paired] = (names[paired] + 1) * (symbols.max() + 1) + symbols[heads[paired] + 1]
            self._add(symbols)
            up = np.full(len(symbols) + 1, -1, np.int32)
            up[heads], up[-1] = np.arange(len(heads)), len(heads)
            self.up.append(up)
            self.down.append(np.r_[heads, len(symbols)].astype(np.int32))
            self.blocks.append(bool(equal.any()))
            symbols = np.unique(names, return_inverse=True)[1]
        self._add(symbols)

    def _add(self, symbols: np.ndarray) -> None:
        # The last entry equals no symbol; it also stands before the first one, at -1.
        self.symbols.append(np.r_[symbols, -1].astype(np.int32))

    @staticmethod
    def _second_of_pair(symbols: np.ndarray, turn: int) -> np.ndarray:
        """Marks the second symbol of each pair: symbols are split in two halves, and a pair is one of each in turn."""
        half = (mixed(np.arange(symbols.max() + 1, dtype=np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)[symbols]
        there, back = half[1:] & ~half[:-1], ~half[1:] & half[:-1]
        return np.r_[False, there if there.sum() >= back.sum() else back]

    def _steps(self, level: int, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many symbols agree at least from a and b on (or before them): a block counts as a whole, 0 if none does."""
        symbols = self.symbols[level]
        equal = symbols[a - back] == symbols[b - back]
        steps = equal.astype(np.int32)
        if level < len(self.blocks) and self.blocks[level] and equal.any():
            edges, x, y = self.down[level], a[equal], b[equal]
            if back:
                left = [at - edges[np.searchsorted(edges, at) - 1] for at in (x, y)]
            else:
                left = [edges[np.searchsorted(edges, at, "right")] - at for at in (x, y)]
            steps[equal] = np.minimum(*left)
        return steps

    def agreeing(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many numbers of the sequence agree from places a and b on, or with ``back`` before them; a < b."""
        first, sign = a, -1 if back else 1
        a, b = a.astype(np.int32), b.astype(np.int32)
        reached = np.full(len(a), len(self.up))  # the level on which each pair of places first differs
        going = np.arange(len(a))
        for level, up in enumerate(self.up):
            inside = going
            while len(inside := inside[(up[a[inside]] < 0) | (up[b[inside]] < 0)]):
                steps = self._steps(level, a[inside], b[inside], back)
                a[inside] += sign * steps
                b[inside] += sign * steps
                reached[inside[steps == 0]] = level
                inside = inside[steps > 0]
            going = going[reached[going] > level]
            a[going], b[going] = up[a[going]], up[b[going]]
        for level in range(len(self.up), -1, -1):
            own = inside = np.flatnonzero(reached >= level)
            while len(inside):
                steps = self._steps(level, a[inside], b[inside], back)
                a[inside] += sign * steps
                b[inside] += sign * steps
                inside = inside[steps > 0]
            if level:
                a[own], b[own] = self.down[level - 1][a[own]], self.down[level - 1][b[own]]
        return np.abs(a - first)


def grid(n: int, longest: int):
    """(places, periods) of all grid points of a sequence of ``n`` words whose texts have at most ``longest``, in parts."""
    periods = np.arange(1, longest // MIN_PERIODS + 1)
    counts = np.maximum(-(-(n - periods) // ((MIN_PERIODS - 1) * periods)), 0)
    parts = np.cumsum(counts) // GRID_POINTS
    for part in np.unique(parts):
        own = parts == part
        period, count = periods[own], counts[own]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        period = np.repeat(period, count)
        yield nth * (MIN_PERIODS - 1) * period, period


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of numbers, as rows (start, length, period) by start and period.

    Texts may stand behind each other if a number that occurs once follows each; ``longest`` is then the
    largest number of words of one text.
    """
    found = [np.zeros((0, 3), np.int64)]
    grammar = None
    for place, period in grid(len(words), len(words) if longest is None else longest):
        fits = words[place] == words[place + period]
        place, period = place[fits], period[fits]
        if not len(place):
            continue
        grammar = grammar or Grammar(words)
        before = grammar.agreeing(place, place + period, back=True)
        length = before + grammar.agreeing(place, place + period) + period
        long = length >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
        found.append(np.stack([place - before, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)  # several points may lie in one run
    # A run also fits multiples of its period; they give the same stretch, and the smallest comes first.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for chunk in chunks(texts):
        words = [chunk.data[a:b].tobytes().split() for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True)]
        numbers: dict[bytes | int, int] = {}
        flat = np.array([numbers.setdefault(w, len(numbers)) for i, own in enumerate(words) for w in (*own, i)], np.int64)
        sizes = np.array([len(own) for own in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        runs = find_runs(flat, int(sizes.max()))
        # Only a run's first period stays.
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        own_runs = np.searchsorted(runs[:, 0], [*starts, len(flat)])
        for i, (own, start) in enumerate(zip(words, starts.tolist(), strict=True)):
            mine = runs[own_runs[i] : own_runs[i + 1]] - [start, 0, 0]
            left = compress(own, kept[start : start + len(own)].tolist()) if len(mine) else own
            rows.append(
                {
                    "n_words": len(own),
                    "runs": [{"start": s, "length": n, "period": q} for s, n, q in mine.tolist()],
                    "collapsed": b" ".join(left).decode("utf-8", "replace"),
                }
            )
    return pa.array(rows, RUNS_ARROW)


def periodic_runs(text: Column) -> Column:
    """A struct for each text: ``n_words``, its ``runs`` and the text ``collapsed`` to the first period of each run.

    Words are what white space separates, compared byte for byte and numbered from 0.  A run has its
    ``start``, ``length`` and smallest ``period`` in words; runs are ordered by start, then period, and may
    overlap.  A word that any run repeats is left out of ``collapsed``; the words that stay are joined by single
    spaces.  Null and empty texts have no words, no runs and an empty ``collapsed``.  Texts are searched
    whole; a task holds about 100 bytes for each word of a text.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts)

    return F.arrow_udf(scan, RUNS)(text)
