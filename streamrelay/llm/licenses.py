"""Licence notices in documents, found by matching their words against known notices.

All notices form one generalised suffix automaton over words.  A text is streamed
through it once, which gives at each word the longest run of words ending there that
any notice contains (its matching statistics).  Matches that follow each other in the
same notice are chained, so a notice is still recognised when a name, a year or a line
break interrupts it, and it is reported where enough of it is covered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamrelay.llm.spans import LOWER, WORD_BYTES, Vocabulary, chunks, prefix_sums, window_hash

# Phrases that name a licence wherever they stand, with the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice by its words.  Those in ``needs`` decide which licence it is, so they must be there;
    those in ``bars`` make it another licence where they interrupt it."""

    label: str
    text: str
    needs: str = ""
    bars: str = ""


_GPL = "it under the terms of the gnu {family} public license as published by the free software foundation either version {version} of the license or at your option any later version"

# Opening sentences of common licence notices.
NOTICES = [
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        needs="without restriction",
    ),
    Notice(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license",
        needs="apache 2",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        needs="permitted",
        bars="not",
    ),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", needs="mozilla 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", needs="lesser", bars="affero"),
    *[
        notice
        for version in "123"
        for notice in (
            Notice(f"gpl-{version}", f"licensed under the gnu general public license version {version}", needs=version, bars="affero lesser library"),
            Notice(f"gpl-{version}", _GPL.format(family="general", version=version), needs=version, bars="affero lesser library"),
        )
    ],
    Notice("lgpl", _GPL.format(family="lesser general", version="3"), needs="lesser", bars="affero"),
    Notice("agpl-3", _GPL.format(family="affero general", version="3"), needs="affero 3"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", needs="affero 3"),
    *[
        Notice(label, form.format(terms=terms), needs=terms, bars="noncommercial non no noderivatives noderivs sharealike share")
        for label, terms in [
            ("cc-by", "attribution"),
            ("cc-by-sa", "attribution sharealike"),
            ("cc-by-nd", "attribution noderivatives"),
            ("cc-by-nc", "attribution noncommercial"),
            ("cc-by-nc-sa", "attribution noncommercial sharealike"),
            ("cc-by-nc-nd", "attribution noncommercial noderivatives"),
        ]
        for form in (
            "licensed under a creative commons {terms} 4 0 international license",
            "licensed under a creative commons {terms} 3 0 unported license",
            "creative commons {terms} 4 0 international public license",
        )
    ],
]

MIN_MATCH = 3  # words of the shortest match that counts towards a notice
MAX_GAP = 12  # words that may stand between two matches of one notice
MIN_COVERED = 0.8  # share of a notice's words that its matches must cover


@dataclass
class State:
    length: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)  # (notice, position of the last word)


class Automaton:
    """A generalised suffix automaton: its paths are exactly the word runs of the given sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0, -1)]
        for n, words in enumerate(sequences):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.add((n, i))
        for s in sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length):
            self.states[self.states[s].link].ends |= self.states[s].ends
        self.states[0].ends = set()

    def _split(self, parent: int, word: int) -> int:
        """The state of parent's longest run followed by ``word``, split off where longer runs share its state."""
        states, target = self.states, self.states[parent].next[word]
        if states[target].length == states[parent].length + 1:
            return target
        states.append(State(states[parent].length + 1, states[target].link, dict(states[target].next)))
        states[target].link = own = len(states) - 1
        while parent >= 0 and states[parent].next.get(word) == target:
            states[parent].next[word] = own
            parent = states[parent].link
        return own

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            return self._split(last, word)
        states.append(State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            states[new].link = self._split(at, word)
        return new

    def statistics(self, words: list[int]):
        """For each word: the state and length of the longest known run that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].next:
                state, length = self.states[state].next[word], length + 1
            yield state, length


class Scanner:
    """Matches texts against phrases (found whole) and notices (found by coverage)."""

    def __init__(self, phrases: dict[str, str], notices: list[Notice]):
        texts = [*phrases, *[n.text for n in notices]]
        self.labels = [*phrases.values(), *[n.label for n in notices]]
        self.n_phrases = len(phrases)
        words = sorted({w for t in [*texts, *[n.bars for n in notices]] for w in t.split()})
        number = {w: i for i, w in enumerate(words)}
        sequences = [[number[w] for w in t.split()] for t in texts]
        # A word that the notice has itself does not bar it.
        self.bars = [set()] * len(phrases) + [{number[w] for w in n.bars.split()} - {number[w] for w in n.text.split()} for n in notices]
        self.needs = [[]] * len(phrases) + [[i for i, w in enumerate(n.text.split()) if w in n.needs.split()] for n in notices]
        self.lengths = [len(s) for s in sequences]
        self.automaton = Automaton(sequences)
        self.closing = [self._closed_by(s) for s in range(len(self.automaton.states))]
        self.reach = self._reach()
        self.vocabulary = Vocabulary([w.encode() for w in words])
        self.shortest = min(self.lengths)

    def runs(self, numbers: np.ndarray, bounds: np.ndarray):
        """(text, first word, last word + 1) of each run of vocabulary words long enough to matter."""
        known = np.r_[False, numbers >= 0, False]
        cut = np.zeros(len(numbers) + 1, bool)
        cut[bounds] = True
        starts = np.flatnonzero(known[1:] & (~known[:-1] | cut))
        ends = np.flatnonzero(known[:-1] & (~known[1:] | cut))
        long = ends - starts >= min(MIN_MATCH, self.shortest)
        return zip(np.searchsorted(bounds, starts[long], "right") - 1, starts[long], ends[long], strict=True)

    def matches(self, numbers: list[int], at: int):
        """Maximal matches (start, end, notice, ends in the notice) and phrase places (start, phrase) of one run of words."""
        places, matches, held = [], [], {}
        for i, (state, length) in enumerate(self.automaton.statistics(numbers), at):
            places += [(i - self.lengths[n] + 1, n) for n in self.closing[state] if self.lengths[n] <= length]
            now = {}
            if length >= MIN_MATCH:
                now = {n: (i + 1 - min(size, length), i + 1, n, stops) for n, (size, stops) in self.reach[state].items()}
            # A match that this word does not extend in its notice is a maximal one.
            matches += [match for n, match in held.items() if n not in now or now[n][0] > match[0]]
            held = now
        return [*matches, *held.values()], places

    def _reach(self) -> list[dict[int, tuple[int, list[int]]]]:
        """For each state and notice: the longest end of the state's run that the notice has, and where it ends there."""
        states = self.automaton.states
        reach: list[dict[int, tuple[int, list[int]]]] = [{} for _ in states]
        for s in sorted(range(1, len(states)), key=lambda s: states[s].length):
            reach[s] = dict(reach[states[s].link])
            if states[s].length >= MIN_MATCH:
                for n in {n for n, _ in states[s].ends}:
                    reach[s][n] = (states[s].length, [last + 1 for m, last in states[s].ends if m == n])
        return reach

    def _closed_by(self, state: int) -> set[int]:
        """The phrases that end wherever the state's longest run does."""
        found: set[int] = set()
        while state > 0:
            own = self.automaton.states[state]
            found |= {n for n, last in own.ends if n < self.n_phrases and last + 1 == self.lengths[n] <= own.length}
            state = own.link
        return found

    def _complete(self, n: int, start: int, stop: int) -> bool:
        """Whether no deciding word of a notice lies from ``start`` up to ``stop``, so that these words may be missing."""
        return not any(start <= place < stop for place in self.needs[n])

    def _barred(self, n: int, words: list[int]) -> bool:
        return not self.bars[n].isdisjoint(words)

    def covered(self, matches: list[tuple[int, int, int, list[int]]], numbers: list[int]) -> dict[int, tuple[float, int, int]]:
        """The largest share of each notice that one chain of matches covers, and the chain's first word and end.

        Each match may start a chain or go on with any chain near enough, at each of its places in the notice.
        A chain must hold the notice's deciding words, and no word that makes it another licence may stand
        between its matches or where it breaks off.  ``numbers`` has the text's words.
        """
        best: dict[int, tuple[float, int, int]] = {}
        # By notice, then by end in the notice and in the text: most words covered, and minus the chain's first word.
        chains: dict[int, dict[tuple[int, int], tuple[int, int]]] = {}
        for start, end, n, stops in matches:
            near = {k: v for k, v in chains.get(n, {}).items() if start - k[1] <= MAX_GAP}
            own = {}
            for stop in stops:
                begin = stop - (end - start)
                chained = [
                    (words + min(end - max(start, text_end), stop - notice_end), first)
                    for (notice_end, text_end), (words, first) in near.items()
                    if notice_end < stop and text_end < end and self._complete(n, notice_end, begin)
                    and not self._barred(n, numbers[text_end:start])
                ]
                if self._complete(n, 0, begin) and not (begin and self._barred(n, numbers[max(start - 1, 0) : start])):
                    chained.append((end - start, -start))
                if chained:
                    own[stop, end] = max(chained)
            chains[n] = near | own
            for (stop, _), (words, first) in own.items():
                whole = stop == self.lengths[n] or not self._barred(n, numbers[end : end + 1])
                if whole and self._complete(n, stop, self.lengths[n]) and words / self.lengths[n] > best.get(n, (0.0,))[0]:
                    best[n] = (words / self.lengths[n], -first, end)
        return best

    def scan(self, texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in chunks(texts):
            chunk.data = LOWER[chunk.data]
            starts, ends, bounds = chunk.words(WORD_BYTES)
            numbers = self.vocabulary.numbers(window_hash(prefix_sums(chunk.data), starts, ends))
            found: dict[int, tuple[list, list]] = {}
            for text, start, end in self.runs(numbers, bounds):
                matches, places = self.matches(numbers[start:end].tolist(), int(start - bounds[text]))
                own = found.setdefault(int(text), ([], []))
                own[0].extend(matches)
                own[1].extend(places)
            for text, n_words in enumerate(np.diff(bounds).tolist()):
                matches, places = found.get(text, ([], []))
                shares = self.covered(matches, numbers[bounds[text] : bounds[text + 1]].tolist() if matches else [])
                names = {self.labels[n] for _, n in places}
                spans = sorted((first, end, self.labels[n]) for n, (share, first, end) in shares.items() if share >= MIN_COVERED)
                notices = {label for _, _, label in spans}
                rows.append(
                    {
                        "n_words": n_words,
                        "places": [{"word": word, "label": self.labels[n]} for word, n in sorted(places)],
                        "spans": [{"word": first, "end": end, "label": label} for first, end, label in spans],
                        "labels": sorted(names | notices),
                        "score": max((share for share, _, _ in shares.values()), default=0.0) if not names else 1.0,
                    }
                )
        return pa.array(rows, SCAN_ARROW)


SCAN_TYPE = (
    "n_words long, places array<struct<word:long, label:string>>, spans array<struct<word:long, end:long, label:string>>, "
    "labels array<string>, score double"
)
SCAN_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
        ("spans", pa.list_(pa.struct([("word", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def license_scan(text: Column, phrases: dict[str, str] | None = None, notices: list[Notice] | None = None) -> Column:
    """A struct for each text: its ``n_words``, the ``places`` of phrases, the ``spans`` of notices, all ``labels`` and a ``score``.

    Each place has its first ``word`` (from 0) and its label; a span also has the ``end`` after its last word.  ``score`` is 1 where a phrase
    stands, else the largest share of a notice that is covered with all its deciding words.  A null text counts as empty: no
    words, places or labels, score 0.  Texts are scanned whole, whatever their length.
    """
    scanner = Scanner(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)

    def scan(texts: pa.Array) -> pa.Array:
        return scanner.scan(texts)

    return F.arrow_udf(scan, SCAN_TYPE)(text)
