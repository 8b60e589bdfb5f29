"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that also occur in a sample
of a language.  The better the language fits, the longer the phrases and the fewer of
them are needed; the language with the fewest phrases per byte wins.  The sample of each
language is held as a suffix automaton, which knows every phrase of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamrelay.llm.spans import LOWER, chunks

SAMPLE_ROWS = 64  # documents sampled per language
SAMPLE_BYTES = 24_000  # bytes of them that make a language's automaton
SEGMENT = 512  # bytes parsed in step with other segments


def _symbols() -> np.ndarray:
    """Bytes as symbols: letters without case, each non-ASCII byte, and one symbol for all the rest."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[128:] = np.arange(27, 155)
    return table[LOWER]


SYMBOLS = _symbols()


def phrase_table(sample: bytes) -> np.ndarray:
    """The suffix automaton of a sample as a table: [state, symbol] -> next state, 0 where the phrase ends.

    States are numbered so that 0 never is a target: every phrase is a path from state 0.
    """
    nexts: list[dict[int, int]] = [{}]
    lengths, links, last = [0], [-1], 0
    for symbol in SYMBOLS[np.frombuffer(sample, np.uint8)].tolist():
        nexts.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        new, at = len(nexts) - 1, last
        while at >= 0 and symbol not in nexts[at]:
            nexts[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = nexts[at][symbol]
            if lengths[target] > lengths[at] + 1:
                nexts.append(dict(nexts[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                clone, old = len(nexts) - 1, target
                links[old] = target = clone
                while at >= 0 and nexts[at].get(symbol) == old:
                    nexts[at][symbol] = clone
                    at = links[at]
            links[new] = target
        last = new
    table = np.zeros((len(nexts), int(SYMBOLS.max()) + 1), np.uint16)
    for state, own in enumerate(nexts):
        table[state, list(own)] = list(own.values())
    return table


def phrase_counts(data: np.ndarray, bounds: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Phrases each text needs in each language: [text, language].

    Texts are cut into segments that are parsed in step, a byte of each at a time.
    """
    sizes = np.diff(bounds)
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    starts = bounds[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    lengths = np.minimum(SEGMENT, bounds[owner + 1] - starts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, owner = starts[order], lengths[order], owner[order]
    symbols = SYMBOLS[data].astype(np.int64)
    width = tables.shape[2]
    counts = np.zeros((len(sizes), len(tables)), np.int64)
    active = np.searchsorted(-lengths, -np.arange(SEGMENT), "left")  # segments longer than i
    for k, table in enumerate(tables):
        flat = table.reshape(-1)
        state, phrases = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for i in range(int(lengths.max(initial=0))):
            n = active[i]
            symbol = symbols[starts[:n] + i]
            onward = flat[state[:n] * width + symbol]
            ended = onward == 0
            phrases[:n] += ended
            state[:n] = np.where(ended, flat[symbol], onward)
        np.add.at(counts[:, k], owner, phrases + 1)
    return counts


def language_samples(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """For each language of ``docs``, the texts of at most SAMPLE_ROWS rows, chosen by a hash, cut to one common size."""
    chosen = F.xxhash64(text_col)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    picks = known.groupBy(lang_col, F.pmod(chosen, F.lit(SAMPLE_ROWS))).agg(F.min(chosen).alias("pick"))
    picks = [r["pick"] for r in picks.collect()]
    # No text gives more than SAMPLE_BYTES, so the rest of a very long one never reaches the driver.
    part = F.substring(text_col, 1, SAMPLE_BYTES).alias("part")
    rows = known.where(chosen.isin(picks)).select(lang_col, part, chosen.alias("pick")).distinct().collect() if picks else []
    samples: dict[str, list[str]] = {}
    for lang, text, _ in sorted(map(tuple, rows)):
        samples.setdefault(str(lang), []).append(text)
    share = {k: SAMPLE_BYTES // len(v) for k, v in samples.items()}
    joined = {}
    for lang, texts in samples.items():
        spare, parts = 0, []
        for text in sorted(texts, key=len):  # what a short text leaves unused goes to the longer ones
            part = text.encode()[: share[lang] + spare]
            spare += share[lang] - len(part)
            parts.append(part)
        joined[lang] = b" ".join(parts)
    size = min((len(s) for s in joined.values() if len(s) >= SAMPLE_BYTES // 4), default=None)
    return {lang: s[:size] for lang, s in joined.items()}


def identify(text: Column, samples: dict[str, bytes], unknown: str = "und") -> Column:
    """A struct for each text: its language ``lang`` and a ``score`` from 0 to 1.

    ``score`` is the share of phrases by which the best language beats the next one, as a
    probability between the two.  Null texts, texts without a letter and all texts when there is no
    sample are ``unknown`` with score 0.  Ties go to the language first in code point order.
    """
    names = sorted(samples)
    tables = [phrase_table(samples[k]) for k in names]
    rows = max((len(t) for t in tables), default=0)
    stacked = np.stack([np.pad(t, ((0, rows - len(t)), (0, 0))) for t in tables]) if tables else None

    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        for chunk in chunks(texts):
            if stacked is None:
                langs += [unknown] * len(chunk)
                scores += [0.0] * len(chunk)
                continue
            counts = phrase_counts(chunk.data, chunk.bounds, stacked)
            ranked = np.sort(counts, axis=1)
            best = np.maximum(ranked[:, 0], 1)
            margin = (ranked[:, 1] - ranked[:, 0]) / best if len(names) > 1 else np.ones(len(best))
            langs += [names[i] for i in counts.argmin(axis=1)]
            scores += (1 / (1 + np.exp(-20 * margin))).tolist()
        known = lettered.to_pylist()
        return pa.StructArray.from_arrays(
            [
                pa.array([x if k else unknown for x, k in zip(langs, known, strict=True)], pa.string()),
                pa.array([x if k else 0.0 for x, k in zip(scores, known, strict=True)], pa.float64()),
            ],
            ["lang", "score"],
        )

    return F.arrow_udf(predict, "lang string, score double")(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
