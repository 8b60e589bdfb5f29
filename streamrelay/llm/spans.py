"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Separators are ASCII in every word pattern used here, so byte positions split a
text exactly where the character pattern does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
CHUNK_BYTES = 1 << 20

# Bytes that are not white space: [^\x20\x09-\x0D]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Letters, digits and non-ASCII characters once lower-cased: [^\x00-\x2F\x3A-\x60\x7B-\x7F]
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``window_hash`` takes the hash of any window."""
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums


def window_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end]; equal windows have equal hashes wherever they stand."""
    _, down = _power_tables(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Texts:
    """Consecutive texts of a column: their bytes end to end; text i is data[bounds[i]:bounds[i+1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and how many words lie before each text's start."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = is_word[self.data]
        first = np.ones(len(self.data) + 1, bool)
        first[1:] = ~inside[:-1]
        first[self.bounds] = True  # a word never crosses into the next text
        starts = np.flatnonzero(inside & first)
        last = np.zeros(len(self.data) + 1, bool)
        last[1:] = inside[:-1] & (first[1:] | ~inside[1:])
        return starts, np.flatnonzero(last), np.searchsorted(starts, self.bounds)

    def count_per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return np.diff(sums[self.bounds])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in order, about ``limit`` bytes at a time; a null is an empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


class Vocabulary:
    """A fixed set of byte strings, looked up by their hashes."""

    LOW = np.uint64((1 << 18) - 1)

    def __init__(self, words: list[bytes]):
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        hashes = window_hash(prefix_sums(np.frombuffer(b"".join(words), np.uint8)), ends - sizes, ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(int(self.LOW) + 1, bool)  # most other words are told by their lowest bits
        self.maybe[hashes & self.LOW] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hashed string in the vocabulary, -1 where it has none."""
        found = np.full(len(hashes), -1)
        some = np.flatnonzero(self.maybe[hashes & self.LOW])
        if len(some):
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self) - 1)
            found[some] = np.where(self.hashes[at] == hashes[some], self.order[at], -1)
        return found
