"""Periodic runs against a version that tries every start and period."""

import random

import numpy as np
import pytest

from streamrelay.llm import periodic


def runs_by_definition(words) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def sequences():
    rng = random.Random(5)
    for size in (0, 1, 5, 6, 7, 33, 90, 400):
        for letters in (1, 2, 3, 50):
            words = [rng.randrange(letters) for _ in range(size)]
            yield words
            for _ in range(3):  # with periodic stretches, some of them next to each other
                at, period, length = rng.randrange(size + 1), rng.randrange(1, 12), rng.randrange(90)
                for i in range(at + period, min(at + length, size)):
                    words[i] = words[i - period]
            yield words


def test_runs_equal_the_definition():
    for words in sequences():
        assert [tuple(r) for r in periodic.find_runs(np.array(words, np.int64)).tolist()] == runs_by_definition(words), words


@pytest.mark.parametrize("back", [False, True])
def test_agreement_of_two_places(back):
    rng = np.random.default_rng(3)
    for words in (rng.integers(0, 2, 500), np.zeros(300, int), np.tile(rng.integers(0, 9, 40), 12), np.repeat(rng.integers(0, 3, 90), 7)):
        a = rng.integers(0, len(words), 300)
        b = rng.integers(0, len(words), 300)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        got = periodic.Grammar(words).agreeing(a, b, back)
        for x, y, n in zip(a, b, got, strict=True):
            want = 0
            if back:
                while x - want > 0 and words[x - want - 1] == words[y - want - 1]:
                    want += 1
            else:
                while y + want < len(words) and words[x + want] == words[y + want]:
                    want += 1
            assert n == want


def test_texts(spark):
    long = " ".join(f"w{i % 700}" for i in range(60_000))
    texts = [
        None, "", " \t\n", "a b c", "x x x x x", "go go go go go go", "say it  again say it again say\nit again say it again now",
        "é é é é é é   end", long, "a a a a a a b b b b b b",
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, runs string")
    got = {r.id: r.found for r in rows.select("id", periodic.periodic_runs(rows.text).alias("found")).collect()}
    runs = {i: [tuple(r) for r in f.runs] for i, f in got.items()}
    assert runs == {
        0: [], 1: [], 2: [], 3: [], 4: [], 5: [(0, 6, 1)], 6: [(0, 12, 3)], 7: [(0, 6, 1)], 8: [(0, 60_000, 700)], 9: [(0, 6, 1), (6, 6, 1)],
    }
    assert [got[i].collapsed for i in (0, 3, 5, 6, 7, 9)] == ["", "a b c", "go", "say it again now", "é   end", "a b"]
    assert got[8].collapsed == " ".join(f"w{i}" for i in range(700)) and got[8].n_words == 60_000
    assert rows.limit(0).select(periodic.periodic_runs(rows.text)).collect() == []
