"""Near-duplicates, repeated lines and repeated bytes against brute force on small made-up corpora."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from streamrelay.llm import line_chunks, repeats, simhash

SCHEMA = "doc_id long, text string, removed string, id string"  # extra columns with names that jobs use inside


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(40, 160))) for _ in range(25)]
    edited = [b.replace(" w1", " v1", 1) for b in base]
    odd = [None, "", "  \n\t ", "one", "ONE", "é ü ß " * 40, "ab" * 400, "lorem " * 20_000]
    return list(enumerate([*base, *edited, *base[:5], *odd]))


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, radius):
    root = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            low = min(root[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= radius)
            if low < root[i]:
                root[i], changed = low, True
    return root


def test_near_duplicates_match_brute_force(spark, texts):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(corpus(spark, texts)).collect()}
    codes = {i: brute_fingerprint(t) for i, t in texts}
    roots = components(codes, 2)
    assert got == {i: (f"{codes[i]:016x}", roots[i]) for i in codes}


def test_one_document_of_each_group_stays(spark, texts):
    docs = corpus(spark, [*texts, texts[0], (None, "no id"), (None, "no id")])
    kept = simhash.one_per_group(docs)
    roots = components({i: brute_fingerprint(t) for i, t in [*texts]}, 2)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(roots.values()), None, None])


@pytest.mark.parametrize(("radius", "tile_rows"), [(0, 4096), (1, 4096), (2, 4096), (2, 5), (3, 5)])
def test_all_codes_within_the_radius_are_linked(spark, monkeypatch, radius, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(radius)
    flipped = lambda code, bits: code ^ sum(1 << b for b in rng.sample(range(64), bits))
    codes = {0, 2**64 - 1, 1 << 63} | {flipped(c, n) for c in (rng.getrandbits(64) for _ in range(40)) for n in (0, 1, 2, 3, 4)}
    codes |= {(7 << 32) + rng.getrandbits(8) for _ in range(60)}  # many codes that share most of their bits
    signed = [(c - (c >> 63 << 64),) for c in codes]
    links = simhash.near_codes(spark.createDataFrame(signed, "code long"), radius).collect()
    root = {c: c for c in codes}
    for _ in codes:
        for a, b in ((r.a % 2**64, r.b % 2**64) for r in links):
            assert a != b and a in codes and b in codes
            root[a] = root[b] = min(root[a], root[b])
    assert root == components({c: c for c in codes}, radius)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i * 7919 % 200, (i + 1) * 7919 % 200) for i in range(199)], "a long, b long")
    assert {r.root for r in simhash.connected(links).collect()} == {0}


def test_repeated_bytes_match_brute_force(spark, texts):
    check_repeated_bytes(spark, texts)


def test_no_task_takes_all_stretches_of_a_crowded_anchor(spark, texts, monkeypatch):
    order, most = repeats._order_windows, 8

    def bounded(batches, length):
        batches = list(batches)
        counts = Counter(gram for b in batches for gram in b.column(0).to_pylist())
        assert max(counts.values(), default=0) <= most
        yield from order(batches, length)

    monkeypatch.setattr(repeats, "_order_windows", bounded)
    monkeypatch.setattr(repeats, "CROWDED", most, raising=False)
    rng = random.Random(7)
    around = lambda: " ".join(f"{rng.randrange(10**6)}" for _ in range(30))
    passage = around()
    check_repeated_bytes(spark, [*texts, *((100 + i, f"{around()} {passage} {around()}") for i in range(40))])


def check_repeated_bytes(spark, texts):
    length = 100
    docs = corpus(spark, [*texts, (None, texts[1][1])])
    got = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.drop_repeats(docs, length=length).collect())
    raw = [(i, (t or "").encode()) for i, t in [*texts, (None, texts[1][1])]]
    seen = Counter(b[k : k + length] for _, b in raw for k in range(len(b) - length + 1))
    want = Counter()
    for i, b in raw:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(v for v, g in zip(b, gone, strict=True) if not g)
        want[i, kept, len(b), sum(gone), sum(1 for s in bytes(gone).split(b"\0") if s)] += 1
    assert got == want


def test_copied_passages_go_wherever_they_stand(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"{rng.randrange(10**6)}" for _ in range(6))
    passage = [line() for _ in range(30)]
    texts = [(i, "\n".join([*(line() for _ in range(i)), *passage, *(line() for _ in range(3))])) for i in range(1, 6)]
    texts += [(6, None), (7, ""), (8, "\n\n\n"), (9, "\n\n\n"), (10, "| a\n  b"), (10, "| a\n  b")]
    docs = corpus(spark, texts)
    result = line_chunks.drop_repeated_chunks(docs)
    assert result.columns == docs.columns
    got = [(r.doc_id, r.text) for r in result.collect()]
    assert {t for i, t in got if i in (1, 6, 7, 8, 9, 10)} == {t for i, t in texts if i in (1, 6, 7, 8, 9, 10)}
    assert len(got) == len(texts)
    for i, text in got:
        if i and 1 < i < 6:
            lines = dict(texts)[i].split("\n")
            assert not set(passage) & set(text.split("\n"))
            assert [x for x in lines if x not in passage] == [x for x in text.split("\n") if x not in passage]


def test_short_passages_match_brute_force(spark):
    rng = random.Random(9)
    # Made-up lines, few enough that many runs of two and more of them repeat.
    texts = [(i, "\n".join(f"line {rng.randrange(25)}" for _ in range(rng.randint(1, 12)))) for i in range(60)]
    seen, want = set(), {}
    for i, text in texts:
        lines, gone = text.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:], strict=False)):
            gone |= {at, at + 1} if pair in seen else set()
            seen.add(pair)
        want[i] = "\n".join(x for at, x in enumerate(lines) if at not in gone)
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(corpus(spark, texts)).collect()} == want


def test_blank_lines_are_no_lines_of_a_passage(spark):
    texts = [(1, "a\n\n\n\nb\nc"), (2, "x\n\na\n\n\n\nb\n\ny"), (3, "a\n\nz"), (4, "q\na\n"), (5, "\n\nb\nc\n \n")]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(corpus(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: "x\n\ny", 3: texts[2][1], 4: texts[3][1], 5: "\n"}


@pytest.mark.parametrize("job", [simhash.near_duplicates, simhash.one_per_group, line_chunks.drop_repeated_chunks, repeats.drop_repeats])
def test_empty_table(spark, job):
    assert job(corpus(spark, []).where(F.lit(False))).count() == 0
