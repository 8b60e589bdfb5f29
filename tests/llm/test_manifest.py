"""The manifest against a plain-Python tree, and proofs against altered rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from streamrelay.llm import manifest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of a list of digests, and all siblings of each on its way there."""
    proofs, place, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(place):
            run = at - at % 3
            proofs[i] += "".join(d for k, d in enumerate(level[run : run + 3], run) if k != at)
        level = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)]
        place = [at // 3 for at in place]
    return level[0], proofs


def documents(sizes: dict):
    return [(source, i * 7 + 3, None if i % 5 == 0 else f"text {i} é") for source, n in sizes.items() for i in range(n)]


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 3}, {"a": 10, None: 1}, {"b": 1, "a": 28, None: 4, "é": 2, "B": 9, "": 3, "tree": 1, "top": 82}, {f"s{i:02}": i % 4 + 1 for i in range(31)}],
)
def test_roots_and_proofs(spark, sizes):
    rows = documents(sizes)
    leaves = {r: sha(*map(encoded, r)) for r in rows}
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaves[r] for r in rows if r[0] == s]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    want = {
        r: (leaves[r], trees[s][0], root, proof + above[k])
        for k, s in enumerate(sources)
        for r, proof in zip([r for r in rows if r[0] == s], trees[s][1], strict=True)
    }
    docs = spark.createDataFrame(rows, "source string, pos long, tree string").orderBy(F.rand(1))  # names that the operator uses, too
    made = manifest.manifest(docs.withColumn("leaf", manifest.digest_of(["source", "pos", "tree"])), ["pos"])
    proof = F.col("proof")
    got = made.select("source", "pos", "tree", "leaf", "subroot", "root", manifest.siblings(proof), manifest.folded(F.col("leaf"), proof).alias("folded")).collect()
    assert {tuple(r[:3]): tuple(r[3:7]) for r in got} == want and len(got) == len(rows)
    assert {r.folded for r in got} == {root}


def test_altered_rows_fail(spark):
    docs = spark.createDataFrame([("a", i, f"line {i}\n") for i in range(40)], "source string, id long, text string")
    made = manifest.manifest(docs.withColumn("leaf", manifest.digest_of(["id", "text"])), ["id"])
    now = made.withColumn("text", F.when(F.col("id") % 4 == 0, "other").otherwise(F.col("text")))
    checked = now.select("id", (manifest.folded(manifest.digest_of(["id", "text"]), F.col("proof")) == F.col("root")).alias("ok"))
    assert {r.id: r.ok for r in checked.collect()} == {i: i % 4 != 0 for i in range(40)}


def test_no_rows_and_equal_rows(spark):
    docs = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", 0)], "source string, id long").withColumn("leaf", manifest.digest_of(["id"]))
    made = manifest.manifest(docs, ["id"]).select("id", (manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"))
    assert sorted(tuple(r) for r in made.collect()) == [(0, True), (1, True), (1, True), (1, True)]
    empty = manifest.manifest(docs.limit(0), ["id"])
    assert empty.collect() == [] and empty.columns == ["source", "id", "leaf", "subroot", "root", "proof"]
