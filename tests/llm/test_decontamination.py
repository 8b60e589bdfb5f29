"""Benchmark search against a version that compares every item with every place of every document."""

import random

import numpy as np
from pyspark.sql import functions as F

from streamrelay.llm import decontamination as deco
from streamrelay.llm.queries import table


def searched_everywhere(docs, benchmark):
    """Hits by the same shares, for all items at all passages, with words compared as text."""
    items = {r.item_id: deco._item_words(r.text) for r in benchmark.collect()}
    found = set()
    for doc in docs.select("doc_id", "text").collect():
        words = deco.WORD.findall((doc.text or "").encode().lower())
        for item_id, (own, answer) in items.items():
            masks, answer_masks = deco.Index._masks(own), deco.Index._masks(answer)
            for at in range(0, len(words), deco.HALF):
                around = words[max(at - len(own), 0) : at + 2 * deco.HALF + len(own)]
                share = deco.Index.in_order(masks, len(own), around)
                if share >= deco.SURE_IN_ORDER or share >= deco.MIN_IN_ORDER and deco.Index.in_order(answer_masks, len(answer), around) >= deco.MIN_ANSWER:
                    found.add((doc.doc_id, item_id))
                    break
    return found


def hits(docs, benchmark):
    found = docs.select("doc_id", F.inline(deco.benchmark_hits(F.col("text"), deco.build_indexes(docs, benchmark))))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_no_hit_is_lost(spark, data_root):
    docs, benchmark = (table(spark, f"{data_root}/sf0.001", name) for name in ("documents", "benchmark"))
    want = searched_everywhere(docs, benchmark)
    assert hits(docs, benchmark) == want and len(want) >= 3


def test_edited_items(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(rng.choices(words, k=30)) for _ in range(25)]
    texts = []
    for i in range(60):  # each holds an item of which every third to eighth word is another
        edited = [rng.choice(words) if k % (3 + i % 6) == 0 else w for k, w in enumerate(items[i % 25].split())]
        texts.append(" ".join([*rng.choices(words, k=rng.randrange(60)), *edited, *rng.choices(words, k=rng.randrange(60))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = searched_everywhere(docs, benchmark)
    got = hits(docs, benchmark)
    assert got <= want and len(got) >= 0.9 * len(want) > 40


def test_short_items_are_exact_phrases(spark):
    benchmark = spark.createDataFrame([(1, "Oslo Fjord"), (2, "x"), (3, None), (4, " ?!"), (5, "a b a b")], "item_id long, text string")
    texts = ["the OSLO, fjord", "Oslo has a fjord", "fjord Oslo", None, "", "b a b a b", "x-ray"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert hits(docs, benchmark) == {(0, 1), (5, 5), (6, 2)}


def test_words_that_must_be_there():
    words = [f"{i}".encode() for i in range(12)]
    items = [deco.Item(0, [0, 1, 2, 3, 4], [4]), deco.Item(1, [5, 5, 5, 6, 7], [7]), deco.Item(2, [8, 9, 10, 11, 0], [0])]
    index = deco.Index(items, deco.Vocabulary(words), np.ones(12), np.eye(12))
    assert index.possible(np.array([0, -1, 1, 2, 2, 5, 8, 9])).tolist() == [True, True, True]
    assert index.possible(np.array([0, 0, 0, 1, 6, 7, -1])).tolist() == [False, False, False]
    assert index.possible(np.array([], int)).tolist() == [False] * 3
