"""Toxicity, language, quality, licences and benchmark search on small made-up texts, and on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamrelay.llm import decontamination, language, licenses, quality, queries, toxicity

ODD = [None, "", " \n ", "a", "é", "x" * 200_000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def random_text(rng, words, n=80):
    return " ".join(rng.choices(words, k=n))


def test_grammar_weighs_clauses(spark):
    # Made-up insults and threats for the test.
    model = toxicity.Model([b"blockh"], np.array([-3.0, *(m[0] for m in toxicity.MACHINES.values())]))
    texts = ["A blockhead.", "You blockhead!", "He is not a blockhead.", "She said: blockhead.", "I will hurt you.", "All is well."]
    scores = [r.s for r in frame(spark, texts + ODD).orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
    bare, aimed, negated, reported, threat, clean = scores[:6]
    assert aimed > bare > max(negated, reported) > clean and threat > bare
    assert scores[6:] == [clean] * len(ODD)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(1)
    words = [f"wort{i}" for i in range(200)]
    # Made-up insults with endings; a third of the documents hold some.
    texts = [random_text(rng, words) + (f" grubler{rng.choice('aeiou')} zankel{rng.choice('aeiou')}" if i % 3 == 0 else "") for i in range(300)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    found = docs.where("doc_id >= 200").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.doc_id % 3 == 0) for r in found)
    empty = toxicity.learn(docs.limit(0), labels)
    assert empty.stems == []


def test_language_of_held_out_documents(spark, sf001):
    found = queries.languages(spark, sf001).join(queries.table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    samples = {"xx": b"lalilu lola " * 500, "yy": b"krtek vrch prst " * 500}
    rows = frame(spark, [*ODD, "123 !", "lola lalilu", "PRST krtek"]).orderBy("doc_id")
    got = [r.x.lang for r in rows.select(language.identify(F.col("text"), samples).alias("x")).collect()]
    assert got[:3] == ["und"] * 3 and got[6:] == ["und", "xx", "yy"]
    assert {r.x.lang for r in rows.select(language.identify(F.col("text"), {}).alias("x")).collect()} == {"und"}


def brute_phrase_counts(text, sample):
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_are_the_longest_matches():
    rng = random.Random(2)
    sample = bytes(rng.choices(b"abc", k=400))
    text = bytes(rng.choices(b"abc", k=300))
    got = language.phrase_counts(np.frombuffer(text, np.uint8), np.array([0, 300]), language.phrase_table(sample)[None])
    assert abs(int(got[0, 0]) - brute_phrase_counts(text, sample)) <= 1


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [*ODD, *(re.sub("w7", "\n", random_text(rng, [f"w{i}" for i in range(9)] + ["#é"], n)) for n in range(1, 90))]
    counts = np.ones((2, quality.BUCKETS), np.int64)
    rows = frame(spark, texts).orderBy("doc_id").select(quality.quality(F.col("text"), counts).alias("q")).collect()
    for text, (q,) in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want
        assert q.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and not (q.kept and q.base_failed)


def test_quality_keeps_texts_like_trusted_ones(spark, sf001):
    report = queries.quality_report(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("not base_failed")
    right = report.groupBy("quality").agg(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int")).alias("right"))
    assert all(r.right > 0.95 for r in right.collect())


def test_license_phrases_match_brute_force(spark):
    rng = random.Random(6)
    words = "under the mit license apache version 2 cc by nc x".split()
    texts = [*ODD, *(random_text(rng, words, 400) for _ in range(40)), "CC-BY-NC 4.0", "under the MIT\nlicense"]
    rows = frame(spark, texts).orderBy("doc_id").select(licenses.license_scan(F.col("text")).alias("s")).collect()
    for text, (scan,) in zip(texts, rows, strict=True):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = sorted((i, label) for p, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(p.split())] == p.split())
        assert (scan.n_words, [(p.word, p.label) for p in scan.places]) == (len(own), want)


def test_interrupted_notice_is_recognised(spark):
    notice = "It, under the terms of the GNU General Public License (see COPYING) as published by the Free Software Foundation; either version 3 of the License"
    scan = frame(spark, [notice + ", or (at your option) any later version.", "general public"]).orderBy("doc_id")
    labels = [r.s.labels for r in scan.select(licenses.license_scan(F.col("text")).alias("s")).collect()]
    assert labels == [["gpl-3"], []]


def test_whole_notice_after_a_part_of_it_is_recognised(spark):
    whole = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    scan = frame(spark, ["without modification are permitted. " + whole]).select(licenses.license_scan(F.col("text")).alias("s")).first().s
    assert (scan.labels, scan.score, [tuple(x) for x in scan.spans]) == (["bsd"], 1.0, [(4, 25, "bsd")])


def test_benchmark_items_of_common_words_are_found_in_any_corpus():
    # An item of words that most documents hold, in a corpus of ten million; every third word is another in the text.
    words = [b"w%d" % i for i in range(24)]
    weights = np.full(24, np.log(1 / 0.6))
    item = decontamination.Item(1, list(range(24)), list(range(20, 24)))
    index = decontamination.Index([item], decontamination.Vocabulary(words), weights, np.eye(24))
    text = np.array([-1 if i % 3 == 2 else i for i in range(24)])
    assert [h["item_id"] for h in index.hits(text)] == [1]


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(8)
    words = [f"term{i}" for i in range(5000)]
    items = [random_text(rng, words, 40) + ". " + random_text(rng, words, 8) + "." for _ in range(30)]
    texts = [random_text(rng, words, 200) for _ in range(60)]
    for i in range(30):
        edited = items[i].split()
        for k in rng.sample(range(len(edited)), 8):
            edited[k] = rng.choice(words)  # a paraphrase: every sixth word is another
        texts[i] += " " + " ".join(edited) + " " + random_text(rng, words, 100)
    docs = frame(spark, [*texts, *ODD])
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    indexes = decontamination.build_indexes(docs, benchmark)
    hits = docs.select("doc_id", F.inline(decontamination.benchmark_hits(F.col("text"), indexes))).collect()
    assert {(r.doc_id, r.item_id) for r in hits} == {(i, i) for i in range(30)}
    assert decontamination.build_indexes(docs, benchmark.limit(0)) == []


@pytest.mark.parametrize("job", ["toxicity_scores", "languages", "license_notices", "quality_report", "simhash_components", "source_mix", "repeated_bytes"])
def test_every_document_gets_a_row(spark, odd, job):
    assert getattr(queries, job)(spark, odd).count() == queries.table(spark, odd, "documents").count()
