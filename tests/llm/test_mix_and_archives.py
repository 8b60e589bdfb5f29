"""Source targets and mixes, WARC round trips, and the whole pipeline."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamrelay.llm import mixing, queries, warc


def brute_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_mix_meets_its_targets(spark, data_root, folder_name):
    rows = queries.source_mix(spark, f"{data_root}/{folder_name}").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = brute_targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= max(0.02 * want[s], 1) for s in want)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "one two", None), (3, "one two", None), (None, "x", "b")], "doc_id long, text string, source string")
    first = sorted(map(str, mixing.mix(docs).collect()))
    assert len(first) == 5 and first == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 10
    pages = {1: "short", 2: "short", 3: long, 4: long, 5: None, 6: "", 7: long + "x"}
    df = spark.createDataFrame([(i, f"http://a/{i}\n" if i % 2 else None, h) for i, h in pages.items()], "page_id long, url string, html string")
    df.write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in queries.warc_round_trip(spark, scratch).collect()}
    raw = {i: (h or "").encode() for i, h in pages.items()}
    want = {i: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if i == 4 else "response", 3 if i == 4 else None) for i, b in raw.items()}
    assert got == want
    warc.write_archives(df, f"{scratch}/archives")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/archives"))
    stored = {r.capture_id: bytes(r.body) for r in captures.select("capture_id", warc.payload_of(captures.response.content).alias("body")).collect()}
    assert {int(k.split(":")[2]): b for k, b in stored.items()} == {i: b"" if i == 4 else b for i, b in raw.items()}


def test_damage_shows_and_pages_that_share_an_id_stay_apart(spark, scratch):
    texts = {"a": "x" * 150, "b": "hi", "c": "y" * 150, "d": "y" * 150}
    pages = spark.createDataFrame([(1, "u", texts["a"]), (1, "u", texts["b"]), (2, "u", texts["c"]), (3, "v", texts["d"])], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    records = warc.read_records(spark, f"{scratch}/archives")
    sound = sorted((r.payload_bytes, r.payload_digest) for r in warc.payloads(records).collect())
    assert sound == sorted((len(t), hashlib.sha256(t.encode()).hexdigest()) for t in texts.values())
    # Made-up damage: one letter of a stored payload.
    damaged = records.withColumn("content", F.when(F.col("record_type") == "response", F.replace(F.col("content").cast("string"), F.lit("yyy"), F.lit("yzy")).cast("binary")).otherwise(F.col("content")))
    digests = [r.payload_digest for r in warc.payloads(damaged).collect()]
    assert len(set(digests) - {hashlib.sha256(t.encode()).hexdigest() for t in texts.values()}) == 1 and len(set(digests)) == 3


def test_empty_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert queries.warc_round_trip(spark, scratch).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd):
    docs = queries.table(spark, odd, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.written(stage(spark, kept, odd), "stage")
        assert kept.columns == docs.columns
        assert kept.join(before, "doc_id", "left_anti").isEmpty()
        assert kept.count() > 0.8 * before.count()
    mixed = corpus_pipeline.mix_sources(spark, kept, odd)
    assert mixed.columns[: len(docs.columns)] == docs.columns
    rows = mixed.collect()
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert all(r.taken > 0 and r.text == texts[r.doc_id] for r in rows) and len({r.doc_id for r in rows}) == len(rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(len(t.encode().split()) for t in texts.values() if t), rel=0.02)
