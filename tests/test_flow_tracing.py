"""Tracing submissions, moving the topic, and the word index, against brute force."""

import zlib
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
import regex
from pyspark.sql import functions as F

from lectern import schemas
from lectern.operators import restore, tracing, word_index
from lectern.plans import articles, offsets, outbox, store
from lectern.sources.tables import read_feed, read_outbox, read_store

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def first_matches(submissions, records, stored):
    out = {}
    for s in submissions:
        fits = [r for r in records if (r.id, r.title, r.content) == (s.id, s.title, s.content) and r.timestamp >= s.created_at]
        if not fits:
            out[s.outbox_id] = ("waiting", None, None, None, None, None)
            continue
        r = min(fits, key=lambda r: (r.timestamp, r.partition, r.offset, r.pos))
        stage = "stored" if f"ARTICLES:{r.partition}:{r.offset}:{r.pos}" in stored else "processed"
        out[s.outbox_id] = (stage, r.partition, r.offset, r.pos, r.timestamp, (r.timestamp - s.created_at).total_seconds())
    return out


def traced(rows):
    return {r.outbox_id: (r.stage, r.partition, r.offset, r.pos, r.arrived_at, r.delay_seconds) for r in rows}


@pytest.mark.parametrize("chunk_micros", [2_000_000, 3_600_000_000])
def test_trace_takes_the_first_match_at_or_after_submission(spark, chunk_micros):
    # One article is sent again and again; times tie, and one submission has nulls.
    texts = [("a", "t", "c"), ("a", "t", None), ("a", "T", "c")]
    records = [(k % 3, k // 3, k % 2, *texts[0 if k % 4 else k % 3], START + timedelta(seconds=k // 2), k % 11 == 0) for k in range(120)]
    records = spark.createDataFrame(records, "partition int, offset bigint, pos int, id string, title string, content string, timestamp timestamp, malformed boolean")
    sent = [(k, *texts[0 if k % 5 else k % 3], START + timedelta(seconds=k - 10)) for k in range(90)]
    sent = spark.createDataFrame(sent, "outbox_id bigint, id string, title string, content string, created_at timestamp")
    kept = [(f"ARTICLES:{k % 3}:{k // 3}:{k % 2}",) for k in range(0, 120, 7)]
    got = tracing.trace(sent, records.union(records.limit(30)), spark.createDataFrame(kept, "_id string"), chunk_micros).collect()
    want = first_matches(sent.collect(), records.where("NOT malformed").collect(), {k for k, in kept})
    assert traced(got) == want and {stage for stage, *_ in want.values()} == {"waiting", "processed", "stored"}


def test_trace_over_the_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        records = articles.parsed(spark, root, "timestamp").where("NOT malformed").collect()
        want = first_matches(read_outbox(spark, root).collect(), records, {r._id for r in read_store(spark, root).collect()})
        assert traced(outbox.trace_outbox_delivery(spark, root).collect()) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_topic_keeps_order_and_progress(spark, data_dir, tmp_path, folder):
    root, n = f"{data_dir}/{folder}", 5
    rows = offsets.restore_article_topic(spark, root, n, str(tmp_path)).collect()
    old = {(r.partition, r.offset): (r.key, r.value) for r in read_feed(spark, root).collect()}
    assert len(rows) == len(old) and {(r.partition, r.offset): (r.key, r.value) for r in rows} == old
    for q in range(n):
        here = sorted((r for r in rows if r.new_partition == q), key=lambda r: r.new_offset)
        assert [r.new_offset for r in here] == list(range(len(here)))
        for p in {r.partition for r in here}:
            seen = [r.offset for r in here if r.partition == p]
            assert seen == sorted(seen)
    assert all(r.new_partition == zlib.crc32(r.key) % n for r in rows if r.key)
    want = {}
    for s in offsets.resume_positions(spark, root).collect():
        for q in range(n):
            unread = [r.new_offset for r in rows if r.new_partition == q and r.partition == s.partition and r.offset >= s.start_offset]
            end = sum(r.new_partition == q for r in rows)
            want[s.group_id, q] = min([want.get((s.group_id, q), end), *unread])
    moved = spark.read.schema(schemas.GROUP_OFFSETS).parquet(f"{tmp_path}/group_offsets").collect()
    assert len(moved) == len(want) and {(r.group_id, r.partition): r.offset for r in moved} == want


def test_messages_whose_clock_ran_back_keep_their_order(spark):
    rows = [(0, k, START + timedelta(seconds=(k * 7) % 10), None if k % 2 else b"k") for k in range(50)]
    numbers = restore.renumbered(spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary"), 2).collect()
    for q in (0, 1):
        here = [r.offset for r in sorted(numbers, key=lambda r: r.new_offset) if r.new_partition == q]
        assert here == sorted(here)


def test_word_index_matches_plain_counts(spark, data_dir, tmp_path):
    made_up = [("x1", "Été 2024, l'été", "a_b C3PO ́x éa"), ("x2", None, None), ("x3", "", "été " * 500), ("x4", "x² ٣٤", '{"id": "Zwölf"}')]
    docs = read_store(spark, f"{data_dir}/sf0.01").select("_id", "title", "content").union(spark.createDataFrame(made_up, "_id string, title string, content string"))
    want = {}
    for row in docs.collect():
        title, content = (Counter(w.lower() for w in regex.findall(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*", text or "")) for text in (row.title, row.content))
        want |= {(word, row._id): (title[word], content[word]) for word in title | content}
    path = str(tmp_path / "index")
    word_index.write_index(word_index.word_counts(docs), path)
    index = word_index.read_index(spark, path)
    rows = index.collect()
    assert len(rows) == len(want) and {(r.word, r._id): (r.in_title, r.in_content) for r in rows} == want

    found = word_index.lookup(index, ["ÉTÉ", "zwölf"])
    assert {(r.word, r._id) for r in found.collect()} == {key for key in want if key[0] in ("été", "zwölf")}
    scan = next(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [bucket" in scan and "word" in scan.split("PushedFilters:")[1]


def test_registered_index_run(spark, data_dir):
    got = store.index_stored_articles(spark, f"{data_dir}/odd")
    assert got.columns == ["word", "_id", "in_title", "in_content"] and got.groupBy("word", "_id").count().where("count > 1").count() == 0
    assert got.where(F.col("in_title") + F.col("in_content") == 0).count() == 0
