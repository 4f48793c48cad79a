"""Word search and message retention against plain computations."""

import math
from collections import Counter
from datetime import timedelta

import pytest
import regex
from pyspark.sql import functions as F

from lectern import schemas
from lectern.operators import search
from lectern.operators.retention import is_expired
from lectern.operators.search import best_matches
from lectern.operators.word_index import WORD
from lectern.plans import offsets, store
from lectern.sources.tables import read_feed, read_phrases, read_store
from lectern.sources.versions import VersionedStore


def words(text):
    return [w.lower() for w in regex.findall(WORD, text or "")]


def ranked(documents, searches, best=10):
    """BM25 worked out document by document."""
    held = {d["_id"]: words(d["title"]) + words(d["content"]) for d in documents}
    counts = {i: Counter(w) for i, w in held.items()}
    holders = Counter(w for c in counts.values() for w in c)
    mean = sum(map(len, held.values())) / len(held)
    out = {}
    for number, text in searches:
        asked = set(words(text))
        scores = []
        for i, c in counts.items():
            shared = asked & set(c)
            if shared:
                norm = 1.2 * (0.25 + 0.75 * len(held[i]) / mean)
                score = sum(math.log(1 + (len(held) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w] / (c[w] + norm) for w in shared)
                scores.append((-round(score, 6), i))
        out |= {(number, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return out


def as_ranks(rows):
    return {(r[0], r["rank"]): (r["_id"], pytest.approx(r["score"], abs=2e-6)) for r in rows}


def test_stored_articles_are_ranked_as_by_a_plain_search(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    expected = ranked(read_store(spark, root).collect(), [(p.phrase_id, p.phrase) for p in read_phrases(spark, root).collect()])
    found = as_ranks(store.search_stored_articles(spark, root).collect())
    assert expected and found == expected


def test_search_of_odd_documents(spark):
    rows = [("b", "x", "Same words", "", True), ("a", "x", "same WORDS", None, True), ("c", None, None, None, None), ("d", "y", "other", "other other", True)]
    documents = spark.createDataFrame(rows, schemas.DOCUMENT)
    searches = [(1, "words words"), (2, None), (3, "..."), (4, "nowhere"), (5, "OTHER same")]
    found = best_matches(documents, spark.createDataFrame(searches, "n int, text string"), "n", "text", best=2)
    expected = ranked(documents.collect(), searches, best=2)
    assert as_ranks(found.collect()) == expected
    assert [expected[1, r][0] for r in (1, 2)] == ["a", "b"]
    assert best_matches(documents.limit(0), spark.createDataFrame(searches, "n int, text string"), "n", "text").count() == 0


def test_a_search_is_cut_before_its_matches_meet(spark, data_dir):
    plan = store.search_stored_articles(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scores_are_added_up_by_a_bounded_number_of_documents(spark, monkeypatch):
    documents = spark.range(200).selectExpr("string(id) AS _id", "'x' AS id", "'same' AS title", "string(id) AS content", "true AS processed")
    monkeypatch.setattr(search, "DOCUMENTS_PER_TASK", 10, raising=False)
    found = best_matches(documents, spark.createDataFrame([(1, "same")], "n int, text string"), "n", "text")
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(_id#" in line]
    assert len(dealt) == 1 and ", 21)" in dealt[0]
    assert [r._id for r in found.orderBy("rank").collect()] == sorted(map(str, range(200)))[:10]


def test_expired_messages_are_archived_and_removed_once(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.01", str(tmp_path)
    feed = {(r.partition, r.offset): r for r in read_feed(spark, root).collect()}
    now = max(r.timestamp for r in feed.values())
    starts = {(r.group_id, r.partition): r.start_offset for r in offsets.resume_positions(spark, root).collect()}
    expected = {
        k: (r.timestamp, r.key, r.value, sorted(g for (g, p), start in starts.items() if p == k[0] and start <= k[1]))
        for k, r in feed.items() if now - r.timestamp > timedelta(hours=168)
    }
    expired = offsets.expire_raw_topic(spark, root, folder=folder).collect()
    assert len(expired) == len(expected) > 0
    assert {(r.partition, r.offset): (r.timestamp, r.key, r.value, r.unread_by) for r in expired} == expected

    topic = VersionedStore(f"{folder}/topic", schemas.ENVELOPE)
    left = {(r.partition, r.offset): r for r in topic.read(spark).collect()}
    assert left == {k: r for k, r in feed.items() if k not in expected}
    assert offsets.expire_raw_topic(spark, root, folder=folder).count() == 0
    assert topic.read(spark).count() == topic.read(spark, 0).count()
    assert spark.read.parquet(f"{folder}/archive/after-dump").count() == len(expected)


def test_a_message_of_exactly_the_retention_time_stays(spark):
    times = spark.sql("SELECT timestamp'2024-03-08 00:00:00' AS now, explode(array(timestamp'2024-03-01 00:00:00', timestamp'2024-02-29 23:59:59.999999')) AS timestamp")
    assert [r[0] for r in times.select(is_expired(F.col("now"), 168)).collect()] == [False, True]
    assert times.select(is_expired(F.lit(None).cast("timestamp"), 168)).distinct().collect()[0][0] is False
