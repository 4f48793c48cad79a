"""Properties: encoding then parsing returns the input; stamp text reads back; connector options."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.functions.payload import article_records, message_json
from lectern.functions.times import iso_utc_text, parse_event_time_text
from lectern.sources.store import MongoStore
from lectern.sources.topics import KafkaTopic

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
articles = st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=articles)
def test_encode_then_parse_returns_the_record(spark, rows):
    df = spark.createDataFrame(rows, "id string, title string, content string")
    encoded = df.select("id", "title", "content", message_json("id", "title", "content").alias("v"))
    back = encoded.select("id", "title", "content", article_records(F.col("v"))[0].alias("r")).collect()
    for r in back:
        assert (r.r.id, r.r.title, r.r.content) == (r.id, r.title, r.content)


moments = st.datetimes(
    min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 12, 31), timezones=st.just(dt.timezone.utc)
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(moments, min_size=1, max_size=30))
def test_stamp_text_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    rows = df.select("ts", iso_utc_text(F.col("ts")).alias("s")).select(
        "ts", "s", parse_event_time_text(F.col("s")).alias("back")
    ).collect()
    for r in rows:
        assert r.back == r.ts
        assert len(r.s) in (19, 26)
        assert r.s.endswith(f".{r.ts.microsecond:06d}") if r.ts.microsecond else "." not in r.s


def test_kafka_and_mongo_options():
    topic = KafkaTopic("ARTICLES_PROCESSED", {"kafka.bootstrap.servers": "broker-1:9092"})
    assert topic.options["kafka.bootstrap.servers"] == "broker-1:9092"
    store = MongoStore("mongodb://store:27017", "articles", "processed_articles")
    opts = store.writer_options()
    assert opts["operationType"] == "replace" and opts["idFieldList"] == "_id" and opts["upsertDocument"] == "true"
    assert (opts["database"], opts["collection"]) == ("articles", "processed_articles")


def test_kafka_records_place_keys_like_the_client(spark):
    import zlib

    # Made-up messages for the test.
    rows = [("article-1", "{}"), ("Article-12", "{}"), (None, "{}")]
    df = spark.createDataFrame(rows, "key string, value string")
    got = KafkaTopic("ARTICLES_PROCESSED", partitions=6).records(df).collect()
    for (key, _), r in zip(rows, sorted(got, key=lambda r: rows.index((r.key.decode() if r.key else None, "{}")))):
        assert r.partition == (zlib.crc32(key.encode()) % 6 if key is not None else None)
    assert KafkaTopic("t").records(df).columns == ["key", "value"]
