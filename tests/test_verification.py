"""The sink check: a faithful topic is all ok; lost, repeated, altered and foreign records are caught."""

from collections import Counter

from pyspark.sql import functions as F

from lectern.operators.verification import verify_published
from lectern.plans import processing
from lectern.plans.processing import processed_messages
from lectern.sources.tables import read_feed


def test_faithful_topic_is_all_ok(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    result = processing.verify_processed_topic(spark, root).collect()
    assert Counter(r.status for r in result) == Counter({"ok": processed_messages(read_feed(spark, root)).count()})


def test_damaged_topic(spark, data_dir):
    expected = processed_messages(read_feed(spark, f"{data_dir}/sf0.01")).orderBy("partition", "offset", "pos").limit(6).cache()
    rows = expected.collect()
    # A made-up damaged sink: one record lost, one repeated, one value changed, one foreign record.
    damaged = (
        expected.where(~((F.col("offset") == rows[0].offset) & (F.col("pos") == rows[0].pos)))
        .unionByName(expected.where((F.col("offset") == rows[1].offset) & (F.col("pos") == rows[1].pos)))
        .withColumn(
            "value",
            F.when((F.col("offset") == rows[2].offset) & (F.col("pos") == rows[2].pos), F.lit('{"id":"x","title":null,"content":null,"processed":true}')).otherwise(F.col("value")),
        )
        .unionByName(expected.where(F.col("offset") == rows[3].offset).withColumn("pos", F.lit(99)))
    )
    got = {(r.offset, r.pos): r.status for r in verify_published(damaged, expected).collect()}
    assert got[(rows[0].offset, rows[0].pos)] == "missing"
    assert got[(rows[1].offset, rows[1].pos)] == "duplicated"
    assert got[(rows[2].offset, rows[2].pos)] == "altered"
    assert got[(rows[3].offset, 99)] == "unexpected"
    assert got[(rows[4].offset, rows[4].pos)] == "ok"
