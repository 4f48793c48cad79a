"""Runs that follow one another: resuming a group, replaying a failed batch; and text at the edge of blank."""

import pytest
from pyspark.sql import functions as F

from lectern.functions.payload import is_blank
from lectern.functions.times import iso_utc_text, parse_event_time_text, utc_day
from lectern.operators.messages import decode_payloads, distinct_messages
from lectern.plans import audit, offsets
from lectern.plans.processing import deliver, file_sinks
from lectern.session import shared_root
from lectern.sources.files import subfolders
from lectern.sources.store import FileTable
from lectern.sources.tables import read_feed


def test_only_json_space_is_blank(spark):
    rows = [("",), (" \t\r\n",), ("\u0085",), ("  ",), ("  ",), ("\n\u0085",)]
    assert [r.b for r in spark.createDataFrame(rows, "t string").select(is_blank("t").alias("b")).collect()] == [True, True] + [False] * 4


def test_time_stamp_with_a_line_break_is_no_event_time(spark):
    rows = [("2024-03-01T00:00:00",), ("2024-03-01T00:00:00\n",), ("2024-03-01T00:00:00Z\u0085",)]
    got = spark.createDataFrame(rows, "t string").select(parse_event_time_text(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in got] == [True, False, False]


def test_last_microsecond_of_a_late_day(spark):
    micros = 253_402_300_799_999_999
    row = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    row = row.select(iso_utc_text(F.col("t")).alias("text"), utc_day(F.col("t")).cast("string").alias("day")).first()
    assert tuple(row) == ("9999-12-31T23:59:59.999999", "9999-12-31")


def test_resuming_twice_publishes_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    first = offsets.resume_article_processing(spark, root, folder=str(tmp_path / "group")).count()
    assert first > 0
    assert offsets.resume_article_processing(spark, root, folder=str(tmp_path / "group")).count() == first


def test_a_replayed_batch_leaves_the_retry_table(spark, data_dir, tmp_path):
    sinks = file_sinks(str(tmp_path))
    retry = FileTable(str(tmp_path / "retry"))
    batch = decode_payloads(distinct_messages(read_feed(spark, f"{data_dir}/sf0.001")))
    working = type(sinks.store).write
    failing = type("FailingStore", (type(sinks.store),), {"write": lambda *_: (_ for _ in ()).throw(OSError("store is down"))})
    sinks.store.__class__ = failing
    deliver(batch, sinks, "run-1", retry=retry)
    waiting = retry.read(spark).count()
    sinks.store.__class__ = failing.__mro__[1]
    assert waiting > 0 and sinks.store.write.__func__ is working
    deliver(batch, sinks, "run-1", retry=retry)
    assert retry.read(spark).count() == 0
    assert sinks.store.read(spark).count() == waiting


def test_staged_messages_are_removed(spark, data_dir):
    audit.audit_articles(spark, f"{data_dir}/sf0.001")
    staging = f"{shared_root(spark)}/lectern/opened_messages"
    assert all(not subfolders(spark, f"{staging}/{run}") for run in subfolders(spark, staging))
    with pytest.raises(Exception):
        audit.audit_articles(spark, f"{data_dir}/no-such-folder")
