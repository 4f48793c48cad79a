"""The consumers' command: options reach sources and sinks, and stopping and starting loses and repeats nothing."""

import json
import time

import pytest

from lectern import consumers
from lectern.plans import audit, processing
from lectern.sources.store import MongoStore
from lectern.sources.topics import KafkaTopic
from lectern.streaming import jobs

BROKERS = ["--brokers", "b1:9092,b2:9092", "--topic", "IN", "--processed-topic", "OUT", "--partitions", "3", "--store", "mongodb://s:1", "--folder", "/shared"]


def records(rows):
    return sorted((r.partition, r.offset, r.pos, json.dumps(json.loads(r.value), sort_keys=True)) for r in rows)


def wanted(spark, root):
    return {
        "process": records(processing.processed_messages(processing.read_feed(spark, root)).collect()),
        "audit": sorted((r.partition, r.offset, 0, json.dumps(json.loads(r.processed_json), sort_keys=True)) for r in audit.audit_articles(spark, root).collect()),
    }


def test_options_reach_the_live_sinks():
    sinks = consumers.sinks(consumers.parser().parse_args(BROKERS))
    assert sinks.topic == KafkaTopic("OUT", {"kafka.bootstrap.servers": "b1:9092,b2:9092"}, 3)
    assert sinks.store == MongoStore("mongodb://s:1", "kafka_data", "processed_articles")
    assert sinks.rejects.path.startswith("/shared/")


def test_options_reach_the_source_and_the_trigger(monkeypatch, spark):
    started = []
    monkeypatch.setattr(KafkaTopic, "stream", lambda self, spark, most: (self.topic, dict(self.options), most))
    for name in ("start_processing", "start_audit"):
        monkeypatch.setattr(consumers, name, lambda *args, **how: started.append((args, how)))
    consumers.launch(spark, consumers.parser().parse_args([*BROKERS, "--checkpoint", "/progress", "--trigger", "7 seconds", "--batch-messages", "9"]))
    assert [args[1] for args, _ in started] == [("IN", {"kafka.bootstrap.servers": "b1:9092,b2:9092"}, 9)] * 2
    assert ["/progress/process" in args for args, _ in started] == [True, False] and "/progress/audit" in started[1][0]
    assert all(how == {"available_now": False, "processing_time": "7 seconds", "copies": False} for _, how in started)


@pytest.mark.parametrize("wrong", [["resize"], ["--trigger", "1 second", "--once"], ["--feed", "x"]])
def test_wrong_options_are_refused(wrong):
    with pytest.raises(SystemExit):
        consumers.parser().parse_args([*wrong, *BROKERS])


def test_stopping_and_starting_again_loses_and_repeats_nothing(spark, data_dir, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    parts = spark.read.parquet(f"{data_dir}/sf0.001/article_feed.parquet").repartition(3)
    parts.write.parquet(str(feed / "article_feed.parquet"))
    options = ["--feed", str(feed), "--folder", out, "--trigger", "0 seconds"]
    running = consumers.launch(spark, consumers.parser().parse_args(["process", *options]))
    while not running[0].lastProgress:
        time.sleep(0.2)
    running[0].stop()
    # More messages arrive while the consumer is down; the other one starts on its own.
    parts.limit(50).write.mode("append").parquet(str(feed / "article_feed.parquet"))
    for only in ("audit", "process"):
        consumers.wait(consumers.launch(spark, consumers.parser().parse_args([only, *options[:4], "--once"])))
    got = consumers.delivered(spark, out).collect()
    want = wanted(spark, f"{data_dir}/sf0.001")
    for consumer in consumers.CONSUMERS:
        assert records(r for r in got if r.consumer == consumer) == want[consumer]


def test_preview_prints_records_untruncated(spark, data_dir, capfd):
    shown = jobs.preview_articles(spark, f"{data_dir}/sf0.001", rows=5)
    printed = capfd.readouterr().out
    assert "|processed|" in printed.replace(" ", "") and "only showing top 5 rows" in printed
    ids = {r.id for r in shown.collect()}
    assert any(f"|{i}" in printed.replace(" ", "") for i in ids if i)
