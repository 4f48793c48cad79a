"""Reports of the running streams: their totals equal the batch jobs', whatever the batches and restarts."""

import pytest

from lectern.operators.monitoring import REPORT
from lectern.plans import articles, audit, processing
from lectern.sources.store import FileTable
from lectern.sources.tables import read_feed
from lectern.streaming import jobs


@pytest.fixture(scope="module")
def wanted(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = read_feed(spark, root).select("partition", "offset", "timestamp").distinct().collect()
    last = max(r.timestamp for r in rows)
    taken = len({(r.partition, r.offset) for r in rows})
    return {
        "process": (taken, processing.processed_messages(read_feed(spark, root)).count(), articles.quarantine_unreadable_messages(spark, root).count(), last),
        "audit": (taken, audit.audit_articles(spark, root).count(), audit.audit_rejects(spark, root).count(), last),
    }


def counts(frame):
    return {r.consumer: (r.messages, r.records, r.rejected, r.last_time) for r in frame.collect()}


def test_totals_of_one_batch(spark, data_dir, wanted):
    assert counts(jobs.monitor_article_streams(spark, f"{data_dir}/sf0.001")) == wanted


def test_totals_of_many_batches_and_a_restart(spark, data_dir, tmp_path, wanted):
    feed, out = tmp_path / "feed" / "article_feed.parquet", str(tmp_path / "out")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/article_feed.parquet")
    rows.where("offset % 3 = 0").repartition(2).write.parquet(str(feed))
    jobs.monitor_article_streams(spark, str(feed.parent), out, max_files_per_trigger=1)
    # The rest arrives after a stop, with copies of what came before.
    rows.repartition(2).write.mode("append").parquet(str(feed))
    assert counts(jobs.monitor_article_streams(spark, str(feed.parent), out, max_files_per_trigger=1)) == wanted
    assert FileTable(f"{out}/reports", REPORT).read(spark).count() >= 8
