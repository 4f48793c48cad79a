"""Streaming jobs: backlog, restarts, crashes between sinks, a failing store, two subscribers."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lectern import schemas
from lectern.plans import articles, audit, outbox, processing
from lectern.plans.processing import file_sinks, published_records
from lectern.sources.store import FileStore, FileTable
from lectern.streaming import jobs
from tests.compare import rows_of


def split_feed(source_root, folder, parts=3, seed=7):
    """Write the dump as ``parts`` files in random row order, copies possibly split apart."""
    table = pq.read_table(f"{source_root}/article_feed.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        idx = order[i::parts]
        path = folder / f"article_feed-{i}.parquet"
        pq.write_table(table.take(pa.array(idx)), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def batch_result(spark, data_dir):
    return rows_of(processing.process_articles(spark, f"{data_dir}/sf0.01"))


@pytest.fixture()
def stream_root(tmp_path, data_dir):
    root = tmp_path / "feed"
    root.mkdir()
    split_feed(f"{data_dir}/sf0.01", root)
    return root


def run(spark, root, folder, **kw):
    sinks = kw.pop("sinks", None) or file_sinks(str(folder))
    q = jobs.start_processing(spark, jobs.feed_stream(spark, str(root), 1), sinks, f"{folder}/checkpoint", **kw)
    q.awaitTermination()
    return sinks


def test_stream_equals_batch(spark, stream_root, tmp_path, batch_result):
    sinks = run(spark, stream_root, tmp_path / "out")
    assert rows_of(published_records(sinks.topic.read(spark))) == batch_result


def test_restart_reads_only_new_files(spark, tmp_path, data_dir, batch_result):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = split_feed(f"{data_dir}/sf0.01", staged)
    root = tmp_path / "feed"
    root.mkdir()
    for f in files[:2]:
        f.rename(root / f.name)
    out = tmp_path / "out"
    ledger = FileTable(str(out / "consumed"), jobs.CONSUMED_SCHEMA)
    run(spark, root, out, ledger=ledger)
    first = ledger.read(spark).count()
    files[2].rename(root / files[2].name)
    sinks = run(spark, root, out, ledger=ledger)
    assert ledger.read(spark).count() > first
    assert rows_of(published_records(sinks.topic.read(spark))) == batch_result


def test_crash_between_sinks_leaves_each_row_once(spark, stream_root, tmp_path, batch_result):
    calls = {"n": 0}

    def crash_once():
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected failure between sinks")

    folder = str(tmp_path / "out")
    with pytest.raises(Exception):
        jobs.fan_out_processed_articles(spark, str(stream_root), crash_once, folder)
    copies = jobs.fan_out_processed_articles(spark, str(stream_root), crash_once, folder).collect()
    assert {r.copies for r in copies} == {1}
    per_sink = Counter(r.sink for r in copies)
    assert per_sink["topic"] == per_sink["store"] == sum(batch_result.values())


def test_fan_out_takes_few_batches_however_many_files(spark, data_dir, tmp_path, batch_result):
    root = tmp_path / "feed"
    root.mkdir()
    split_feed(f"{data_dir}/sf0.01", root, parts=9)
    batches = []
    copies = jobs.fan_out_processed_articles(spark, str(root), lambda: batches.append(1), str(tmp_path / "out")).collect()
    assert 1 < len(batches) <= jobs.BACKLOG_BATCHES
    assert {r.copies for r in copies} == {1}
    assert len(copies) == 2 * sum(batch_result.values())


class FlakyStore(FileStore):
    """A store (made up for the test) that refuses every other batch."""

    def write(self, documents, batch=None):
        if int(batch.rsplit("-", 1)[1]) % 2 == 1:
            raise ConnectionError("store down")
        super().write(documents, batch)


def test_failed_store_batches_go_to_retry_table(spark, stream_root, tmp_path, batch_result):
    folder = tmp_path / "out"
    store = FlakyStore(str(folder / "store"))
    retry = jobs.optional_store_delivery(spark, str(stream_root), store, str(folder), max_files_per_trigger=1)
    stored = store.read(spark)
    retried = {r._id for r in retry.collect()}
    kept = {r._id for r in stored.collect()}
    assert retried and kept and not retried & kept
    assert len(retried | kept) == sum(batch_result.values())
    sinks = file_sinks(str(folder))
    assert rows_of(published_records(sinks.topic.read(spark))) == batch_result


def test_subscribers_each_see_every_message(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    distinct = pq.read_table(f"{root}/article_feed.parquet").select(["partition", "offset"]).to_pylist()
    n = len({(r["partition"], r["offset"]) for r in distinct})
    got = {r.subscriber: r.messages for r in jobs.independent_subscribers(spark, root).collect()}
    assert got == {"process": n, "audit": n}


def test_audit_stream_equals_batch(spark, stream_root, data_dir):
    stream = rows_of(jobs.audit_articles_stream(spark, str(stream_root)))
    assert stream == rows_of(audit.audit_articles(spark, f"{data_dir}/sf0.01"))


def test_dedupe_stream(spark, stream_root, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.01/article_feed.parquet").to_pylist()
    msgs = {(r["partition"], r["offset"]): r for r in table if r["value"] is not None}
    groups = {}
    for m in msgs.values():
        k = (m["key"], m["value"])
        first = min(groups.get(k, [None, 0])[0] or (m["timestamp"], m["partition"], m["offset"]), (m["timestamp"], m["partition"], m["offset"]))
        groups[k] = [first, groups.get(k, [None, 0])[1] + 1]
    got = {(r.key, r.value): (r.partition, r.offset, r.messages) for r in jobs.dedupe_republished_stream(spark, str(stream_root)).collect()}
    assert got == {k: (f[1], f[2], n) for k, (f, n) in groups.items()}


def test_outbox_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert rows_of(jobs.publish_outbox_stream(spark, root)) == rows_of(outbox.publish_articles(spark, root))


def test_envelopes_read_back_with_declared_schema(spark, stream_root, tmp_path):
    sinks = run(spark, stream_root, tmp_path / "out")
    back = spark.read.schema(schemas.ENVELOPE).option("recursiveFileLookup", "true").parquet(sinks.topic.path)
    assert back.where("topic <> 'ARTICLES_PROCESSED'").count() == 0
    assert back.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_retry_delivers_each_failed_batch_once(spark, stream_root, tmp_path, batch_result):
    from lectern.streaming.retry import retry_store_delivery

    folder = tmp_path / "out"
    flaky = FlakyStore(str(folder / "store"))
    jobs.optional_store_delivery(spark, str(stream_root), flaky, str(folder), max_files_per_trigger=1)
    retry = FileTable(str(folder / "retry"), schemas.DOCUMENT)
    store = FileStore(str(folder / "store"))
    assert retry_store_delivery(spark, retry, store)
    assert retry_store_delivery(spark, retry, store) == []
    ids = [r._id for r in store.read(spark).collect()]
    assert len(ids) == len(set(ids)) == sum(batch_result.values())


@pytest.mark.parametrize("path", ["batch", "micro_batch"])
def test_rejecting_malformed_text(spark, tmp_path, data_dir, path):
    from lectern.operators.messages import decode_payloads, distinct_messages
    from lectern.plans.processing import deliver, run_processing
    from lectern.sources.tables import read_feed

    sinks = file_sinks(str(tmp_path / "out"))
    feed = read_feed(spark, f"{data_dir}/sf0.01")
    if path == "batch":
        run_processing(feed, sinks, preview_rows=0, on_malformed="reject")
    else:
        deliver(decode_payloads(distinct_messages(feed)), sinks, preview_rows=0, on_malformed="reject")
    rejects = Counter(r.error for r in sinks.rejects.read(spark).collect())
    published = {(r.partition, r.offset) for r in published_records(sinks.topic.read(spark)).collect()}
    malformed = {(r.partition, r.offset) for r in articles.malformed_messages(spark, f"{data_dir}/sf0.01").collect()}
    unreadable = articles.quarantine_unreadable_messages(spark, f"{data_dir}/sf0.01").count()
    assert rejects == Counter({"malformed": len(malformed), **Counter(r.error for r in sinks.rejects.read(spark).where("error <> 'malformed'").collect())})
    assert rejects["malformed"] > 0 and sum(rejects.values()) == len(malformed) + unreadable
    assert not published & malformed


def test_generated_stream_matches_batch(spark, data_dir, tmp_path):
    from lectern.operators import outbox as outbox_ops
    from lectern.sources.tables import read_phrases

    phrases = read_phrases(spark, f"{data_dir}/sf0.01")
    stream = outbox_ops.generate_stream(spark, phrases, 500, 42)
    q = (
        stream.writeStream.format("parquet")
        .option("path", str(tmp_path / "gen"))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(120)
    q.stop()
    got = rows_of(spark.read.parquet(str(tmp_path / "gen")).select("row", "id", "title", "content"))
    assert sum(got.values()) == 500
    assert got == rows_of(outbox_ops.generate(spark, phrases, 500, 42))


def test_windowed_counts_match_brute_force_for_closed_windows(spark, data_dir):
    import datetime as dt

    from tests.brute_force import load, text_field

    root = f"{data_dir}/sf0.01"
    msgs = load(root)
    counts = Counter()
    latest = None
    for m in msgs.values():
        if m.event_time is None:
            continue
        latest = m.event_time if latest is None else max(latest, m.event_time)
        for rec in m.records:
            if rec[0] is not None:
                hour = m.event_time.replace(minute=0, second=0, microsecond=0)
                counts[(hour, text_field(rec[0]))] += 1
    watermark = latest - dt.timedelta(hours=2)
    got = {}
    for r in jobs.windowed_counts_stream(spark, root).collect():
        start = r.window_start.replace(tzinfo=dt.timezone.utc)
        got[(start, r.id)] = r.records
        assert r.window_end.replace(tzinfo=dt.timezone.utc) - start == dt.timedelta(hours=1)
    closed = {k: v for k, v in counts.items() if k[0] + dt.timedelta(hours=1) <= watermark}
    assert closed and {k: v for k, v in got.items() if k in closed} == closed
    assert set(got) <= set(counts)


def test_stream_reads_a_table_folder_of_part_files(spark, tmp_path, data_dir, batch_result):
    root = tmp_path / "tables"
    folder = root / "article_feed.parquet"
    folder.mkdir(parents=True)
    split_feed(f"{data_dir}/sf0.01", folder)
    for i, f in enumerate(sorted(folder.iterdir())):
        f.rename(folder / f"part-{i:05d}.parquet")
    sinks = run(spark, root, tmp_path / "out")
    assert rows_of(published_records(sinks.topic.read(spark))) == batch_result


def test_source_without_copies_keeps_no_state(spark, data_dir, tmp_path):
    from lectern.streaming.runtime import distinct_stream

    stream = jobs.feed_stream(spark, f"{data_dir}/sf0.01")
    assert distinct_stream(stream, copies=False) is stream
    plan = distinct_stream(stream)._jdf.queryExecution().logical().toString()
    assert "Deduplicate" in plan


def test_one_subscriber_restarts_alone(spark, tmp_path, data_dir):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = split_feed(f"{data_dir}/sf0.01", staged)
    root = tmp_path / "feed"
    root.mkdir()
    for f in files[:2]:
        f.rename(root / f.name)
    out = tmp_path / "out"
    audit_tables = jobs.audit_tables(str(out / "audit"))
    ledgers = {
        "process": FileTable(str(out / "process" / "consumed"), jobs.CONSUMED_SCHEMA),
        "audit": FileTable(str(out / "audit" / "consumed"), jobs.CONSUMED_SCHEMA),
    }

    def run_audit():
        jobs.start_audit(
            spark, jobs.feed_stream(spark, str(root)), *audit_tables, str(out / "audit" / "checkpoint"),
            "audit_alone", ledger=ledgers["audit"],
        ).awaitTermination()

    run_audit()
    files[2].rename(root / files[2].name)
    run(spark, root, out / "process", ledger=ledgers["process"])
    run_audit()
    distinct = len({(r["partition"], r["offset"]) for r in pq.read_table(f"{data_dir}/sf0.01/article_feed.parquet").to_pylist()})
    for ledger in ledgers.values():
        assert ledger.read(spark).agg({"messages": "sum"}).first()[0] == distinct


def test_random_articles_continue_from_the_checkpoint(spark, data_dir, tmp_path):
    from lectern.plans.outbox import generate_articles
    from lectern.streaming.jobs import generate_articles_stream

    root, folder = f"{data_dir}/sf0.01", str(tmp_path)
    assert rows_of(generate_articles_stream(spark, root, 250, 7, 100, folder)) == rows_of(generate_articles(spark, root, 250, 7))
    again = generate_articles_stream(spark, root, 400, 7, 200, str(tmp_path / "other"))
    assert rows_of(again) == rows_of(generate_articles(spark, root, 400, 7))
    # Further triggers on the first folder repeat none of its rows.
    generate_articles_stream(spark, root, 100, 7, 100, folder)
    assert rows_of(generate_articles_stream(spark, root, 100, 7, 100, folder)) == rows_of(generate_articles(spark, root, 100, 7))
