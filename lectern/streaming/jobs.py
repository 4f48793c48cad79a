"""The streaming jobs: processing, audit, fan-out, retries, de-duplication and windows.

Each runs as its own query with its own checkpoint, so subscribers keep
separate progress. Sinks are written in ``foreachBatch`` with a batch tag
(see ``runtime.tagged``); a replayed batch replaces its own output, which
gives each row once per sink after a crash between sinks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.operators import open_records as opn
from lectern.operators import outbox as outbox_ops
from lectern.operators.articles import mark_processed, parse_articles
from lectern.operators.messages import decode_payloads
from lectern.operators.monitoring import REPORT, BatchCounts, totals
from lectern.operators.topic import value_digest
from lectern.plans.articles import decoded
from lectern.plans.audit import AUDIT_SCHEMA, run_audit
from lectern.plans.outbox import GENERATED_ROWS, GENERATOR_SEED, PUBLISH_AT, publish, published, raw_topic
from lectern.plans.processing import PREVIEW_ROWS, Sinks, deliver, file_sinks, preview, processed_records, published_records
from lectern.session import run_folder
from lectern.sources.refusals import REFUSED, SelectiveStore
from lectern.sources.store import FileTable
from lectern.sources.tables import read_phrases
from lectern.staging import RunTables
from lectern.streaming.runtime import distinct_stream, log, read_stream_table, read_table_stream, start, tagged

CONSUMED_SCHEMA = "partition int, messages long"
BACKLOG_BATCHES = 4


def feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, root, "article_feed", schemas.ENVELOPE, max_files_per_trigger)


def feed_stream_files(spark: SparkSession, root: str) -> list[str]:
    """The files that ``feed_stream`` has to read now."""
    return read_stream_table(spark, root, "article_feed", schemas.ENVELOPE).inputFiles()


def record_consumed(batch: DataFrame, ledger: FileTable, tag: str) -> None:
    """Append per-partition counts of the distinct messages a batch consumed."""
    ledger.write(batch.groupBy("partition").agg(F.count(F.lit(1)).alias("messages")), tag)


def report_batch(spark: SparkSession, counts: BatchCounts, consumer: str, reports: FileTable, tag: str) -> None:
    """Log a finished batch's counts and keep them; a replayed batch replaces its own."""
    report = counts.report(spark, consumer)
    log.info("batch %s: %s", tag, report.first().asDict())
    reports.write(report, f"{consumer}-{tag}")


def start_processing(
    spark: SparkSession,
    stream: DataFrame,
    sinks: Sinks,
    checkpoint: str,
    name: str = "process_articles",
    ledger: FileTable | None = None,
    retry: FileTable | None = None,
    between_sinks: Callable[[], None] | None = None,
    dedupe_watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    reports: FileTable | None = None,
    preview_rows: int = 0,
    copies: bool = True,
):
    """Start the processing job as a stream; returns the running query.

    ``copies=False`` for a source that never repeats a position (Kafka). With ``available_now=False``
    it runs until stopped, with a batch every ``processing_time`` (such as ``"10 seconds"``) or one after another.
    ``reports`` gets each batch's counts as it ends.
    """
    decoded = decode_payloads(distinct_stream(stream, dedupe_watermark, copies))

    def write(batch: DataFrame, tag: str) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = BatchCounts() if reports is not None else None
            deliver(batch, sinks, batch=tag, between_sinks=between_sinks, preview_rows=preview_rows, retry=retry, counts=counts)
            if counts:
                report_batch(batch.sparkSession, counts, "process", reports, tag)
            if ledger is not None:
                record_consumed(batch, ledger, tag)
        finally:
            batch.unpersist()

    return start(decoded, name, checkpoint, write, available_now, processing_time)


def start_audit(
    spark: SparkSession,
    stream: DataFrame,
    audit: FileTable,
    rejects: FileTable,
    checkpoint: str,
    name: str = "audit_articles",
    ledger: FileTable | None = None,
    dedupe_watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    reports: FileTable | None = None,
    copies: bool = True,
):
    """Start the audit job as a stream; returns the running query.

    ``copies``, ``available_now``, ``processing_time`` and ``reports`` are those of ``start_processing``.
    """
    opened = opn.with_open_fields(decode_payloads(distinct_stream(stream, dedupe_watermark, copies)))

    def write(batch: DataFrame, tag: str) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = BatchCounts() if reports is not None else None
            run_audit(batch, audit, rejects, tag, counts=counts)
            if counts:
                report_batch(batch.sparkSession, counts, "audit", reports, tag)
            if ledger is not None:
                record_consumed(batch, ledger, tag)
        finally:
            batch.unpersist()

    return start(opened, name, checkpoint, write, available_now, processing_time)


def process_articles_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the processing stream over the raw topic until its backlog is done; returns what was published."""
    folder = run_folder(spark, "process_stream")
    sinks = file_sinks(folder)
    start_processing(spark, feed_stream(spark, root), sinks, f"{folder}/checkpoint").awaitTermination()
    return published_records(sinks.topic.read(spark))


def audit_tables(folder: str) -> tuple[FileTable, FileTable]:
    return FileTable(f"{folder}/audit", AUDIT_SCHEMA), FileTable(f"{folder}/rejects", schemas.REJECT)


def audit_articles_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the audit stream over the raw topic until its backlog is done; returns the audit table."""
    folder = run_folder(spark, "audit_stream")
    audit, rejects = audit_tables(folder)
    start_audit(spark, feed_stream(spark, root), audit, rejects, f"{folder}/checkpoint").awaitTermination()
    return audit.read(spark)


def consumed(spark: SparkSession, ledger: FileTable, subscriber: str) -> DataFrame:
    return ledger.read(spark).agg(F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages")).select(
        F.lit(subscriber).alias("subscriber"), "messages"
    )


def independent_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Run the processing and audit streams side by side, each with its own checkpoint.

    Returns how many distinct messages each consumed.
    """
    folder = run_folder(spark, "subscribers")
    sinks = file_sinks(f"{folder}/process")
    audit, rejects = audit_tables(f"{folder}/audit")
    ledgers = {
        "process": FileTable(f"{folder}/process/consumed", CONSUMED_SCHEMA),
        "audit": FileTable(f"{folder}/audit/consumed", CONSUMED_SCHEMA),
    }
    queries = [
        start_processing(
            spark, feed_stream(spark, root), sinks, f"{folder}/process/checkpoint", "process_subscriber",
            ledger=ledgers["process"],
        ),
        start_audit(
            spark, feed_stream(spark, root), audit, rejects, f"{folder}/audit/checkpoint", "audit_subscriber",
            ledger=ledgers["audit"],
        ),
    ]
    for q in queries:
        q.awaitTermination()
    return consumed(spark, ledgers["process"], "process").unionByName(consumed(spark, ledgers["audit"], "audit"))


def monitor_article_streams(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the processing and audit streams and report what each has taken, delivered and set aside.

    Every batch leaves its counts in ``<folder>/reports`` as it ends; the result adds them up.
    """
    folder = folder or run_folder(spark, "monitored")
    reports = FileTable(f"{folder}/reports", REPORT)

    def feed() -> DataFrame:
        return feed_stream(spark, root, max_files_per_trigger)

    queries = [
        start_processing(spark, feed(), file_sinks(f"{folder}/process"), f"{folder}/process/checkpoint", "monitored_process", reports=reports),
        start_audit(spark, feed(), *audit_tables(f"{folder}/audit"), f"{folder}/audit/checkpoint", "monitored_audit", reports=reports),
    ]
    for q in queries:
        q.awaitTermination()
    return totals(reports.read(spark))


def sink_copies(spark: SparkSession, sinks: Sinks) -> DataFrame:
    """Per sink and processed record: how many times the sink holds it."""
    topic = published_records(sinks.topic.read(spark)).select("partition", "offset", "pos")
    parts = F.split("_id", ":")
    store = sinks.store.read(spark).select(
        parts[1].cast("int").alias("partition"), parts[2].cast("long").alias("offset"), parts[3].cast("int").alias("pos")
    )

    def count(df: DataFrame, sink: str) -> DataFrame:
        return df.groupBy("partition", "offset", "pos").agg(F.count(F.lit(1)).alias("copies")).select(
            F.lit(sink).alias("sink"), "partition", "offset", "pos", "copies"
        )

    return count(topic, "topic").unionByName(count(store, "store"))


def fan_out_processed_articles(
    spark: SparkSession, root: str, between_sinks: Callable[[], None] | None = None, folder: str | None = None
) -> DataFrame:
    """Stream processed rows to the topic and then the store; report each row's copies per sink.

    If the job fails between the two sinks, rerunning it resumes from the
    checkpoint and the replayed batch replaces its own output. The backlog is read in up to
    ``BACKLOG_BATCHES`` batches, however many files it has: a failure repeats only one of them, and
    their fixed cost does not grow with the topic.
    """
    folder = folder or run_folder(spark, "fan_out")
    sinks = file_sinks(folder)
    files = len(feed_stream_files(spark, root))
    stream = feed_stream(spark, root, max(1, -(-files // BACKLOG_BATCHES)))
    start_processing(spark, stream, sinks, f"{folder}/checkpoint", "fan_out", between_sinks=between_sinks).awaitTermination()
    return sink_copies(spark, sinks)


def optional_store_delivery(
    spark: SparkSession, root: str, store, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream with a store that may fail: the topic stays complete, failed documents go to a retry table.

    Returns the retry table.
    """
    folder = folder or run_folder(spark, "optional_store")
    sinks = file_sinks(folder)
    sinks.store = store
    retry = FileTable(f"{folder}/retry", schemas.DOCUMENT)
    start_processing(
        spark,
        feed_stream(spark, root, max_files_per_trigger),
        sinks,
        f"{folder}/checkpoint",
        "optional_store",
        retry=retry,
    ).awaitTermination()
    return retry.read(spark)


def isolate_refused_documents(
    spark: SparkSession, root: str, store, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream into a store that may refuse documents: it gets all others, and a failures table keeps the refused ones.

    ``store`` has ``connect`` (see ``SelectiveStore``) and ``read``. Returns ``_id, stored`` of every document.
    """
    folder = folder or run_folder(spark, "selective_store")
    failures = FileTable(f"{folder}/failures", REFUSED)
    sinks = file_sinks(folder)
    sinks.store = SelectiveStore(store.connect, failures)
    stream = feed_stream(spark, root, max_files_per_trigger)
    start_processing(spark, stream, sinks, f"{folder}/checkpoint", "selective_store").awaitTermination()
    kept = store.read(spark).select("_id", F.lit(True).alias("stored"))
    return kept.unionByName(failures.read(spark).select("_id", F.lit(False).alias("stored")))


def dedupe_republished_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the raw topic keeping one message per distinct (key, value) pair.

    Seen pairs live in the aggregation's checkpointed state: per pair, the
    earliest message (broker time, partition, offset) and the count of
    distinct messages. Each batch appends its updated pairs; the latest
    update of each pair is the result.
    """
    folder = folder or run_folder(spark, "dedupe_stream")
    updates = FileTable(f"{folder}/updates")
    live = distinct_stream(feed_stream(spark, root)).where(F.col("value").isNotNull())
    pairs = live.groupBy("key", value_digest().alias("digest")).agg(
        F.min(F.struct("timestamp", "partition", "offset", "value")).alias("first"),
        F.count(F.lit(1)).alias("messages"),
    )

    def write(batch: DataFrame, tag: str) -> None:
        batch_no = int(tag.rsplit("-", 1)[1])
        updates.write(batch.withColumn("batch", F.lit(batch_no)), tag)

    (
        pairs.writeStream.outputMode("update")
        .queryName("dedupe_republished")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(tagged(spark, f"{folder}/checkpoint", write))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    latest = updates.read(spark).groupBy("key", "digest").agg(F.max(F.struct("batch", "first", "messages")).alias("u"))
    return latest.select(
        "key",
        F.col("u.first.value").alias("value"),
        F.col("u.first.partition").alias("partition"),
        F.col("u.first.offset").alias("offset"),
        F.col("u.first.timestamp").alias("timestamp"),
        F.col("u.messages").alias("messages"),
    )


def windowed_counts_stream(
    spark: SparkSession, root: str, window: str = "1 hour", watermark: str = "2 hours", folder: str | None = None
) -> DataFrame:
    """Processed records per article id in event-time windows, late messages dropped.

    Event time is the producer's time stamp in the payload. Windows are
    emitted once the watermark passes their end (append mode), so each
    window is written once.
    """
    folder = folder or run_folder(spark, "windowed_counts")
    timed = opn.with_event_time(decode_payloads(distinct_stream(feed_stream(spark, root))))
    records = mark_processed(parse_articles(timed, carry=("partition", "offset", "event_time")))
    counts = (
        records.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "id")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "records")
    )
    (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{folder}/counts")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema("window_start timestamp, window_end timestamp, id string, records long").parquet(
        f"{folder}/counts"
    )


def publish_outbox_stream(spark: SparkSession, root: str, at: datetime = PUBLISH_AT, folder: str | None = None) -> DataFrame:
    """Publish outbox rows to the raw topic as they arrive, with a fixed publish time."""
    folder = folder or run_folder(spark, "publish_stream")
    topic = raw_topic(folder)
    rows = read_table_stream(spark, root, "article_outbox", schemas.OUTBOX)
    messages = outbox_ops.raw_messages(rows, F.lit(at))

    def write(batch: DataFrame, tag: str) -> None:
        publish(batch, topic, "outbox_id", tag)

    start(messages, "publish_outbox", f"{folder}/checkpoint", write).awaitTermination()
    return published(spark, topic, "outbox_id")


def generate_articles_stream(
    spark: SparkSession,
    root: str,
    n: int = GENERATED_ROWS,
    seed: int = GENERATOR_SEED,
    rows_per_batch: int = GENERATED_ROWS // 4,
    folder: str | None = None,
) -> DataFrame:
    """Publish random articles to the raw topic, ``rows_per_batch`` per trigger; returns rows 1 to ``n`` as published.

    The stream has no end: each trigger here runs it once more from its checkpoint, until
    ``n`` rows are due. The rows are those of ``generate_articles`` for the same seed.
    """
    folder = folder or run_folder(spark, "generate_stream")
    topic = raw_topic(folder)

    def write(batch: DataFrame, tag: str) -> None:
        publish(outbox_ops.raw_messages(batch, F.current_timestamp()), topic, "row", tag)

    for _ in range(-(-n // rows_per_batch)):
        articles = outbox_ops.generate_stream(spark, read_phrases(spark, root), rows_per_batch, seed)
        start(articles, "generate_articles", f"{folder}/checkpoint", write).awaitTermination()
    article = F.from_json("value", "id string, title string, content string").alias("article")
    return published(spark, topic, "row").where(F.col("row") <= n).select("row", article).select("row", "article.*")


def preview_articles(spark: SparkSession, root: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Print processed records of each micro-batch on the console, untruncated.

    A batch is written out before its first rows are shown: showing rows reads a part of a batch only, while the
    stream's seen positions have to be kept for all of it. Returns the processed records of the stream's source as a batch frame.
    """
    folder = run_folder(spark, "preview")
    records = processed_records(decode_payloads(distinct_stream(feed_stream(spark, root))))

    def write(batch: DataFrame, _: str) -> None:
        with RunTables(batch.sparkSession, "preview_batch") as tables:
            preview(tables.save("records", batch), rows)

    start(records, "preview", f"{folder}/checkpoint", write).awaitTermination()
    return processed_records(decoded(spark, root))
