"""The processing job: raw topic to processed topic, document store and rejects.

Plan per batch: scan (declared schema) -> deduplicate copies (one shuffle,
hashed on the message position) -> decode -> parse -> flag -> key/encode.
Parsing is narrow and runs in the JVM; the parsed rows are persisted once
and fed to each sink, so no sink parses again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.schemas import ARTICLE
from lectern.functions.payload import MALFORMED, article_records, is_blank
from lectern.operators.articles import (
    malformed_flag,
    mark_processed,
    parse_articles,
    record_array,
    to_documents,
    to_messages,
    with_records,
)
from lectern.operators.messages import decode_payloads, distinct_messages, unreadable_messages
from lectern.operators.monitoring import BatchCounts
from lectern.operators.verification import verify_published
from lectern.session import configure, run_folder
from lectern.sources.store import FileStore, FileTable
from lectern.sources.tables import read_feed
from lectern.sources.topics import FileTopic, header_value, source_header
from lectern.staging import RunTables

PREVIEW_ROWS = 20

log = logging.getLogger("lectern.processing")


def processed_records(decoded: DataFrame, carry=("partition", "offset"), on_malformed: str = "keep") -> DataFrame:
    """Parsed and flagged article records of decoded messages.

    ``on_malformed="keep"`` publishes unparseable text as one empty record
    (flagged ``malformed``); ``"reject"`` leaves it out, for jobs that send
    it to the rejects table instead (see ``malformed_rejects``).
    """
    records = parse_articles(decoded, carry=carry)
    if on_malformed == "reject":
        records = records.where(~F.col("malformed"))
    elif on_malformed != "keep":
        raise ValueError(f"on_malformed must be 'keep' or 'reject', not {on_malformed!r}")
    return mark_processed(records)


def malformed_rejects(decoded: DataFrame) -> DataFrame:
    """Readable messages whose text parses as no article, as rejects with reason ``malformed``."""
    bad = F.col("text").isNotNull() & ~is_blank("text") & article_records("text").isNull()
    return decoded.where(bad).select("topic", "partition", "offset", "value", F.lit(MALFORMED).alias("error"))


def processed_messages(feed: DataFrame) -> DataFrame:
    """Processed-topic messages (partition, offset, pos, key, value) of a raw feed."""
    return to_messages(processed_records(decode_payloads(distinct_messages(feed))))


def topic_messages(processed: DataFrame) -> DataFrame:
    """Key, value and source header of each processed record, ready for a topic sink."""
    msgs = to_messages(processed)
    source = F.concat_ws(":", F.lit(schemas.RAW_TOPIC), "partition", "offset", "pos")
    return msgs.select("key", "value", source_header(source).alias("headers"))


def published_records(topic_rows: DataFrame) -> DataFrame:
    """Read processed-topic envelopes back as (partition, offset, pos, key, value)."""
    src = F.split(header_value("source"), ":")
    return topic_rows.select(
        src[1].cast("int").alias("partition"),
        src[2].cast("long").alias("offset"),
        src[3].cast("int").alias("pos"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print the first rows untruncated, for an operator watching the job."""
    df.show(rows, truncate=False)


@dataclass
class Sinks:
    """Where the processing job delivers: the processed topic, the store, rejects."""

    topic: object
    store: object
    rejects: object


def file_sinks(folder: str, partitions: int = 6) -> Sinks:
    return Sinks(
        topic=FileTopic(f"{folder}/topic/{schemas.PROCESSED_TOPIC}", schemas.PROCESSED_TOPIC, partitions),
        store=FileStore(f"{folder}/store"),
        rejects=FileTable(f"{folder}/rejects", schemas.REJECT),
    )


def deliver(
    decoded: DataFrame,
    sinks: Sinks,
    batch: str | None = None,
    between_sinks: Callable[[], None] | None = None,
    preview_rows: int = PREVIEW_ROWS,
    on_malformed: str = "keep",
    retry: FileTable | None = None,
    counts: BatchCounts | None = None,
) -> None:
    """Write one batch of decoded messages to every sink.

    The decoded messages (unless the caller cached them) and their parsed
    records are persisted for the duration, so rejects and records come from
    one read of the input and each record is parsed once for all sinks. The topic is written before
    the store. With ``batch`` set, each sink replaces that batch's earlier
    output, so a replay after a crash between the sinks leaves every row
    once in each. With a ``retry`` table the store is optional: a failed
    store write is logged and its documents kept in the retry table (a
    failed retry write fails the job), while the topic stays complete. ``counts`` watches what is
    taken, published and set aside.
    """
    owned = not decoded.is_cached
    if owned:
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    processed = processed_records(decoded, on_malformed=on_malformed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = unreadable_messages(counts.taken(decoded) if counts else decoded)
        if on_malformed == "reject":
            rejects = rejects.unionByName(malformed_rejects(decoded))
        sinks.rejects.write(counts.rejected(rejects) if counts else rejects, batch)
        sinks.topic.write(topic_messages(counts.delivered(processed) if counts else processed), batch)
        if between_sinks is not None:
            between_sinks()
        docs = to_documents(processed)
        if retry is None:
            sinks.store.write(docs, batch)
        else:
            try:
                sinks.store.write(docs, batch)
                retry.clear(spark=docs.sparkSession, batch=batch)
            except Exception as err:
                log.error("store write failed for batch %s: %s", batch, err)
                retry.write(docs, batch)
        if preview_rows:
            preview(processed, preview_rows)
    finally:
        processed.unpersist()
        if owned:
            decoded.unpersist()


def run_processing(
    feed: DataFrame,
    sinks: Sinks,
    preview_rows: int = PREVIEW_ROWS,
    on_malformed: str = "keep",
    batch: str | None = None,
) -> None:
    """Batch run of the processing job over a raw feed (a backfill or replay).

    One pass decodes and parses every distinct message into a staged table
    in the shared folder: one row per article record, plus one row per
    unreadable message carrying its bytes and reason. Every sink reads that
    table, so each message is read, decoded and parsed once, and a lost
    executor costs a re-read rather than a re-parse. The staged table is
    removed when the last sink is done, and after a failure.
    """
    if on_malformed not in ("keep", "reject"):
        raise ValueError(f"on_malformed must be 'keep' or 'reject', not {on_malformed!r}")
    spark = feed.sparkSession
    decoded = with_records(decode_payloads(distinct_messages(feed)))
    names = [f.name for f in ARTICLE.fields]
    rows = decoded.select(
        "topic",
        "partition",
        "offset",
        "error",
        malformed_flag().alias("malformed"),
        F.when(F.col("error").isNotNull() | malformed_flag(), F.col("value")).alias("_raw"),
        F.posexplode_outer(record_array()).alias("pos", "_record"),
    )
    # An unreadable message keeps its one (record-less) row; blank text and
    # [] keep none.
    rows = rows.where(F.col("pos").isNotNull() | F.col("error").isNotNull()).select(
        "topic", "partition", "offset", "pos", *[F.col("_record")[n].alias(n) for n in names],
        "malformed", "error", "_raw",
    )
    staged = mark_processed(rows)
    with RunTables(spark, "records") as tables:
        staged = tables.save("records", staged)
        rejects = staged.where(F.col("error").isNotNull()).select(
            "topic", "partition", "offset", F.col("_raw").alias("value"), "error"
        )
        processed = staged.where(F.col("error").isNull())
        if on_malformed == "reject":
            rejects = rejects.unionByName(
                processed.where(F.col("malformed")).select(
                    "topic", "partition", "offset", F.col("_raw").alias("value"), F.lit(MALFORMED).alias("error")
                )
            )
            processed = processed.where(~F.col("malformed"))
        sinks.rejects.write(rejects, batch)
        sinks.topic.write(topic_messages(processed), batch)
        sinks.store.write(to_documents(processed), batch)
        if preview_rows:
            preview(processed.drop("_raw", "topic", "error"), preview_rows)


def process_articles(spark: SparkSession, root: str) -> DataFrame:
    """Run the processing job over the raw topic dump in ``root``.

    Publishes to the processed topic, appends documents to the store, sets
    unreadable messages aside and previews the rows; returns what was
    published, read back from the processed topic.
    """
    configure(spark)
    sinks = file_sinks(run_folder(spark, "process_articles"))
    run_processing(read_feed(spark, root), sinks)
    return published_records(sinks.topic.read(spark))


def verify_processed_topic(spark: SparkSession, root: str) -> DataFrame:
    """Run the processing job, then check the processed topic it wrote against the raw topic.

    Each expected record is looked up by the source position in its message
    header; the result gives each position's status (see
    ``lectern.operators.verification.verify_published``).
    """
    configure(spark)
    sinks = file_sinks(run_folder(spark, "verify_processed_topic"))
    feed = read_feed(spark, root)
    run_processing(feed, sinks, preview_rows=0)
    return verify_published(published_records(sinks.topic.read(spark)), processed_messages(feed))
