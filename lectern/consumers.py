"""Start the long-running consumers of the raw topic from a shell, and keep them running until stopped.

    python -m lectern.consumers process audit --brokers broker-1:9092,broker-2:9093 \\
        --store mongodb://store:27017 --folder hdfs:///shared/consumers --trigger "5 seconds"

``process`` flags articles and delivers them to the processed topic and the document store; ``audit`` keeps every message's
fields in a table. Each has its own checkpoint under the folder, so one can be stopped and started again without the other,
and goes on where it stopped. Without saved progress a consumer starts at the earliest message.

Without ``--brokers`` the raw topic is read from Parquet files (``--feed``), and the processed topic is written under the folder;
without ``--store`` the documents are. An interrupt or a termination signal stops the consumers.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.plans.processing import Sinks, file_sinks, published_records
from lectern.session import configure, run_folder
from lectern.sources.store import MongoStore
from lectern.sources.topics import KafkaTopic
from lectern.streaming.jobs import audit_tables, feed_stream, start_audit, start_processing

CONSUMERS = ("process", "audit")


def _consumer(name: str) -> str:
    if name not in CONSUMERS:
        raise argparse.ArgumentTypeError(f"{name!r} is neither process nor audit")
    return name


def parser() -> argparse.ArgumentParser:
    out = argparse.ArgumentParser(prog="python -m lectern.consumers", description=__doc__.split("\n\n")[0])
    out.add_argument("consumers", nargs="*", type=_consumer, help="process, audit or both (default: both)")
    source = out.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers of both topics")
    source.add_argument("--feed", help="folder whose article_feed*.parquet files are the raw topic")
    out.add_argument("--topic", default=schemas.RAW_TOPIC, help="raw topic (default: %(default)s)")
    out.add_argument("--processed-topic", default=schemas.PROCESSED_TOPIC, help="topic of processed articles (default: %(default)s)")
    out.add_argument("--partitions", type=int, help="partitions of the processed topic, to place keys as Kafka clients do")
    out.add_argument("--store", help="MongoDB connection URI")
    out.add_argument("--database", default="kafka_data")
    out.add_argument("--collection", default="processed_articles")
    out.add_argument("--folder", required=True, help="shared folder of the audit and rejects tables")
    out.add_argument("--checkpoint", help="shared folder of the consumers' progress (default: <folder>/checkpoints)")
    when = out.add_mutually_exclusive_group()
    when.add_argument("--trigger", help='time between batches, such as "10 seconds" (default: one after another)')
    when.add_argument("--once", action="store_true", help="take what is there, then stop")
    out.add_argument("--batch-messages", type=int, help="most messages per batch from Kafka")
    return out


def source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """The raw topic as a stream."""
    if options.brokers:
        return KafkaTopic(options.topic, {"kafka.bootstrap.servers": options.brokers}).stream(spark, options.batch_messages)
    return feed_stream(spark, options.feed)


def sinks(options: argparse.Namespace) -> Sinks:
    """Where the processing consumer delivers."""
    out = file_sinks(f"{options.folder}/process")
    if options.brokers:
        out.topic = KafkaTopic(options.processed_topic, {"kafka.bootstrap.servers": options.brokers}, options.partitions)
    if options.store:
        out.store = MongoStore(options.store, options.database, options.collection)
    return out


def launch(spark: SparkSession, options: argparse.Namespace) -> list:
    """Start the wanted consumers; returns their running queries."""
    configure(spark)
    checkpoint = options.checkpoint or f"{options.folder}/checkpoints"
    # Kafka never repeats a position; files of a dump may.
    how = {"available_now": options.once, "processing_time": options.trigger, "copies": not options.brokers}
    queries = []
    for consumer in options.consumers or CONSUMERS:
        stream, place = source(spark, options), f"{checkpoint}/{consumer}"
        if consumer == "process":
            queries.append(start_processing(spark, stream, sinks(options), place, "process_articles", **how))
        else:
            queries.append(start_audit(spark, stream, *audit_tables(f"{options.folder}/audit"), place, "audit_articles", **how))
    return queries


def wait(queries: list) -> None:
    """Wait until all queries have ended. If one fails, the others are stopped and its error is raised."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    options = parser().parse_args(argv)
    spark = SparkSession.builder.appName("lectern consumers").getOrCreate()
    queries = launch(spark, options)

    def stop(*_) -> None:
        for q in queries:
            q.stop()

    for name in (signal.SIGINT, signal.SIGTERM):
        signal.signal(name, stop)
    wait(queries)


def delivered(spark: SparkSession, folder: str) -> DataFrame:
    """``consumer, partition, offset, pos, value`` of all records that consumers without brokers delivered under ``folder``."""
    processed = published_records(file_sinks(f"{folder}/process").topic.read(spark))
    audited = audit_tables(f"{folder}/audit")[0].read(spark)
    return processed.select(F.lit("process").alias("consumer"), "partition", "offset", "pos", "value").union(
        audited.select(F.lit("audit"), "partition", "offset", F.lit(0), "processed_json")
    )


def run_article_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Both consumers over the raw topic dump in ``root`` until all of it is taken; returns what they delivered."""
    folder = run_folder(spark, "consumers")
    wait(launch(spark, parser().parse_args(["--feed", root, "--folder", folder, "--once"])))
    return delivered(spark, folder)


if __name__ == "__main__":
    main()
