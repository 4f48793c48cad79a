"""Publisher jobs: stamp and publish outbox articles, generate random articles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions.times import iso_utc_text
from lectern.operators import outbox as ops
from lectern.operators import tracing
from lectern.operators.articles import parse_articles
from lectern.operators.messages import decode_payloads
from lectern.plans.articles import parsed
from lectern.session import run_folder
from lectern.sources.tables import read_feed, read_outbox, read_phrases, read_store
from lectern.sources.topics import FileTopic, header_value, source_header

# Fixed publish time and draw settings of the registered runs, so their
# output is repeatable.
PUBLISH_AT = datetime(2024, 3, 15, 12, 0, 0, 123456, tzinfo=timezone.utc)
GENERATED_ROWS = 100_000
GENERATOR_SEED = 42


def raw_topic(folder: str) -> FileTopic:
    return FileTopic(f"{folder}/topic/{schemas.RAW_TOPIC}", schemas.RAW_TOPIC)


def stamp_articles(spark: SparkSession, root: str) -> DataFrame:
    """Outbox submission times as ISO UTC text in the publisher's format."""
    return read_outbox(spark, root).select("outbox_id", iso_utc_text(F.col("created_at")).alias("stamp"))


def publish(messages: DataFrame, topic: FileTopic, ident: str, batch: str | None = None) -> None:
    """Append raw-topic messages, each with a header naming the row it came from."""
    topic.write(
        messages.select("key", "value", source_header(F.col(ident).cast("string")).alias("headers")), batch
    )


def published(spark: SparkSession, topic: FileTopic, ident: str) -> DataFrame:
    rows = topic.read(spark)
    return rows.select(
        header_value("source").cast("long").alias(ident),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def publish_articles(spark: SparkSession, root: str, at: datetime = PUBLISH_AT) -> DataFrame:
    """Publish every outbox row to the raw topic with publish time ``at``; returns what was published."""
    topic = raw_topic(run_folder(spark, "publish"))
    publish(ops.raw_messages(read_outbox(spark, root), F.lit(at)), topic, "outbox_id")
    return published(spark, topic, "outbox_id")


def outbox_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_submissions(read_outbox(spark, root))


def unpublished_outbox_articles(spark: SparkSession, root: str) -> DataFrame:
    """Outbox articles with no processed record of the same id, title and content."""
    return ops.unpublished(read_outbox(spark, root), parsed(spark, root))


def trace_outbox_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Every submission's way through the flow: the message that carried it, the delay, and whether the store has it."""
    # Copies of a message cannot change a first match, so they are left in and no text is shuffled.
    decoded = decode_payloads(read_feed(spark, root))
    records = parse_articles(decoded, carry=("partition", "offset", "timestamp"))
    return tracing.trace(read_outbox(spark, root), records, read_store(spark, root))


def generate_articles(spark: SparkSession, root: str, n: int = GENERATED_ROWS, seed: int = GENERATOR_SEED) -> DataFrame:
    """``n`` random articles drawn from the phrase pools, repeatable from ``seed``."""
    return ops.generate(spark, read_phrases(spark, root), n, seed)


def publish_random_articles(
    spark: SparkSession, root: str, n: int = GENERATED_ROWS, seed: int = GENERATOR_SEED, at: datetime = PUBLISH_AT
) -> DataFrame:
    """The scheduled producer: draw, time-stamp and publish ``n`` articles; returns what was published."""
    topic = raw_topic(run_folder(spark, "publish_random"))
    articles = ops.generate(spark, read_phrases(spark, root), n, seed)
    publish(ops.raw_messages(articles, F.lit(at)), topic, "row")
    return published(spark, topic, "row")


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their own names; tests compare the jobs above with them.

STAMP_TEXT_SQL = """
WITH t AS (
  SELECT outbox_id, strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S') AS whole,
         ((epoch_us(created_at) % 1000000) + 1000000) % 1000000 AS micros
  FROM article_outbox
)
SELECT outbox_id,
       CASE WHEN micros = 0 THEN whole ELSE whole || '.' || lpad(CAST(micros AS VARCHAR), 6, '0') END AS stamp
FROM t
"""

DUPLICATE_SUBMISSIONS_SQL = """
WITH r AS (
  SELECT outbox_id, min(outbox_id) OVER (PARTITION BY id, title, content) AS first_outbox_id
  FROM article_outbox
  WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL
)
SELECT outbox_id, first_outbox_id FROM r WHERE outbox_id <> first_outbox_id
"""
