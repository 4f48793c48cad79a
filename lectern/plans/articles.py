"""Batch jobs over the raw topic built from the article transforms.

Each job scans the dump with the declared envelope schema, counts each
message position once, and applies narrow transforms; the only shuffle is
the de-duplication of copies, and grouped reports aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions.payload import article_records, decoded_text, is_blank, starts_array
from lectern.functions.placement import crc32_partition
from lectern.operators import articles as ops
from lectern.operators.messages import decode_payloads as decode_op
from lectern.operators.messages import distinct_messages, unreadable_messages
from lectern.plans.processing import processed_records, topic_messages
from lectern.session import run_folder
from lectern.sources.store import FileStore
from lectern.sources.tables import read_feed
from lectern.sources.topics import FileTopic


def messages(spark: SparkSession, root: str, *columns) -> DataFrame:
    """Distinct messages of the dump, projected to ``columns`` before the shuffle.

    ``columns`` are names or named expressions over the envelope; copies of
    a message are identical, so an expression gives the same value on each.
    """
    feed = read_feed(spark, root)
    if columns:
        named = [c for c in columns if not isinstance(c, str)]
        names = [c for c in columns if isinstance(c, str)]
        feed = feed.select(*dict.fromkeys(["topic", "partition", "offset", *names]), *named)
    return distinct_messages(feed)


def value_bytes():
    """Payload length in bytes, null for a tombstone."""
    return F.length("value").cast("long").alias("value_bytes")


def decoded(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return decode_op(messages(spark, root, "value", *columns))


def parsed(spark: SparkSession, root: str, *carry: str) -> DataFrame:
    extra = [c for c in carry if c not in ("partition", "offset")]
    return ops.parse_articles(decoded(spark, root, *extra), carry=("partition", "offset", *extra))


def read_article_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw topic as typed envelope rows, one per message, bytes untouched."""
    return messages(spark, root, *schemas.ENVELOPE.fieldNames()).select(*schemas.ENVELOPE.fieldNames())


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each message's value as strict UTF-8 text, with tombstones and bad bytes marked."""
    return decoded(spark, root).select("partition", "offset", "text", "error")


def quarantine_unreadable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Tombstones and undecodable values, with their bytes and a reason.

    Writes the rejects table and returns it as written.
    """
    folder = run_folder(spark, "quarantine")
    # Copies are identical, so unreadable messages can be picked out before
    # the de-duplication shuffle, which then moves only the rejects.
    feed = read_feed(spark, root)
    unreadable = feed.where(F.col("value").isNull() | decoded_text("value").isNull())
    unreadable_messages(decode_op(distinct_messages(unreadable))).write.parquet(f"{folder}/rejects")
    return spark.read.schema(schemas.REJECT).parquet(f"{folder}/rejects")


def parse_articles(spark: SparkSession, root: str) -> DataFrame:
    """One row per article record, with its message position and a malformed flag."""
    return parsed(spark, root)


def expand_article_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of the messages that carry a JSON array, with the array's length."""
    arrays = ops.array_elements(decoded(spark, root))
    rows = ops.parse_articles(arrays, carry=("partition", "offset", "elements"))
    return rows.select("partition", "offset", "pos", "id", "title", "content", F.col("elements").cast("int"))


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Readable messages whose text is neither an article, an array of them, nor blank."""
    d = decoded(spark, root).where(F.col("text").isNotNull())
    bad = ~is_blank("text") & article_records("text").isNull()
    return d.where(bad).select("partition", "offset", "text")


def mark_processed(spark: SparkSession, root: str) -> DataFrame:
    return processed_records(decoded(spark, root)).drop("malformed")


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records lacking an id, title or content, with the missing names."""
    return ops.check_required(parsed(spark, root)).select("partition", "offset", "pos", "missing")


def key_by_article_id(spark: SparkSession, root: str) -> DataFrame:
    return ops.with_key(parsed(spark, root)).select("partition", "offset", "pos", "key")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Processed records as UTF-8 JSON message values, every field present."""
    return processed_records(decoded(spark, root)).select(
        "partition", "offset", "pos", ops.encode_value().cast("binary").alias("value")
    )


def append_article_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store documents of the processed records, one per record, _id from the source message.

    Appends them to a document store folder and returns what was written.
    """
    store = FileStore(f"{run_folder(spark, 'documents')}/store")
    store.write(ops.to_documents(processed_records(decoded(spark, root))))
    return store.read(spark)


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Processed records whose published key differs from the key they arrived with."""
    rows = ops.with_key(parsed(spark, root, "key").withColumnRenamed("key", "message_key"))
    differs = F.col("message_key").isNull() | (F.col("message_key") != F.col("key").cast("binary"))
    return rows.where(differs).select("partition", "offset", "pos", "message_key", "key")


def assign_message_partitions(spark: SparkSession, root: str, partitions: int = 6) -> DataFrame:
    """Processed-topic partition of each record, placed as the Kafka client places keys."""
    rows = ops.with_key(parsed(spark, root))
    return rows.select(
        "partition", "offset", "pos", "key", crc32_partition(F.col("key"), partitions).alias("target_partition")
    )


def message_outcome(text_col="text", value_col="value") -> tuple:
    """How parsing treats a message (its outcome) and how many records it gives."""
    records = article_records(text_col)
    blank = is_blank(text_col)
    outcome = (
        F.when(F.col(value_col).isNull(), F.lit("tombstone"))
        .when(F.col(text_col).isNull(), F.lit("bad_utf8"))
        .when(blank, F.lit("blank"))
        .when(records.isNull(), F.lit("malformed"))
        .when(F.size(records) == 0, F.lit("empty_array"))
        .when(starts_array(text_col), F.lit("array"))
        .otherwise(F.lit("object"))
    )
    rows = (
        F.when(outcome.isin("tombstone", "bad_utf8", "blank", "empty_array"), F.lit(0))
        .when(outcome == "malformed", F.lit(1))
        .otherwise(F.size(records))
    )
    return outcome, rows


def message_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per partition and outcome: messages and the parsed records they give."""
    d = decoded(spark, root)
    outcome, rows = message_outcome()
    per_message = d.select("partition", outcome.alias("outcome"), rows.alias("rows"))
    return per_message.groupBy("partition", "outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("rows").cast("long").alias("rows")
    )


def missing_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: parsed records, and those lacking each article field."""
    rows = parsed(spark, root)

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))

    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("id").alias("null_id"),
        nulls("title").alias("null_title"),
        nulls("content").alias("null_content"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("malformed"),
    )


def write_processed_topic(spark: SparkSession, root: str, partitions: int = 6) -> DataFrame:
    """Publish the processed messages to the processed topic folder and read it back."""
    topic = FileTopic(
        f"{run_folder(spark, 'processed_topic')}/{schemas.PROCESSED_TOPIC}", schemas.PROCESSED_TOPIC, partitions
    )
    topic.write(topic_messages(processed_records(decoded(spark, root))))
    return topic.read(spark).select("key", "value", "topic", "partition", "offset")



# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their own names; tests compare the jobs above with them. DuckDB's
# ``decode`` rejects the same invalid UTF-8 as Spark's validation.

DECODED_TEXT_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", value FROM article_feed)
SELECT "partition", "offset", try(decode(value)) AS text,
       CASE WHEN value IS NULL THEN 'tombstone' WHEN try(decode(value)) IS NULL THEN 'bad_utf8' END AS error
FROM m
"""

UNREADABLE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM article_feed)
SELECT topic, "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'tombstone' ELSE 'bad_utf8' END AS error
FROM m
WHERE value IS NULL OR try(decode(value)) IS NULL
"""
