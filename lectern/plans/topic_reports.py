"""Batch reports over the raw topic dump: copies, retries, compaction, offsets, keys, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import sketches, topic
from lectern.plans.articles import messages, value_bytes
from lectern.sources.tables import read_feed


def feed_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Message positions that occur more than once in the dump."""
    return topic.copy_report(read_feed(spark, root).select("topic", "partition", "offset"))


def republished_messages(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: equal key and value at different offsets of one partition."""
    return topic.republished(messages(spark, root, "key", topic.value_digest().alias("digest")))


def compact_article_topic(spark: SparkSession, root: str) -> DataFrame:
    """The topic as log compaction leaves it: latest message per key, deleted keys gone."""
    return topic.compacted(messages(spark, root, "key", "value"))


def partition_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    return topic.partition_summary(messages(spark, root, "timestamp", value_bytes()))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return topic.offset_gaps(messages(spark, root))


def messages_per_key(spark: SparkSession, root: str) -> DataFrame:
    return topic.per_key(messages(spark, root, "key", "timestamp", value_bytes()))


def hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return topic.hourly_counts(messages(spark, root, "timestamp", value_bytes()))


def payload_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return topic.payload_sizes(messages(spark, root, value_bytes()))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys with at least 1% of the keyed messages, from one pass of local summaries."""
    return sketches.heavy_keys(messages(spark, root, "key"))


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their own names; tests compare each job above with its statement.

DISTINCT_FEED_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM article_feed
"""

COPY_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM article_feed
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

REPUBLISHED_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value FROM article_feed WHERE value IS NOT NULL
)
SELECT "partition", min("offset") AS first_offset, key, max("offset") AS last_offset, count(*) AS messages
FROM m
GROUP BY "partition", key, value
HAVING count(*) > 1
"""

COMPACTED_TOPIC_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value FROM article_feed WHERE key IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM m
)
SELECT "partition", key, "offset", value FROM r WHERE rn = 1 AND value IS NOT NULL
"""

PARTITION_SUMMARY_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value IS NULL AS tomb FROM article_feed
), p AS (
  SELECT "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
         min("timestamp") AS first_time, max("timestamp") AS last_time,
         count(*) FILTER (WHERE tomb) AS tombstones
  FROM m GROUP BY "partition"
)
SELECT "partition", messages, first_offset, last_offset, last_offset - first_offset + 1 - messages AS missing,
       first_time, last_time, tombstones, messages / sum(messages) OVER () AS share
FROM p
"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT "partition", "offset" FROM article_feed
), l AS (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o
)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS size
FROM l WHERE "offset" - prev > 1
"""

MESSAGES_PER_KEY_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value IS NULL AS tomb, "timestamp" FROM article_feed
)
SELECT key, count(*) AS messages, count(*) FILTER (WHERE tomb) AS tombstones,
       count(DISTINCT "partition") AS partitions, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM m GROUP BY key
"""

HOURLY_COUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", "timestamp", octet_length(value) AS n FROM article_feed
)
SELECT "partition", timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE n IS NULL) AS tombstones, coalesce(sum(n), 0) AS bytes
FROM m GROUP BY ALL
"""

PAYLOAD_SIZES_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", octet_length(value) AS n FROM article_feed WHERE value IS NOT NULL
)
SELECT "partition", count(*) AS messages, min(n) AS min_bytes, max(n) AS max_bytes, sum(n) AS total_bytes,
       avg(n) AS mean_bytes, count(*) FILTER (WHERE n > 16384) AS over_16kb
FROM m GROUP BY "partition"
"""
