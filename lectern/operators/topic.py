"""Reports over the raw topic's envelopes: copies, retries, offsets, keys, sizes.

Aggregations are combined map-side before their shuffle, so a hot key or a
hot topic partition only adds rows to a partial aggregate, never to one
task's input. Reports that only need a payload's size or identity take
``value_bytes`` (its length, null for a tombstone) or ``digest`` (see
``value_digest``), computed before any shuffle so payloads never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import hour_start
from lectern.operators.ordered import DEFAULT_OFFSET_CHUNK, offset_chunk

LARGE_VALUE_BYTES = 16384


def value_digest(value="value"):
    """SHA-256 of the value bytes with their length: the grouping key for equal payloads.

    Grouping on a 32-byte digest instead of the payload keeps large values
    out of the shuffle; two different payloads collide with probability
    about 2^-128.
    """
    return F.concat(F.sha2(F.col(value), 256), F.lit(":"), F.length(value).cast("string"))


def copy_report(feed: DataFrame) -> DataFrame:
    """Positions that occur in more than one row of a dump, with their row count."""
    return (
        feed.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def republished(messages: DataFrame) -> DataFrame:
    """Groups of distinct messages in one partition with equal key and value bytes.

    Takes ``partition, offset, key, digest``; tombstones have a null digest.
    """
    live = messages.where(F.col("digest").isNotNull())
    return (
        live.groupBy("partition", "key", "digest")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.col("messages") > 1)
        .select("partition", "first_offset", "key", "last_offset", "messages")
    )


def compacted(messages: DataFrame) -> DataFrame:
    """The latest message per (partition, key), as log compaction keeps it; deleted keys removed."""
    latest = messages.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.max(F.struct("offset", "value")).alias("_last")
    )
    return latest.where(F.col("_last.value").isNotNull()).select(
        "partition", "key", F.col("_last.offset").alias("offset"), F.col("_last.value").alias("value")
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: count, offset and time range, missing offsets, tombstones, share."""
    per = messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("value_bytes").isNull(), F.lit(1))).alias("tombstones"),
    )
    # One row per topic partition: the total is a window over that small table.
    total = F.sum("messages").over(Window.partitionBy())
    return per.select(
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        "first_time",
        "last_time",
        "tombstones",
        (F.col("messages") / total).alias("share"),
    )


def offset_gaps(messages: DataFrame, chunk_size: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's first and last offset.

    Offsets are split into chunks; gaps inside a chunk come from a window
    over that chunk, gaps across chunks from the small per-chunk table.
    """
    offsets = messages.select("partition", "offset").withColumn("_chunk", offset_chunk(F.col("offset"), chunk_size))
    w = Window.partitionBy("partition", "_chunk").orderBy("offset")
    inside = (
        offsets.withColumn("_prev", F.lag("offset").over(w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    chunks = offsets.groupBy("partition", "_chunk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    prev_hi = F.lag("_hi").over(Window.partitionBy("partition").orderBy("_chunk"))
    across = (
        chunks.withColumn("_prev", prev_hi)
        .where(F.col("_lo") - F.col("_prev") > 1)
        .select("partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    gaps = inside.unionByName(across)
    return gaps.withColumn("size", F.col("gap_end") - F.col("gap_start") + 1)


def per_key(messages: DataFrame) -> DataFrame:
    """Per exact key bytes (null keys together): messages, tombstones, partitions, time range."""
    return messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value_bytes").isNull(), F.lit(1))).alias("tombstones"),
        # A key touches at most the topic's partitions, so the set stays small.
        F.size(F.collect_set("partition")).alias("partitions"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Per partition and UTC hour of arrival: messages, tombstones and payload bytes."""
    return messages.groupBy("partition", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value_bytes").isNull(), F.lit(1))).alias("tombstones"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def payload_sizes(messages: DataFrame) -> DataFrame:
    """Per partition: count and size statistics of the non-null payloads."""
    size = F.col("value_bytes").cast("long")
    return (
        messages.where(F.col("value_bytes").isNotNull())
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min(size).alias("min_bytes"),
            F.max(size).alias("max_bytes"),
            F.sum(size).alias("total_bytes"),
            F.avg(size).alias("mean_bytes"),
            F.count(F.when(size > LARGE_VALUE_BYTES, F.lit(1))).alias("over_16kb"),
        )
    )
