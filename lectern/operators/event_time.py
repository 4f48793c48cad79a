"""Event-time reports: the producer's own time stamp against the broker's."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import hour_start, seconds_between
from lectern.operators.ordered import DEFAULT_OFFSET_CHUNK, offset_chunk, running_max_before

PERCENTILE_ACCURACY = 10_000


def hourly(timed: DataFrame) -> DataFrame:
    """Messages per UTC hour of event time; those without one share the null hour."""
    return timed.groupBy(hour_start(F.col("event_time")).alias("hour")).agg(F.count(F.lit(1)).alias("messages"))


def delays(timed: DataFrame) -> DataFrame:
    """Messages with an event time and their delay (broker minus event time) in seconds."""
    return timed.where(F.col("event_time").isNotNull()).withColumn(
        "delay", seconds_between(F.col("timestamp"), F.col("event_time"))
    )


def delay_stats(timed: DataFrame) -> DataFrame:
    return delays(timed).groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
    )


def delay_percentiles(timed: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and tail delays per partition from mergeable quantile summaries.

    Rank error is at most ``messages / accuracy``; small partitions are exact.
    """
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (
        delays(timed)
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
        .select("partition", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def late(timed: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Messages whose event time is more than ``lateness`` before their arrival."""
    d = delays(timed)
    return d.where(F.col("delay") > F.lit(lateness.total_seconds())).select(
        "partition",
        "offset",
        "event_time",
        F.col("timestamp").alias("broker_time"),
        F.col("delay").alias("delay_seconds"),
    )


def out_of_order(timed: DataFrame, chunk_size: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Messages older (by event time) than an earlier-offset message of the same partition and key."""
    keyed = timed.where(F.col("key").isNotNull() & F.col("event_time").isNotNull()).select(
        "partition", "offset", "key", "event_time"
    )
    scanned = running_max_before(
        keyed,
        ["partition", "key"],
        offset_chunk(F.col("offset"), chunk_size),
        ["offset"],
        "event_time",
        "prior_max",
    )
    return scanned.where(F.col("event_time") < F.col("prior_max")).select(
        "partition", "offset", "key", "event_time", "prior_max"
    )
