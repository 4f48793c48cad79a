"""Counts of heavy keys and approximate distinct counts for cluster-scale reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of the keyed messages, with their counts.

    Counts are exact: they combine before the shuffle, so a hot key costs one
    row per task. The total is a single row beside them.
    """
    keyed = messages.where(F.col("key").isNotNull())
    total = keyed.agg(F.count("*").alias("_n"))
    counts = keyed.groupBy("key").agg(F.count("*").alias("messages"))
    return counts.join(F.broadcast(total), F.col("messages") >= F.lit(share) * F.col("_n")).select("key", "messages")


def approx_distinct(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct count of ``value`` per ``group`` with an HLL sketch.

    Sketches merge map-side; below a few hundred values the sketch keeps
    every hashed value, so small counts come out exact. At ``lg_k`` 14 the
    relative standard error is about 0.8%.
    """
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("long").alias("distinct_ids")
    )
