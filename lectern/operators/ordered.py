"""Skew-safe ordered scans within groups.

A window partitioned only by a group key sends the whole group to one task,
and one hot key or topic partition may hold a third of all rows. These
helpers split each group into chunks of its ordering value, run the window
within each chunk, and carry what a chunk needs from earlier chunks through
a small per-chunk table (one row per chunk), so no task holds more than a
chunk of any group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets are unique within a topic partition, so an offset chunk holds at
# most this many rows of any group.
DEFAULT_OFFSET_CHUNK = 1 << 20
# Time chunks of one minute: a group that holds a large share of all rows over
# days is split into thousands of chunks, and each group has one row per active
# minute in the per-chunk table.
DEFAULT_TIME_CHUNK_MICROS = 60_000_000


def _join_chunks(local: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-chunk values back to the rows of their chunk.

    The keys are matched null-safely under other names, so the optimizer
    infers no extra filter on one side and both sides keep the same plan
    below the shared shuffle, which lets Spark reuse it.
    """
    renamed = carried.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], *[c for c in carried.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [local[k].eqNullSafe(renamed[f"_key{i}"]) for i, k in enumerate(keys)])
    return local.join(renamed, cond, "left").drop(*[f"_key{i}" for i in range(len(keys))])


def offset_chunk(order: Column, size: int = DEFAULT_OFFSET_CHUNK) -> Column:
    """Chunk number of an integer ordering value."""
    return F.floor(order / F.lit(size)).cast("long")


def time_chunk(ts: Column, size_micros: int = DEFAULT_TIME_CHUNK_MICROS) -> Column:
    """Chunk number of a timestamp ordering value."""
    return F.floor(F.unix_micros(ts) / F.lit(size_micros)).cast("long")


def running_max_before(
    df: DataFrame,
    groups: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows earlier in ``order`` within the group.

    Rows are ordered by ``order`` (unique within a group); ``chunk`` must
    not decrease along that order. One shuffle by (group, chunk) feeds both
    the in-chunk window and the per-chunk maxima.
    """
    g = list(groups)
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(*order)
    local = (
        df.withColumn("_chunk", chunk)
        .withColumn("_local_max", F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_chunk_max", F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    per_chunk = local.groupBy(*g, "_chunk").agg(F.max("_chunk_max").alias("_chunk_max"))
    earlier = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*g, "_chunk", F.max("_chunk_max").over(earlier).alias("_carried"))
    joined = _join_chunks(local, carried, [*g, "_chunk"])
    return joined.withColumn(out, F.greatest("_local_max", "_carried")).drop(
        "_chunk", "_local_max", "_chunk_max", "_carried"
    )


def number_and_next(
    df: DataFrame,
    groups: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    value: str,
    number: str,
    following: str,
) -> DataFrame:
    """Add ``number`` (1-based position in ``order`` within the group) and
    ``following`` (``value`` of the next row in that order, null for the last).

    One shuffle by (group, chunk) feeds the in-chunk window and the
    per-chunk counts and first rows.
    """
    g = list(groups)
    w = Window.partitionBy(*g, "_chunk").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (
        df.withColumn("_chunk", chunk)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_next", F.lead(value).over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_first", F.first(F.col(value)).over(whole))
    )
    per_chunk = local.where(F.col("_rn") == 1).select(*g, "_chunk", "_n", "_first")
    by_chunk = Window.partitionBy(*g).orderBy("_chunk")
    carried = per_chunk.select(
        *g,
        "_chunk",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_chunk).alias("_next_chunk_first"),
    )
    joined = _join_chunks(local.drop("_n", "_first"), carried, [*g, "_chunk"])
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_rn")).alias(number),
        F.coalesce(F.col("_next"), F.col("_next_chunk_first")).alias(following),
    )
