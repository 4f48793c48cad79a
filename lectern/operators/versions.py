"""Article versions: counts, latest state and validity history per article id.

A version is a processed record with a non-null id; its time is the broker
time of its message, ties broken by partition, offset and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.ordered import DEFAULT_TIME_CHUNK_MICROS, number_and_next, time_chunk

VERSION_ORDER = ("timestamp", "partition", "offset", "pos")


def top_ids(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with most records, by count then id (UTF-8 byte order).

    Counts combine map-side; the final ordering keeps only ``k`` rows per
    task (a top-k, not a full sort).
    """
    counts = records.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("id").asc()).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("id").asc())))
    return ranked.select(F.col("rank").cast("int"), "id", "rows")


def latest(records: DataFrame) -> DataFrame:
    """Per id: its number of versions and the title and content of the latest."""
    last = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], "title", "content"))
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), last.alias("_last"))
        .select(
            "id",
            "versions",
            F.col("_last.timestamp").alias("last_time"),
            F.col("_last.title").alias("title"),
            F.col("_last.content").alias("content"),
        )
    )


def history(records: DataFrame, chunk_micros: int = DEFAULT_TIME_CHUNK_MICROS) -> DataFrame:
    """Each version with its number and validity interval [valid_from, valid_to).

    Ordered per id with a chunked scan (see ``lectern.operators.ordered``),
    so a hot id is spread over time chunks instead of one task.
    """
    rows = records.where(F.col("id").isNotNull()).select("id", *VERSION_ORDER, "title", "content")
    numbered = number_and_next(
        rows,
        ["id"],
        time_chunk(F.col("timestamp"), chunk_micros),
        list(VERSION_ORDER),
        "timestamp",
        "version",
        "valid_to",
    )
    return numbered.select(
        "id",
        F.col("version").cast("int"),
        "partition",
        "offset",
        "pos",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        "title",
        "content",
    )
