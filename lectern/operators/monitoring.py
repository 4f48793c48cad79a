"""Counts of what a batch takes and delivers, collected while its sinks are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT = "consumer string, messages bigint, records bigint, rejected bigint, last_time timestamp"


class BatchCounts:
    """Watches the rows of one batch on their way into its sinks, so counting them takes no pass of its own.

    Each of ``taken``, ``delivered`` and ``rejected`` returns its rows to be written in place of those given.
    """

    def __init__(self) -> None:
        self._watched: dict[str, Observation] = {}

    def _watch(self, part: str, rows: DataFrame, *more: Column) -> DataFrame:
        self._watched[part] = Observation()
        return rows.observe(self._watched[part], F.count(F.lit(1)).alias("n"), *more)

    def taken(self, messages: DataFrame) -> DataFrame:
        return self._watch("messages", messages, F.max(F.unix_micros("timestamp")).alias("last"))

    def delivered(self, records: DataFrame) -> DataFrame:
        return self._watch("records", records)

    def rejected(self, messages: DataFrame) -> DataFrame:
        return self._watch("rejected", messages)

    def report(self, spark: SparkSession, consumer: str) -> DataFrame:
        """The counts as one row, once all watched rows are written."""
        found = {part: seen.get for part, seen in self._watched.items()}
        counts = [found[part].get("n", 0) for part in ("messages", "records", "rejected")]
        row = spark.createDataFrame([(consumer, *counts, found["messages"].get("last"))], "consumer string, messages bigint, records bigint, rejected bigint, last bigint")
        return row.select("consumer", "messages", "records", "rejected", F.timestamp_micros("last").alias("last_time"))


def totals(reports: DataFrame) -> DataFrame:
    """``reports`` of all batches added up by consumer."""
    sums = [F.sum(c).alias(c) for c in ("messages", "records", "rejected")]
    return reports.groupBy("consumer").agg(*sums, F.max("last_time").alias("last_time"))
