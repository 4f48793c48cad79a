"""Batch jobs over processed article versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.times import utc_day
from lectern.operators import sketches, versions
from lectern.plans.articles import parsed

TOP_K = 10


def _records(spark: SparkSession, root: str) -> DataFrame:
    return parsed(spark, root, "timestamp")


def top_article_ids(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The hot articles: ids with the most processed records."""
    return versions.top_ids(_records(spark, root), k)


def latest_article_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest(_records(spark, root))


def article_version_history(spark: SparkSession, root: str) -> DataFrame:
    return versions.history(_records(spark, root))


def approx_distinct_article_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct processed article ids per UTC day of arrival."""
    rows = _records(spark, root).where(F.col("id").isNotNull()).select(utc_day(F.col("timestamp")).alias("day"), "id")
    return sketches.approx_distinct(rows, "day", "id")
