"""Read the project's tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern import schemas
from lectern.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    configure(spark)
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw topic dump as envelope rows, copies included."""
    return read_table(spark, root, "article_feed", schemas.ENVELOPE)


def read_group_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_offsets", schemas.GROUP_OFFSETS)


def read_outbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_outbox", schemas.OUTBOX)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_articles", schemas.DOCUMENT)


def read_phrases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "article_phrases", schemas.PHRASES)
