"""A word index of the document store: which documents hold a word, and how often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A letter or decimal digit, then letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
BUCKETS = 32
INDEX_SCHEMA = "word string, _id string, in_title bigint, in_content bigint, bucket int"


def words_of(text: Column) -> Column:
    """The words of a text in lower case, repeats included; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(found, lambda word: F.lower(word))


def bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, _id, in_title, in_content``: one row per word and document, counted before anything is shuffled."""

    def rows(field: str, title: int) -> Column:
        return F.transform(words_of(F.col(field)), lambda w: F.struct(w.alias("word"), F.lit(title).alias("t"), F.lit(1 - title).alias("c")))

    found = documents.select("_id", F.inline(F.concat(rows("title", 1), rows("content", 0))))
    return found.groupBy("word", "_id").agg(F.sum("t").alias("in_title"), F.sum("c").alias("in_content"))


def write_index(counts: DataFrame, path: str) -> None:
    """Write the index in folders by bucket of the word, sorted by word.

    A lookup reads the folders of its words, and in them only the row groups that hold these. Files are cut by document as well,
    so a word that nearly every document holds fills several files and not one task.
    """
    placed = counts.withColumn("bucket", bucket_of(F.col("word")))
    ordered = placed.repartitionByRange("bucket", "word", "_id").sortWithinPartitions("bucket", "word", "_id")
    ordered.write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def lookup(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """The index rows of ``words``, in any case."""
    wanted = [F.lower(F.lit(word)) for word in words]
    return index.where(F.col("bucket").isin([bucket_of(w) for w in wanted]) & F.col("word").isin(wanted)).drop("bucket")
