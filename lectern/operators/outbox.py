"""The publisher side: outbox articles and generated articles to raw-topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.payload import message_json
from lectern.functions.times import iso_utc_text
from lectern.operators.articles import article_key
from lectern.operators.skew import article_digest, salted_join

ID_COUNT = 10
POOL_SIZE = 10


def stamp(df: DataFrame, at: Column | None = None, column: str = "timestamp") -> DataFrame:
    """Add the publish time as ISO UTC text (six fraction digits, none on a whole second).

    ``at`` defaults to the current time; pass a fixed time for repeatable output.
    """
    ts = at if at is not None else F.current_timestamp()
    return df.withColumn(column, iso_utc_text(ts))


def raw_messages(articles: DataFrame, at: Column | None = None) -> DataFrame:
    """Raw-topic messages of articles: key from the id, value with a publish time stamp."""
    stamped = stamp(articles, at)
    return stamped.withColumn("key", article_key("id")).withColumn(
        "value", message_json("id", "title", "content", "timestamp")
    )


def complete(outbox: DataFrame) -> DataFrame:
    return outbox.where(F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("content").isNotNull())


def duplicate_submissions(outbox: DataFrame) -> DataFrame:
    """Rows repeating an earlier submission's id, title and content, with the first id.

    Groups are keyed by a digest of the three texts. The join back is
    salted, since one article may be re-submitted a great many times.
    """
    rows = complete(outbox).select("outbox_id", article_digest("id", "title", "content").alias("_article"))
    firsts = rows.groupBy("_article").agg(F.min("outbox_id").alias("first_outbox_id"))
    joined = salted_join(rows, firsts, ["_article"], F.col("outbox_id"))
    return joined.where(F.col("outbox_id") != F.col("first_outbox_id")).select("outbox_id", "first_outbox_id")


def unpublished(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Complete outbox rows with no processed record of exactly the same id, title and content."""
    published = (
        records.where(F.col("id").isNotNull())
        .select(article_digest("id", "title", "content").alias("_article"))
        .distinct()
    )
    rows = complete(outbox).select("outbox_id", "id", article_digest("id", "title", "content").alias("_article"))
    return rows.join(published, "_article", "left_anti").select("outbox_id", "id")


def draw(seed: int, field: str, row: Column, n: int) -> Column:
    """A uniform draw from 1 to ``n`` for ``row``, repeatable from ``seed``.

    A hash of (seed, field, row) rather than a random generator, so the
    result does not depend on how rows are partitioned.
    """
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(n)) + 1).cast("int")


def generate(spark, phrases: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` random articles (row 1 to n): id article-1..10, title and content from the pools."""
    return draw_articles(spark.range(1, n + 1).select(F.col("id").alias("row")), phrases, seed)


def generate_stream(spark, phrases: DataFrame, rows_per_batch: int, seed: int) -> DataFrame:
    """An endless stream of random articles, ``rows_per_batch`` per micro-batch.

    Rows are numbered from 1 by the rate source, so the same row number
    draws the same article as in ``generate``.
    """
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    return draw_articles(rate.select((F.col("value") + 1).alias("row")), phrases, seed)


def draw_articles(rows: DataFrame, phrases: DataFrame, seed: int) -> DataFrame:
    """Draw an article for each ``row`` number.

    The phrase pools are cut to their draw positions 1..10 and one phrase
    per position, so the broadcast side holds at most 20 rows.
    """
    pools = (
        phrases.where(F.col("pos").between(1, POOL_SIZE))
        .groupBy("pool", "pos")
        .agg(F.min("phrase").alias("phrase"))
    )
    titles = F.broadcast(pools.where(F.col("pool") == "title").select(F.col("pos").alias("_t"), F.col("phrase").alias("title")))
    contents = F.broadcast(
        pools.where(F.col("pool") == "content").select(F.col("pos").alias("_c"), F.col("phrase").alias("content"))
    )
    drawn = rows.select(
        "row",
        F.concat(F.lit("article-"), draw(seed, "id", F.col("row"), ID_COUNT).cast("string")).alias("id"),
        draw(seed, "title", F.col("row"), POOL_SIZE).alias("_t"),
        draw(seed, "content", F.col("row"), POOL_SIZE).alias("_c"),
    )
    return drawn.join(titles, "_t").join(contents, "_c").select("row", "id", "title", "content")
