"""Ranked word search over the document store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.word_index import words_of
from lectern.staging import RunTables

# BM25: how soon repeats of a word stop counting, and how much a document's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# A task adds up the scores of about this many documents.
DOCUMENTS_PER_TASK = 25_000


def first_places(ordered: Column) -> Column:
    """The places (from 0) in a sorted array where a new value begins."""
    places = F.when(F.size(ordered) > 0, F.sequence(F.lit(0), F.size(ordered) - 1))
    return F.filter(places, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))


def run_lengths(ordered: Column, starts: Column) -> Column:
    """``word, times`` of each distinct word of a sorted array, given its ``first_places``."""
    return F.transform(
        starts, lambda at, k: F.struct(F.get(ordered, at).alias("word"), (F.coalesce(F.get(starts, k + 1), F.size(ordered)) - at).alias("times"))
    )


def best_matches(documents: DataFrame, searches: DataFrame, search_id: str, text: str, best: int = 10) -> DataFrame:
    """``search_id, rank, _id, score``: the ``best`` documents of every row of ``searches`` by BM25 over title and content.

    A search counts each of its words once. Scores are rounded to six decimals, and ties go to the smaller ``_id``. Documents
    without any of the words never appear.

    The searched words and their rarity are written to the shared folder first: Spark then sees how small they are and need not
    shuffle the store's words by word. Words are counted within their document, and scores are added up by about
    ``DOCUMENTS_PER_TASK`` documents, so what a task holds does not grow with the store. Each task keeps its own ``best`` of a
    search before these meet, so a search that matches every document is not one task's work.
    """
    words = documents.select("_id", F.array_sort(F.concat(words_of(F.col("title")), words_of(F.col("content")))).alias("words"))
    sized = words.select("_id", "words", F.size("words").alias("length"))
    store = sized.agg(F.struct(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("length"))).scalar()
    asked = searches.select(search_id, F.explode(F.array_distinct(words_of(F.col(text)))).alias("word"))

    places = sized.withColumn("starts", first_places(F.col("words")))
    counts = places.select("_id", "length", F.inline(run_lengths(F.col("words"), F.col("starts"))))
    holders = counts.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("store.documents") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    rare = asked.join(holders, "word").withColumn("store", store).select(search_id, "word", rarity.alias("rarity"), F.col("store.length").alias("mean"))
    wanted = RunTables(documents.sparkSession, "searched_words").save("words", rare)

    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean"))
    weight = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    tasks = documents.count() // DOCUMENTS_PER_TASK + 1
    parts = counts.join(wanted, "word").select(search_id, "_id", weight.alias("weight")).repartition(tasks, "_id")
    scores = parts.groupBy(search_id, "_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy(search_id).orderBy(F.desc("score"), "_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(search_id, "rank", "_id", "score")
