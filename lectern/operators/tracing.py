"""Following submitted articles to the message that carried them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import seconds_between
from lectern.operators.articles import document_id
from lectern.operators.ordered import DEFAULT_TIME_CHUNK_MICROS, offset_chunk, running_max_before
from lectern.operators.skew import article_digest


def trace(outbox: DataFrame, records: DataFrame, stored: DataFrame, chunk_micros: int = DEFAULT_TIME_CHUNK_MICROS) -> DataFrame:
    """``outbox_id, stage, partition, offset, pos, arrived_at, delay_seconds`` of every row of ``outbox``.

    A submission's match is the first of ``records`` (parsed articles with their message's position and ``timestamp``) that has the same
    id, title and content and arrived at or after ``created_at``; nulls match nulls. The stage is ``waiting`` without a match,
    ``stored`` if the match's document is in ``stored``, else ``processed``.

    Both sides become one timeline per article, read backwards, on which each submission takes the last record before it. Timelines are cut into
    chunks of time, so an article that is sent very often is not one task's work. Texts are compared by digest and stay where they
    are read. Copies of a message change nothing.
    """
    # Negated, so that the first match in time is the greatest.
    position = [(-F.col(c).cast("bigint")).alias(c) for c in ("partition", "offset", "pos")]
    found = records.where(~F.col("malformed")).select(
        article_digest("id", "title", "content").alias("article"), document_id().alias("_id"), (-F.unix_micros("timestamp")).alias("at"), *position
    )
    known = found.join(stored.select("_id", F.lit(True).alias("stored")), "_id", "left")
    arrivals = known.select("article", "at", F.lit(0).alias("turn"), F.struct("at", "partition", "offset", "pos", "stored").alias("match"))
    sent = outbox.select(article_digest("id", "title", "content").alias("article"), (-F.unix_micros("created_at")).alias("at"), F.lit(1).alias("turn"), "outbox_id", "created_at")
    timeline = arrivals.unionByName(sent, allowMissingColumns=True)
    # At the same moment arrivals come first, since they count for submissions of that moment.
    matched = running_max_before(timeline, ["article"], offset_chunk(F.col("at"), chunk_micros), ["at", "turn"], "match", "first")

    def part(name: str) -> Column:
        return -F.col("first")[name]

    arrived = F.timestamp_micros(part("at"))
    stage = F.when(F.col("first").isNull(), "waiting").when(F.col("first.stored"), "stored").otherwise("processed")
    return matched.where("turn = 1").select(
        "outbox_id", stage.alias("stage"), part("partition").cast("int").alias("partition"), part("offset").alias("offset"), part("pos").cast("int").alias("pos"),
        arrived.alias("arrived_at"), seconds_between(arrived, F.col("created_at")).alias("delay_seconds"),
    )
