"""Message identity and decoding: the first steps of every job on the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.payload import decode_error, decoded_text

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a message are identical, any may stay.

    Copies are combined before the shuffle, so a message copied a great many
    times costs one row per task. What is selected before this call is all
    that moves: reports compute their small values first.
    """
    return feed.dropDuplicates(MESSAGE_ID)


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add ``text`` (strict UTF-8) and ``error`` (tombstone, bad_utf8 or null)."""
    return messages.withColumn("text", decoded_text("value")).withColumn("error", decode_error("value", "text"))


def unreadable_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be read as text: the rejects of the processing job."""
    return decoded.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "value", "error")
