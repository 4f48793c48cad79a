"""Retention of topic messages: which ones expire, and which consumer groups never read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def is_expired(now: Column, hours: float) -> Column:
    """Whether a message is more than ``hours`` older than ``now``; false without a ``now``."""
    age = F.unix_micros(now) - F.unix_micros("timestamp")
    return F.coalesce(age > int(hours * MICROS_PER_HOUR), F.lit(False))


def with_unread_by(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """``messages`` with ``unread_by``: the groups that resume their partition at or before the message, in order.

    ``positions`` has a row per group and partition (``lectern.operators.offsets.positions``). They are gathered to one row per
    partition, so the join never repeats a message.
    """
    groups = positions.groupBy("partition").agg(F.collect_set(F.struct("group_id", "start_offset")).alias("groups"))
    waiting = F.filter(F.coalesce("groups", F.array()), lambda g: g["start_offset"] <= F.col("offset"))
    names = F.array_sort(F.transform(waiting, lambda g: g["group_id"]))
    return messages.join(groups, "partition", "left").withColumn("unread_by", names).drop("groups")
