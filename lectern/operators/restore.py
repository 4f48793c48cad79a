"""Moving a topic to fresh brokers: new partitions, new offsets, and the groups' progress in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.placement import crc32_partition
from lectern.operators.ordered import offset_chunk, number_and_next, running_max_before, time_chunk


def renumbered(messages: DataFrame, partitions: int) -> DataFrame:
    """``partition, offset, new_partition, new_offset`` of distinct ``messages`` (partition, offset, timestamp, key).

    Keyed messages are placed as Kafka clients place them, others are spread evenly. Offsets run from 0 without gaps.
    Within a new partition messages follow their time, and those of one old partition their old order: a message counts as
    no earlier than any before it. Counting is cut into chunks, so a busy partition is not one task's work.
    """
    spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(partitions)).cast("int")
    placed = F.when(F.length("key") > 0, crc32_partition(F.col("key"), partitions)).otherwise(spread)
    small = messages.select("partition", "offset", "timestamp", placed.alias("new_partition"))
    timed = running_max_before(small, ["partition"], offset_chunk(F.col("offset")), ["offset"], "timestamp", "before")
    timed = timed.select("partition", "offset", "new_partition", F.greatest("timestamp", "before").alias("time"))
    counted = number_and_next(timed, ["new_partition"], time_chunk(F.col("time")), ["time", "partition", "offset"], "offset", "number", "next")
    return counted.select("partition", "offset", "new_partition", (F.col("number") - 1).alias("new_offset"))


def moved_positions(numbers: DataFrame, positions: DataFrame, partitions: int) -> DataFrame:
    """``group_id, partition, offset``: where each group resumes in every new partition.

    That is the first message that it has not read, or the partition's end. ``positions`` has each group's ``start_offset`` per old
    partition. Nothing unread is skipped; what a group had read after its first unread message comes again.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("new_partition")
    groups = positions.select("group_id").distinct().select("group_id", every)
    ends = numbers.groupBy("new_partition").agg(F.count("*").alias("end"))
    unread = numbers.join(positions.select("group_id", "partition", "start_offset"), "partition").where("offset >= start_offset")
    first = unread.groupBy("group_id", "new_partition").agg(F.min("new_offset").alias("first"))
    joined = groups.join(first, ["group_id", "new_partition"], "left").join(ends, "new_partition", "left")
    return joined.select("group_id", F.col("new_partition").alias("partition"), F.coalesce("first", "end", F.lit(0)).cast("bigint").alias("offset"))
