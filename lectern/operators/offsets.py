"""Consumer-group positions: latest commits, resume points and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.ordered import running_max_before, time_chunk


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per partition: first retained offset and end offset (last offset + 1)."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per partition: latest time, then larger offset."""
    latest = commits.groupBy("group_id", "partition").agg(F.max(F.struct("committed_at", "offset")).alias("_c"))
    return latest.select(
        "group_id", "partition", F.col("_c.offset").alias("committed"), F.col("_c.committed_at").alias("committed_at")
    )


def group_partitions(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every (group, partition) pair: each group against each partition of the topic.

    The partition list is a scalar subquery over ``bounds``, one entry per
    topic partition, so its size is bounded by the topic's partition count
    rather than by the data; each group row expands it locally.
    """
    partitions = bounds.select(
        F.sort_array(F.collect_list(F.struct("partition", "first_offset", "end_offset"))).alias("p")
    ).scalar()
    groups = commits.select("group_id").distinct()
    return groups.select("group_id", F.explode(partitions).alias("_p")).select("group_id", "_p.*")


def positions(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per group and partition: latest commit, bounds, and where reading resumes.

    A commit outside [first_offset, end_offset], a commit of -1 or no commit
    resets to the first retained offset.
    """
    pairs = group_partitions(commits, bounds)
    joined = pairs.join(latest_commits(commits), ["group_id", "partition"], "left")
    in_range = (F.col("committed") >= F.col("first_offset")) & (F.col("committed") <= F.col("end_offset"))
    start = F.when(in_range, F.col("committed")).otherwise(F.col("first_offset"))
    lag = F.when(F.col("committed").isNull() | (F.col("committed") == -1), F.lit(None).cast("long")).otherwise(
        F.col("end_offset") - F.col("committed")
    )
    return joined.select(
        "group_id",
        "partition",
        "committed",
        "committed_at",
        "first_offset",
        "end_offset",
        start.alias("start_offset"),
        lag.alias("lag"),
    )


def next_commits(processed_positions: DataFrame, group_id: str) -> DataFrame:
    """Commit rows for a group after a run: per partition, the offset after the last one read."""
    return processed_positions.groupBy("partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group_id).alias("group_id"), "partition", "offset"
    )


def commit_anomalies(commits: DataFrame, bounds: DataFrame, chunk_micros: int = 86_400_000_000) -> DataFrame:
    """Commits that a consumer should not have made or cannot resume from.

    ``none`` is a commit of -1; ``beyond_end`` lies past the partition's end
    offset and ``before_first`` before its first retained offset;
    ``regressed`` is lower than an earlier commit of the same group and
    partition (ordered by commit time, then offset). Repeated commit rows
    count once. The scan over each group's commits is chunked by commit
    day, so a group committing very often is not held by one task.
    """
    distinct = commits.select("group_id", "partition", "offset", "committed_at").distinct()
    valid = distinct.withColumn("_valid", F.when(F.col("offset") >= 0, F.col("offset")))
    scanned = running_max_before(
        valid,
        ["group_id", "partition"],
        time_chunk(F.col("committed_at"), chunk_micros),
        ["committed_at", "offset"],
        "_valid",
        "_prior",
    )
    # One row per topic partition: adaptive execution broadcasts it after
    # measuring it, or keeps a shuffle join if it is large.
    joined = scanned.join(bounds, "partition", "left")
    off = F.col("offset")
    issues = F.array_compact(
        F.array(
            F.when(off == -1, F.lit("none")),
            F.when(off > F.col("end_offset"), F.lit("beyond_end")),
            F.when((off >= 0) & (off < F.col("first_offset")), F.lit("before_first")),
            F.when((off >= 0) & (off < F.col("_prior")), F.lit("regressed")),
        )
    )
    return joined.select("group_id", "partition", "committed_at", "offset", issues.alias("issues")).where(
        F.size("issues") > 0
    )
