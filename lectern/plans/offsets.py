"""Consumer-group jobs: resume positions, lag, resuming the processing job, backfills."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.operators import offsets, restore, retention
from lectern.operators.messages import distinct_messages
from lectern.plans.articles import messages
from lectern.plans.processing import file_sinks, published_records, run_processing
from lectern.session import run_folder
from lectern.sources.store import FileTable
from lectern.sources.tables import read_feed, read_group_offsets
from lectern.sources.topics import TOPIC_FOLDER_SCHEMA, header_value, source_header
from lectern.sources.versions import VersionedStore
from lectern.staging import RunTables

PROCESSOR_GROUP = "article-processor"
RESTORED_PARTITIONS = 12
RETENTION_HOURS = 168
EXPIRED_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary, unread_by array<string>"

# The backfill range of the registered run: the first week of the dump.
BACKFILL_FROM = datetime(2024, 3, 1, tzinfo=timezone.utc)
BACKFILL_TO = datetime(2024, 3, 8, tzinfo=timezone.utc)


def _positions(spark: SparkSession, root: str) -> DataFrame:
    bounds = offsets.partition_bounds(messages(spark, root))
    return offsets.positions(read_group_offsets(spark, root), bounds)


def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each consumer group resumes each partition after a stop."""
    return _positions(spark, root).select(
        "group_id", "partition", "committed", "first_offset", "end_offset", "start_offset"
    )


def consumer_group_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's latest commit is behind each partition's end."""
    return _positions(spark, root).select("group_id", "partition", "committed", "committed_at", "end_offset", "lag")


def commit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commits of -1, past a partition's end, before its first retained offset, or going backwards."""
    bounds = offsets.partition_bounds(messages(spark, root))
    return offsets.commit_anomalies(read_group_offsets(spark, root), bounds)


def resume_start_offsets(spark: SparkSession, root: str, group_id: str, log: FileTable | None = None) -> DataFrame:
    """Per partition, the offset ``group_id`` resumes from (first offset if it never committed).

    Commits of ``log`` count beside those of the ``group_offsets`` table.
    """
    bounds = offsets.partition_bounds(messages(spark, root))
    commits = read_group_offsets(spark, root)
    if log is not None:
        commits = commits.unionByName(log.read(spark))
    commits = commits.where(F.col("group_id") == group_id)
    latest = offsets.latest_commits(commits)
    joined = bounds.join(latest, "partition", "left")
    in_range = (F.col("committed") >= F.col("first_offset")) & (F.col("committed") <= F.col("end_offset"))
    return joined.select(
        "partition", F.when(in_range, F.col("committed")).otherwise(F.col("first_offset")).alias("start_offset")
    )


def resume_article_processing(spark: SparkSession, root: str, group_id: str = PROCESSOR_GROUP, folder: str | None = None) -> DataFrame:
    """Process only the messages at or after the group's resume position per partition.

    ``folder`` holds the outputs and the group's commit log; runs that share it
    continue from one another, and one without new messages publishes nothing.

    Delivers to the processed topic and the store, then appends the new
    positions to the group's commit log only after both sinks hold the
    output. Returns what was published.
    """
    folder = folder or run_folder(spark, "resume")
    log = FileTable(f"{folder}/commits", schemas.GROUP_OFFSETS)
    starts = resume_start_offsets(spark, root, group_id, log)
    feed = read_feed(spark, root)
    # One row per topic partition: adaptive execution sees its measured
    # size and broadcasts it, or falls back to a shuffle join if it is large.
    pending = feed.join(starts, "partition").where(F.col("offset") >= F.col("start_offset"))
    sinks = file_sinks(folder)
    run_processing(pending.select(*schemas.ENVELOPE.fieldNames()), sinks)
    # Copies share a position, so the largest offset needs no de-duplication.
    commits = offsets.next_commits(pending.select("partition", "offset"), group_id).select(
        "group_id",
        F.lit(schemas.RAW_TOPIC).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
    log.write(commits)
    return published_records(sinks.topic.read(spark))


def restore_article_topic(spark: SparkSession, root: str, partitions: int = RESTORED_PARTITIONS, folder: str | None = None) -> DataFrame:
    """Rebuild the raw topic with ``partitions`` partitions, and every group's position in it.

    ``folder`` gets the new topic (``topic``, envelope rows) and the groups' commits (``group_offsets``). Returns where each message went:
    ``partition, offset, key, value, new_partition, new_offset``.
    """
    folder = folder or run_folder(spark, "restored_topic")
    with RunTables(spark, "restore") as tables:
        numbers = tables.save("numbers", restore.renumbered(messages(spark, root, "timestamp", "key"), partitions))
        moved = messages(spark, root, *schemas.ENVELOPE.fieldNames()).join(numbers, ["partition", "offset"])
        source = F.concat_ws(":", "topic", "partition", "offset")
        rows = moved.select(
            "key", "value", "topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "timestamp", "timestampType",
            source_header(source).alias("headers"),
        )
        rows.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.parquet(f"{folder}/topic")
        commits = restore.moved_positions(numbers, _positions(spark, root), partitions).select(
            "group_id", F.lit(schemas.RAW_TOPIC).alias("topic"), "partition", "offset", F.current_timestamp().alias("committed_at"),
            F.lit(None).cast("string").alias("metadata"),
        )
        commits.write.parquet(f"{folder}/group_offsets")
    old = F.split(header_value("source"), ":")
    return spark.read.schema(TOPIC_FOLDER_SCHEMA).parquet(f"{folder}/topic").select(
        old[1].cast("int").alias("partition"), old[2].cast("bigint").alias("offset"), "key", "value",
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
    )


def expire_raw_topic(
    spark: SparkSession, root: str, hours: float = RETENTION_HOURS, now: datetime | None = None, folder: str | None = None
) -> DataFrame:
    """Archive and remove the raw topic's messages that are more than ``hours`` older than ``now``, by default the newest message's time.

    ``folder`` keeps the topic as versions (``topic``), each in place of the one before, and what expired (``archive``). A run that
    finds a topic there goes on from it. The archive is written before the topic changes; a run that stopped in between is made up for
    by the next one, which replaces its part of the archive. Returns the messages that this run expired, each with the
    consumer groups that had not read it.
    """
    folder = folder or run_folder(spark, "retention")
    topic = VersionedStore(f"{folder}/topic", schemas.ENVELOPE)
    version = topic.current(spark)
    held = read_feed(spark, root) if version is None else topic.read(spark)
    latest = held.agg(F.max("timestamp")).scalar() if now is None else F.lit(now)
    expired = retention.is_expired(latest, hours)
    # Copies share a position, so bounds need no de-duplication.
    positions = offsets.positions(read_group_offsets(spark, root), offsets.partition_bounds(held))
    part = f"{folder}/archive/after-{'dump' if version is None else version}"
    leaving = retention.with_unread_by(distinct_messages(held.where(expired)), positions)
    leaving.select("partition", "offset", "timestamp", "key", "value", "unread_by").write.mode("overwrite").parquet(part)
    topic.write(held.where(~expired))
    return spark.read.schema(EXPIRED_SCHEMA).parquet(part)


def backfill(spark: SparkSession, feed: DataFrame, folder: str, start, end) -> DataFrame:
    """Reprocess messages appended in [start, end) into the outputs under ``folder``.

    Outputs of a backfill live in a folder named for the range, written
    with overwrite, so running it again replaces exactly that range's rows
    and leaves other ranges alone.
    """
    in_range = feed.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    tag = f"{start:%Y%m%dT%H%M%S%f}-{end:%Y%m%dT%H%M%S%f}"
    sinks = file_sinks(folder)
    run_processing(in_range, sinks, batch=f"range-{tag}")
    return published_records(sinks.topic.read(spark))


def backfill_time_range(spark: SparkSession, root: str, start=BACKFILL_FROM, end=BACKFILL_TO) -> DataFrame:
    """Reprocess the messages appended in a time range and replace that range's results."""
    return backfill(spark, read_feed(spark, root), run_folder(spark, "backfill"), start, end)


# Expected-result SQL (DuckDB dialect) over the tables registered as views under
# their own names; tests compare the jobs above with them.

_GROUP_POSITIONS = """
WITH b AS (
  SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM article_feed GROUP BY "partition"
), g AS (
  SELECT DISTINCT group_id FROM group_offsets
), c AS (
  SELECT group_id, "partition", "offset" AS committed, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                 ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM group_offsets
  ) WHERE rn = 1
), p AS (
  SELECT g.group_id, b."partition", c.committed, c.committed_at, b.first_offset, b.end_offset
  FROM g CROSS JOIN b
  LEFT JOIN c ON c.group_id = g.group_id AND c."partition" = b."partition"
)
"""

RESUME_POSITIONS_SQL = _GROUP_POSITIONS + """
SELECT group_id, "partition", committed, first_offset, end_offset,
       CASE WHEN committed BETWEEN first_offset AND end_offset THEN committed ELSE first_offset END AS start_offset
FROM p
"""

GROUP_LAG_SQL = _GROUP_POSITIONS + """
SELECT group_id, "partition", committed, committed_at, end_offset,
       CASE WHEN committed IS NULL OR committed = -1 THEN NULL ELSE end_offset - committed END AS lag
FROM p
"""
