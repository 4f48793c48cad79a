"""The audit job and the reports built on open records and event time."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lectern import schemas
from lectern.operators import event_time as et
from lectern.operators import open_records as opn
from lectern.operators.messages import MESSAGE_ID, decode_payloads, distinct_messages
from lectern.operators.monitoring import BatchCounts
from lectern.plans.articles import decoded
from lectern.plans.processing import preview
from lectern.session import run_folder
from lectern.sources.store import FileTable
from lectern.sources.tables import read_feed
from lectern.staging import RunTables

AUDIT_SCHEMA = "partition int, offset bigint, received string, processed_json string"


def opened(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return opn.with_open_fields(decoded(spark, root, *columns))


def run_audit(
    opened_messages: DataFrame,
    audit: FileTable,
    rejects: FileTable,
    batch: str | None = None,
    preview_rows: int = 0,
    counts: BatchCounts | None = None,
) -> None:
    """Write accepted records to the audit table and the rest to the rejects table; ``counts`` watches all three."""
    owned = not opened_messages.is_cached
    rows = opened_messages.persist(StorageLevel.MEMORY_AND_DISK) if owned else opened_messages
    try:
        records = opn.audit_records(rows)
        audit.write(counts.delivered(records) if counts else records, batch)
        refused = opn.audit_rejects(counts.taken(rows) if counts else rows)
        rejects.write(counts.rejected(refused) if counts else refused, batch)
        if preview_rows:
            preview(records, preview_rows)
    finally:
        if owned:
            rows.unpersist()


def _audit_tables(folder: str) -> tuple[FileTable, FileTable]:
    return FileTable(f"{folder}/audit", AUDIT_SCHEMA), FileTable(f"{folder}/rejects", schemas.REJECT)


def _audited(spark: SparkSession, root: str) -> tuple[FileTable, FileTable]:
    """One run of the audit job. Opened messages are staged in the shared folder and read by both tables."""
    audit, rejects = _audit_tables(run_folder(spark, "audit"))
    with RunTables(spark, "opened_messages") as tables:
        staged = tables.save("opened", opened(spark, root))
        audit.write(opn.audit_records(staged))
        rejects.write(opn.audit_rejects(staged))
    return audit, rejects


def audit_articles(spark: SparkSession, root: str) -> DataFrame:
    """Run the audit job; returns the audit table as written."""
    return _audited(spark, root)[0].read(spark)


def audit_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Run the audit job; returns its rejects table as written."""
    return _audited(spark, root)[1].read(spark)


def mark_processed_open(spark: SparkSession, root: str) -> DataFrame:
    return opn.flagged_records(opened(spark, root))


def open_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return opn.field_profile(opened(spark, root, "timestamp"))


def timed(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct messages with their event time and ``columns`` of the envelope.

    The time is read before copies are dropped, so no payload is shuffled and filters on the time do not parse it again.
    """
    kept = [*MESSAGE_ID, "timestamp", *columns]
    return distinct_messages(opn.with_event_time(decode_payloads(read_feed(spark, root))).select(*kept, "event_time"))


def event_time_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return et.hourly(timed(spark, root))


def publish_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return et.delay_stats(timed(spark, root))


def publish_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return et.delay_percentiles(timed(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    return et.late(timed(spark, root))


def out_of_order_messages(spark: SparkSession, root: str) -> DataFrame:
    return et.out_of_order(timed(spark, root, "key"))
