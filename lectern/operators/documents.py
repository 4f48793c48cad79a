"""Document-store operations: merge by identity, reconcile, export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.payload import message_json
from lectern.schemas import DOCUMENT

DOC_FIELDS = [f.name for f in DOCUMENT.fields]


def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The store after an idempotent merge by ``_id``: new documents replace or add.

    Stored documents with other ids are kept as they are. Article ids are
    never used to match. Merging the output again with the same documents
    gives the same rows.
    """
    kept = stored.select(*DOC_FIELDS).join(new.select("_id"), "_id", "left_anti")
    return new.select(*DOC_FIELDS).unionByName(kept)


def reconcile(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per new document: ``missing``, ``same`` or ``differs`` against the store."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in DOC_FIELDS])
    joined = new.join(s, new["_id"] == s["s__id"], "left")
    same = F.lit(True)
    for c in DOC_FIELDS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    status = F.when(F.col("s__id").isNull(), F.lit("missing")).when(same, F.lit("same")).otherwise(F.lit("differs"))
    return joined.select("_id", status.alias("status"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``_id, change`` of each document that differs between two versions of a store: ``added``, ``removed`` or ``replaced``.

    Documents are compared by a digest of their fields, so no text is shuffled. Nulls equal only nulls.
    """
    digest = F.sha2(message_json(*DOC_FIELDS[1:]), 256)
    old, new = before.select("_id", digest.alias("old")), after.select("_id", digest.alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "replaced")
    return old.join(new, "_id", "full").select("_id", change.alias("change")).where("change IS NOT NULL")


def without_deleted(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """The stored documents whose article was not deleted in the topic.

    A key is deleted when its latest message (by time stamp, then partition and
    offset) has no value. Keys equal article ids byte for byte; messages without
    a key delete nothing and documents without an id always stay. Copies of a message change nothing.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", F.col("value").isNull().alias("deleted")))
    deleted = messages.where("key IS NOT NULL").groupBy("key").agg(latest.alias("latest")).where("latest.deleted")
    keys = deleted.select(F.col("key").cast("binary").alias("key"))
    return stored.join(keys, F.col("id").cast("binary") == F.col("key"), "left_anti")


def json_lines(documents: DataFrame) -> DataFrame:
    """Each document as one JSON object line, nulls explicit, newlines escaped."""
    return documents.select("_id", message_json(*DOC_FIELDS).alias("line"))
