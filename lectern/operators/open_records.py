"""Open-schema processing: keep every field of a JSON object and flag it.

The audit job reads strict JSON (double quotes only) into VARIANT, takes
the first value of the text, and accepts it only when it is an object.
Repeated names keep their last value (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.payload import MALFORMED, flag_open_record, json_type, open_object, open_value
from lectern.functions.times import event_time

TYPES = ("string", "number", "boolean", "null", "object", "array")


def with_open_fields(decoded: DataFrame) -> DataFrame:
    """Add ``fields``: the top-level fields of the text's first JSON object, or null."""
    return decoded.withColumn("fields", F.when(F.col("text").isNotNull(), open_object("text")))


def audit_records(opened: DataFrame) -> DataFrame:
    """Accepted objects: the text as received and the flagged record as JSON."""
    return opened.where(F.col("fields").isNotNull()).select(
        "partition",
        "offset",
        F.col("text").alias("received"),
        F.to_json(flag_open_record(F.col("fields"))).alias("processed_json"),
    )


def audit_rejects(opened: DataFrame) -> DataFrame:
    """Messages the audit job gives no record for, with the reason."""
    reason = F.coalesce(F.col("error"), F.lit(MALFORMED))
    return opened.where(F.col("fields").isNull()).select("topic", "partition", "offset", "value", reason.alias("error"))


def flagged_records(opened: DataFrame) -> DataFrame:
    """Accepted objects flagged processed, with their number of distinct fields."""
    flagged = F.when(F.col("fields").isNotNull(), flag_open_record(F.col("fields")))
    return (
        opened.where(F.col("fields").isNotNull())
        .select("partition", "offset", flagged.alias("_rec"))
        .select("partition", "offset", F.to_json("_rec").alias("record"), F.size("_rec").alias("fields"))
    )


def field_profile(opened: DataFrame) -> DataFrame:
    """Per top-level field: objects holding it, counts by JSON type, first broker time."""
    entries = opened.where(F.col("fields").isNotNull()).select(
        "timestamp", F.explode("fields").alias("field", "_value")
    )
    typed = entries.select("field", "timestamp", json_type(F.col("_value")).alias("_type"))
    return typed.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col("_type") == t, F.lit(1))).alias(f"{t}s" if t != "null" else "nulls") for t in TYPES],
        F.min("timestamp").alias("first_seen"),
    ).select("field", "messages", "strings", "numbers", "booleans", "nulls", "objects", "arrays", "first_seen")


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time``: the producer's time stamp of accepted objects, else null.

    The text is parsed once; a value that parsed and whose text opens with
    ``{`` is an object.
    """
    parsed = decoded.withColumn("_open", F.when(F.col("text").isNotNull(), open_value("text")))
    accepted = F.col("_open").isNotNull() & F.col("text").rlike("^[ \\t\\r\\n]*\\{")
    stamp = F.try_variant_get(F.col("_open"), "$.timestamp", "variant")
    return parsed.withColumn("event_time", F.when(accepted, event_time(stamp))).drop("_open")
