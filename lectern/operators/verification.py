"""Check what a sink holds against what the processing job should have delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = ["partition", "offset", "pos"]

PROCESSED_VALUE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("processed", T.BooleanType()),
    ]
)


def verify_published(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Per record position: ``ok``, ``missing``, ``duplicated``, ``altered`` or ``unexpected``.

    Both inputs hold ``partition, offset, pos, key, value`` (text). Values
    are compared as parsed JSON, keys exactly. Positions are unique on the
    expected side, so the join is hashed on them and no key is hot.
    """
    counted = published.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.first("key").alias("got_key"), F.first("value").alias("got_value")
    )
    want = expected.select(*POSITION, F.col("key").alias("want_key"), F.col("value").alias("want_value"))
    joined = counted.join(want, POSITION, "full_outer")
    same_value = F.from_json("got_value", PROCESSED_VALUE).eqNullSafe(F.from_json("want_value", PROCESSED_VALUE))
    status = (
        F.when(F.col("copies").isNull(), F.lit("missing"))
        .when(F.col("want_key").isNull() & F.col("want_value").isNull(), F.lit("unexpected"))
        .when(F.col("copies") > 1, F.lit("duplicated"))
        .when(F.col("got_key").eqNullSafe(F.col("want_key")) & same_value, F.lit("ok"))
        .otherwise(F.lit("altered"))
    )
    return joined.select(*POSITION, status.alias("status"), F.coalesce("copies", F.lit(0)).alias("copies"))
