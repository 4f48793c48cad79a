"""Declared schemas of the tables and messages the jobs read and write.

Nothing is inferred: every read names its schema, so a scan never samples
the data and column pruning reaches the Parquet reader.
"""

from pyspark.sql import types as T

RAW_TOPIC = "ARTICLES"
PROCESSED_TOPIC = "ARTICLES_PROCESSED"

# Rows of a Kafka source (without headers), and of the topic dump.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Kafka record headers, as Spark's Kafka source and sink carry them.
HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

# The fixed article schema of the processing job. ``processed`` is left out:
# the job always replaces it, so parsing it would be wasted work.
ARTICLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

DOCUMENT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

REJECT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

GROUP_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

OUTBOX = T.StructType(
    [
        T.StructField("outbox_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "author",
            T.StructType([T.StructField("name", T.StringType()), T.StructField("handle", T.StringType())]),
        ),
    ]
)

PHRASES = T.StructType(
    [
        T.StructField("phrase_id", T.LongType()),
        T.StructField("pool", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("phrase", T.StringType()),
    ]
)
