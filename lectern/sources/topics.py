"""Topic sources and sinks: Kafka through Spark's connector, or a Parquet folder.

A topic folder holds envelope rows (``key, value, topic, partition, offset,
timestamp, timestampType``) plus Kafka-style ``headers``, so the raw-topic
reader's declared schema reads it back. Each message written by the
processing job carries a ``source`` header naming the raw message and
record it came from (``ARTICLES:<partition>:<offset>:<pos>``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern import schemas
from lectern.functions.placement import crc32_partition
from lectern.sources.files import folder_has_files, read_texts, write_text

SOURCE_HEADER = "source"

TOPIC_FOLDER_SCHEMA = T.StructType([*schemas.ENVELOPE.fields, T.StructField("headers", schemas.HEADERS)])


def source_header(value: Column) -> Column:
    return F.array(F.struct(F.lit(SOURCE_HEADER).alias("key"), value.cast("binary").alias("value")))


def header_value(name: str, headers="headers") -> Column:
    """The value of the first header called ``name``, as text."""
    return F.element_at(F.filter(F.col(headers), lambda h: h["key"] == F.lit(name)), 1)["value"].cast("string")


@dataclass
class FileTopic:
    """A topic kept as a folder of Parquet envelope rows.

    Partitions are chosen like the Kafka client's default partitioner for
    keyed messages (CRC-32 of the key, see ``crc32_partition``), so a file
    topic and a broker topic agree on placement. Offsets are unique within
    the folder. A write tagged with a batch replaces that batch's earlier
    output, which makes replays of a micro-batch idempotent.
    """

    path: str
    topic: str
    partitions: int = 6

    def _ledger(self) -> str:
        return f"{self.path}/_offsets"

    def _base(self, spark: SparkSession, name: str) -> int:
        entries = {k: json.loads(v) for k, v in read_texts(spark, self._ledger()).items()}
        if name in entries:
            return entries[name]["base"]
        return max((e["end"] for e in entries.values()), default=0)

    def envelopes(self, messages: DataFrame, base: int = 0) -> DataFrame:
        """Turn ``key``/``value`` (text or bytes) and optional ``headers`` into envelope rows."""
        headers = F.col("headers") if "headers" in messages.columns else F.lit(None).cast(schemas.HEADERS)
        key = F.col("key").cast("binary")
        return messages.select(
            key.alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            F.when(key.isNull(), F.lit(0)).otherwise(crc32_partition(key, self.partitions)).alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"),
            headers.alias("headers"),
        )

    def write(self, messages: DataFrame, batch: str | None = None) -> None:
        spark = messages.sparkSession
        name = f"batch-{batch}" if batch is not None else f"append-{uuid.uuid4().hex}"
        base = self._base(spark, name)
        target = f"{self.path}/{name}"
        self.envelopes(messages, base).write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target).agg(F.max("offset")).first()[0]
        end = base if written is None else written + 1
        write_text(spark, f"{self._ledger()}/{name}", json.dumps({"base": base, "end": end}))

    def read(self, spark: SparkSession) -> DataFrame:
        if not folder_has_files(spark, self.path):
            return spark.createDataFrame([], TOPIC_FOLDER_SCHEMA)
        return (
            spark.read.schema(TOPIC_FOLDER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )


@dataclass
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector.

    ``options`` are passed through (``kafka.bootstrap.servers``, security
    settings and so on). Writes are at-least-once, as Spark's Kafka sink is.
    """

    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def records(self, messages: DataFrame) -> DataFrame:
        """The rows Spark's Kafka sink writes: key and value bytes, headers, and a partition.

        With ``partitions`` set, each keyed message is placed by CRC-32 of its
        key, as the Kafka client's default partitioner does, so this writer
        and client producers agree on placement; a null key leaves the choice
        to the producer.
        """
        key = F.col("key").cast("binary")
        cols = [key.alias("key"), F.col("value").cast("binary").alias("value")]
        if "headers" in messages.columns:
            cols.append(F.col("headers"))
        if self.partitions:
            cols.append(crc32_partition(key, self.partitions).alias("partition"))
        return messages.select(*cols)

    def write(self, messages: DataFrame, batch: str | None = None) -> None:
        """Append messages to the topic (at-least-once)."""
        (
            self.records(messages)
            .write.format("kafka")
            .options(**self.options)
            .option("topic", self.topic)
            .save()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("kafka")
            .options(**self.options)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true")
            .load()
        )

    def stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .options(**self.options)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()


def read_topic_folder_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of envelope Parquet files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
