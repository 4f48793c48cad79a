"""Shared pieces of the streaming jobs: sources, checkpoints and batch tags."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from lectern.operators.messages import MESSAGE_ID
from lectern.session import configure
from lectern.sources.files import is_folder

# A backlog is read in micro-batches of about this size.
MAX_BYTES_PER_TRIGGER = 64 << 30

log = logging.getLogger("lectern.streaming")


def read_table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` of folder ``root`` with a declared schema.

    The table is either a folder ``<root>/<name>.parquet`` of part files, or
    files named ``<name>*.parquet`` directly in ``root`` (one file, or one
    per delivery). New files are picked up as they arrive.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))
    return _load(spark, reader, root, name)


def read_stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """What ``read_table_stream`` finds in ``root`` at this moment, as a batch frame."""
    return _load(spark, spark.read.schema(schema), root, name)


def _load(spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str, name: str) -> DataFrame:
    folder = f"{root.rstrip('/')}/{name}.parquet"
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def distinct_stream(messages: DataFrame, watermark: str | None = None, copies: bool = True) -> DataFrame:
    """Drop copies of a message position across the whole stream.

    ``copies=False`` declares a source that cannot repeat a position (a Kafka
    topic read directly), which then keeps no de-duplication state at all.

    Without ``watermark`` every position seen stays in the state store, which
    is exact for any arrival order. With a delay such as ``"2 days"`` the
    state is bounded: copies are identical rows with one broker time, so a
    copy arriving within the delay is still dropped, and state older than
    the watermark is evicted.
    """
    if not copies:
        return messages
    if watermark is None:
        return messages.dropDuplicates(MESSAGE_ID)
    return messages.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(MESSAGE_ID)


def checkpoint_identity(spark: SparkSession, checkpoint: str) -> str:
    """The query id kept in a checkpoint: stable across restarts, new for a new checkpoint."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/metadata")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        first = reader.readLine()
    finally:
        stream.close()
    return json.loads(first)["id"]


def tagged(spark: SparkSession, checkpoint: str, write: Callable[[DataFrame, str], None]):
    """A foreachBatch function calling ``write(batch, tag)``.

    The tag joins the checkpoint's query id and the batch id, so a batch
    replayed after a failure gets the same tag and its sinks replace their
    earlier output of it.
    """
    ident: dict[str, str] = {}

    def run(batch: DataFrame, batch_id: int) -> None:
        if "id" not in ident:
            ident["id"] = checkpoint_identity(spark, checkpoint)
        write(batch, f"{ident['id']}-{batch_id}")

    return run


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    write: Callable[[DataFrame, str], None],
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a foreachBatch query; ``available_now`` drains the backlog and stops."""
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(
        tagged(df.sparkSession, checkpoint, write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
