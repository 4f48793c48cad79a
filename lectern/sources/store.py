"""The document store: a Parquet folder offline, or MongoDB through its Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern import schemas
from lectern.sources.files import folder_has_files


@dataclass
class FileStore:
    """Documents kept as a folder of Parquet files.

    A write tagged with a batch replaces that batch's earlier output, so a
    replayed micro-batch leaves each document once.
    """

    path: str

    def write(self, documents: DataFrame, batch: str | None = None) -> None:
        rows = documents.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DOCUMENT.fields])
        if batch is None:
            rows.write.mode("append").parquet(f"{self.path}/append")
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        if not folder_has_files(spark, self.path):
            return spark.createDataFrame([], schemas.DOCUMENT)
        return spark.read.schema(schemas.DOCUMENT).option("recursiveFileLookup", "true").parquet(self.path)


@dataclass
class MongoStore:
    """A MongoDB collection through the MongoDB Spark connector (format ``mongodb``).

    Documents are replaced by ``_id`` with upserts, so a replayed batch
    overwrites its own documents instead of adding copies. ``_id`` comes from
    the source message, never from the article id.
    """

    connection_uri: str
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        return {
            "connection.uri": self.connection_uri,
            "database": self.database,
            "collection": self.collection,
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
            **self.options,
        }

    def write(self, documents: DataFrame, batch: str | None = None) -> None:
        documents.write.format("mongodb").mode("append").options(**self.writer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        opts = {k: v for k, v in self.writer_options().items() if k in ("connection.uri", "database", "collection")}
        return spark.read.format("mongodb").options(**opts).schema(schemas.DOCUMENT).load()


@dataclass
class FileTable:
    """An append-only Parquet table, such as a rejects or retry table."""

    path: str
    schema: T.StructType | str | None = None

    def write(self, rows: DataFrame, batch: str | None = None) -> None:
        if batch is None:
            rows.write.mode("append").parquet(f"{self.path}/append")
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/batch-{batch}")

    def clear(self, spark: SparkSession, batch: str | None) -> None:
        """Replace what an earlier attempt of ``batch`` left here by no rows."""
        path = f"{self.path}/batch-{batch}"
        if batch is not None and folder_has_files(spark, path):
            earlier = spark.read.parquet(path)
            spark.createDataFrame([], earlier.schema).write.mode("overwrite").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema is not None and not folder_has_files(spark, self.path):
            return spark.createDataFrame([], self.schema)
        reader = spark.read.option("recursiveFileLookup", "true")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)
