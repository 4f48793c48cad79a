"""Tables that one run writes to the shared folder, reads back and removes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.session import run_folder
from lectern.sources.files import remove_folder


class RunTables:
    """Parquet tables under a fresh folder of the cluster's shared storage.

    Writing a result here cuts its lineage: later steps read the files, so a
    lost executor costs a re-read and not the work before it. Only folders
    made by this object are removed. As a context manager it removes all its
    tables at the end, also after a failure, except those named in ``keep``.
    """

    def __init__(self, spark: SparkSession, job: str, keep: tuple[str, ...] = ()):
        self.spark = spark
        self.root = run_folder(spark, job)
        self.keep = set(keep)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return it read back."""
        if name in self._made:
            raise ValueError(f"this run already wrote a table {name!r}")
        self._made.add(name)
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables that no later step reads."""
        for name in names:
            if name in self._made:
                remove_folder(self.spark, self.path(name))
                self._made.discard(name)

    def __enter__(self) -> RunTables:
        return self

    def __exit__(self, failed, *_) -> None:
        self.drop(*(n for n in list(self._made) if failed or n not in self.keep))
