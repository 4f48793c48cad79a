"""A table, such as the document store, kept as numbered versions, of which one is current.

A version is written under a name of its own that no reader looks for. Once it is whole, one empty folder whose name holds the
version is made under ``_steps``: the file system does that in a single step, and from then on readers take this version. A
writer that stops halfway leaves the current version as it was. Earlier versions stay readable, and taking one of them
back is one more step.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lectern import schemas
from lectern.sources.files import make_folder, subfolders


@dataclass
class VersionedStore:
    """Rows, documents unless ``schema`` says otherwise, in versions from 0, for one writer at a time and any number of readers."""

    path: str
    schema: T.StructType = field(default_factory=lambda: schemas.DOCUMENT)

    def _steps(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Version and folder of every step so far, in order. There is one step per version written or taken back."""
        names = (name.split("-") for name in subfolders(spark, f"{self.path}/_steps"))
        return [(int(version), f"{self.path}/{version}-{folder}") for _, version, folder in names]

    def _step(self, spark: SparkSession, version: int, folder: str) -> None:
        number = len(self._steps(spark))
        name = f"{number:010d}-{version}-{folder.rsplit('-', 1)[1]}"
        if not make_folder(spark, f"{self.path}/_steps/{name}"):
            raise RuntimeError(f"{self.path} has a step {name} already: another writer is at work")

    def current(self, spark: SparkSession) -> int | None:
        """The number of the current version; None before the first."""
        steps = self._steps(spark)
        return steps[-1][0] if steps else None

    def write(self, documents: DataFrame) -> int:
        """Write ``documents`` as the next version and make it current; returns its number."""
        spark = documents.sparkSession
        version = max((v for v, _ in self._steps(spark)), default=-1) + 1
        folder = f"{self.path}/{version}-{uuid.uuid4().hex}"
        documents.select(*self.schema.fieldNames()).write.parquet(folder)
        self._step(spark, version, folder)
        return version

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The documents of the current version, or of an earlier one by number."""
        folders = [folder for v, folder in self._steps(spark) if version in (None, v)]
        if not folders:
            raise ValueError(f"{self.path} has no version {'' if version is None else version}".rstrip())
        return spark.read.schema(self.schema).parquet(folders[-1])

    def take_back(self, spark: SparkSession, version: int) -> None:
        """Make an earlier version the current one again."""
        known = dict(self._steps(spark))
        if version not in known:
            raise ValueError(f"{self.path} has no version {version}")
        self._step(spark, version, known[version])
