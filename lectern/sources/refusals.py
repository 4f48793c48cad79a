"""A document store that may refuse single documents, written to so that each refused one costs only itself."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lectern import schemas
from lectern.sources.store import FileTable

REFUSED = T.StructType([*schemas.DOCUMENT.fields, T.StructField("error", T.StringType())])
DOCUMENTS_PER_WRITE = 1000

log = logging.getLogger("lectern.store")

Write = Callable[[list[dict]], None]


def refused(documents: list[dict], write: Write, outages: tuple[type[Exception], ...] = (OSError,)) -> Iterator[tuple[dict, str]]:
    """Write ``documents``; yields each one that the store refuses, with its error.

    A part that fails is halved until the refused documents are alone, so their number decides how many writes it takes. The
    ``outages`` say nothing about a document and are raised.
    """
    waiting = [documents] if documents else []
    while waiting:
        part = waiting.pop()
        try:
            write(part)
        except outages:
            raise
        except Exception as error:
            if len(part) == 1:
                yield part[0], str(error)
            else:
                half = len(part) // 2
                waiting += [part[half:], part[:half]]


@dataclass
class SelectiveStore:
    """A store reached from the tasks, with a table for the documents that it refuses.

    ``connect`` opens a connection for one task and gives its write function, which takes a list of documents and raises if the
    store refuses any. Documents have to be replaced by ``_id``: parts are written again after a refusal, and whole tasks after the loss
    of an executor.
    """

    connect: Callable[[], AbstractContextManager[Write]]
    failures: FileTable
    outages: tuple[type[Exception], ...] = (OSError,)

    def write(self, documents: DataFrame, batch: str | None = None) -> None:
        """Write each document to the store or, with the store's error, to ``failures``."""
        connect, outages = self.connect, self.outages
        names = REFUSED.fieldNames()

        def deliver(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with connect() as write:
                for rows in batches:
                    for start in range(0, rows.num_rows, DOCUMENTS_PER_WRITE):
                        failed = []
                        for document, error in refused(rows.slice(start, DOCUMENTS_PER_WRITE).to_pylist(), write, outages):
                            log.warning("store refused %s: %s", document["_id"], error)
                            failed.append(document | {"error": error})
                        types = [*(rows.schema.field(n).type for n in names[:-1]), pa.string()]
                        yield pa.RecordBatch.from_pylist(failed, pa.schema(list(zip(names, types))))

        self.failures.write(documents.select(*schemas.DOCUMENT.fieldNames()).mapInArrow(deliver, REFUSED), batch)
