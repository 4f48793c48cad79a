"""Deliver documents kept in a retry table once the document store is back."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from lectern import schemas
from lectern.sources.files import read_texts, subfolders, write_text
from lectern.sources.store import FileTable

log = logging.getLogger("lectern.streaming")

BATCH_PREFIX = "batch-"


def retry_store_delivery(spark: SparkSession, retry: FileTable, store) -> list[str]:
    """Write each batch kept in ``retry`` to ``store`` under that batch's own tag.

    A store that replaces a tagged batch (as ``FileStore`` and the upserting
    ``MongoStore`` do) then holds each document once, however often this
    runs. Delivered batches are recorded under ``_delivered/`` in the retry
    folder and skipped on later runs. Returns the tags delivered now.
    """
    done = set(read_texts(spark, f"{retry.path}/_delivered"))
    delivered = []
    for folder in subfolders(spark, retry.path, BATCH_PREFIX):
        tag = folder[len(BATCH_PREFIX):]
        if tag in done:
            continue
        docs = spark.read.schema(schemas.DOCUMENT).parquet(f"{retry.path}/{folder}")
        store.write(docs, tag)
        write_text(spark, f"{retry.path}/_delivered/{tag}", tag)
        log.info("delivered retried batch %s", tag)
        delivered.append(tag)
    return delivered
