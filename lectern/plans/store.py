"""Document-store jobs: merge, reconcile, export and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern import schemas
from lectern.functions.times import utc_day
from lectern.operators import documents, search, word_index
from lectern.operators.articles import to_documents
from lectern.plans.articles import decoded
from lectern.plans.processing import processed_records
from lectern.session import run_folder
from lectern.sources.tables import read_feed, read_phrases, read_store
from lectern.sources.versions import VersionedStore
from lectern.staging import RunTables

ARCHIVE_FILES_PER_DAY = 64
ARCHIVE_SCHEMA = T.StructType([*schemas.DOCUMENT.fields, T.StructField("day", T.DateType())])

REMAINING_DOCUMENTS_SQL = """
WITH m AS (
  SELECT key, value IS NULL AS deleted,
         row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM article_feed WHERE key IS NOT NULL
)
SELECT _id, id, title, content, processed
FROM stored_articles
WHERE id IS NULL OR encode(id) NOT IN (SELECT key FROM m WHERE rn = 1 AND deleted)
"""


def new_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store documents of the processed records of the raw topic dump."""
    return to_documents(processed_records(decoded(spark, root)))


def _held(spark: SparkSession, root: str, store: VersionedStore) -> DataFrame:
    """The store's current version, or the snapshot in ``root`` before there is one."""
    return read_store(spark, root) if store.current(spark) is None else store.read(spark)


def _store(spark: SparkSession, folder: str | None) -> VersionedStore:
    return VersionedStore(folder or f"{run_folder(spark, 'store')}/stored_articles")


def merge_documents_into_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the processed documents by ``_id`` into the store kept in ``folder``, as its new current version."""
    store = _store(spark, folder)
    with RunTables(spark, "new_documents") as tables:
        store.write(documents.merge(_held(spark, root, store), tables.save("new", new_documents(spark, root))))
    return store.read(spark)


def apply_deletions_to_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Remove the documents of articles deleted in the raw topic from the store kept in ``folder``, as its new current version."""
    store = _store(spark, folder)
    store.write(documents.without_deleted(_held(spark, root, store), read_feed(spark, root)))
    return store.read(spark)


def version_article_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The store as version 0, merged with the processed documents as 1, and without deleted articles as 2.

    Returns ``version, _id, change`` of every document that differs from the version before.
    """
    store = _store(spark, folder)
    first = store.write(_held(spark, root, store))
    merge_documents_into_store(spark, root, store.path)
    apply_deletions_to_store(spark, root, store.path)
    steps = [
        documents.changes(store.read(spark, v - 1), store.read(spark, v)).select(F.lit(v).alias("version"), "_id", "change")
        for v in (first + 1, first + 2)
    ]
    return steps[0].union(steps[1])


def reconcile_store_with_feed(spark: SparkSession, root: str) -> DataFrame:
    """Which processed documents the store lacks, holds differently, or holds as produced."""
    return documents.reconcile(new_documents(spark, root), read_store(spark, root))


def export_store_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write the store as JSON Lines files; returns the lines as written, with their ``_id``."""
    path = f"{run_folder(spark, 'export')}/jsonl"
    documents.json_lines(read_store(spark, root)).select("line").write.text(path)
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return lines.select(F.get_json_object("line", "$._id").alias("_id"), "line")


def index_stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """Write a word index of the store (see ``lectern.operators.word_index``) and return it as written."""
    path = f"{run_folder(spark, 'word_index')}/words"
    word_index.write_index(word_index.word_counts(read_store(spark, root)), path)
    return word_index.read_index(spark, path).drop("bucket")


def search_stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored articles that best match each phrase of the publisher's word lists."""
    return search.best_matches(read_store(spark, root), read_phrases(spark, root), "phrase_id", "phrase")


def archive_documents(docs: DataFrame, path: str) -> None:
    """Write documents into day folders, replacing only the days present in ``docs``.

    Each day is dealt to ``ARCHIVE_FILES_PER_DAY`` tasks by document id, so a task
    writes few files and a busy day is not one task's work.
    """
    part = F.pmod(F.xxhash64("_id"), F.lit(ARCHIVE_FILES_PER_DAY))
    (
        docs.repartition("day", part).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def archive_documents_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Archive processed documents in folders by UTC day of arrival; returns the archive."""
    rows = processed_records(decoded(spark, root, "timestamp"), carry=("partition", "offset", "timestamp"))
    docs = to_documents(rows, utc_day(F.col("timestamp")).alias("day"))
    path = f"{run_folder(spark, 'archive')}/documents"
    archive_documents(docs, path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("_id", "day", *documents.DOC_FIELDS[1:])
