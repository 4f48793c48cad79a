"""A text corpus made ready for training, in five stages.

1. ``quality_rules``    documents that fail the fixed limits or a learned rule go
2. ``near_duplicates``  one document of each group of near copies stays
3. ``secrets``          credentials in texts are masked
4. ``mixing``           documents come in an order that keeps sources at their target weights
5. ``tokens``           texts become token ids

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it
kept, and returns the columns of ``documents``; the last returns token ids and each
document's position in the mixed order, since a table of several files keeps no order.
``run`` applies them to ``documents.parquet`` and writes each result as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lectern.llm import byte_tokens, near_duplicates, quality_rules, secret_scan, source_mixing
from lectern.llm.batches import bound_batches
from lectern.staging import RunTables

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    rules = quality_rules.rules_from_labels(docs, bound_batches(spark).read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.keep_good_documents(docs, rules)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    with RunTables(bound_batches(spark), "pipeline_near_duplicates", keep=("copies", "again")) as tables:
        return near_duplicates.keep_one_of_each_group(docs, tables)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    return secret_scan.mask_secrets(docs, secret_scan.learn_log_ratios(secret_scan.training_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, sorted so that any stretch holds each source at its target weight."""
    with RunTables(spark, "pipeline_mixing", keep=("slots", "sizes")) as tables:
        return source_mixing.mix_sources(docs, tables).orderBy("mix_slot", "mix_place").drop("mix_slot", "mix_place")


def with_positions(docs: DataFrame) -> DataFrame:
    """``docs``, read from a table that Spark wrote in sorted order, with ``position``: each row's place in that order, from 0.

    Spark reads large files first. The order written is that of the numbers in the file names, and of the rows in each file.
    """
    files = docs.groupBy(F.col("_metadata.file_name").alias("of_file")).agg(F.count("*").alias("n"))
    numbers = [F.regexp_extract("of_file", pattern, 1).try_cast("bigint") for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")]
    earlier = Window.orderBy(*numbers, "of_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("of_file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    rows = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = rows.join(F.broadcast(starts), F.col("file") == F.col("of_file"))
    return placed.select(*docs.columns, (F.col("start") + F.col("row")).alias("position"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, position, n_tokens, tokens`` of every document; sorting by ``position`` gives the order of ``docs`` as written."""
    ranks = byte_tokens.load_ranks(bound_batches(spark), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    placed = with_positions(docs.select("doc_id", "source", "text"))
    encoded = placed.select("doc_id", "source", "position", byte_tokens.encode_column(ranks)("text").alias("tokens"))
    return encoded.select("doc_id", "source", "position", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again, and removed when the next one is there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with RunTables(spark, "corpus_pipeline", keep=(STAGES[-1][0],)) as tables:
        before = None
        for name, stage in STAGES:
            docs = tables.save(name, stage(spark, docs, sf_dir))
            if before:
                tables.drop(before)
            before = name
    return docs
