"""Each operator of this package over its whole table in a folder of Parquet tables.

Functions take ``(spark, root)``, where ``root`` holds ``documents.parquet`` and the
other tables. Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    byte_tokens,
    hard_negatives,
    language_id,
    near_duplicates,
    phrase_mining,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mixing,
    token_counts,
    url_filter,
    vector_search,
    weak_labels,
)
from lectern.llm.batches import bound_batches
from lectern.session import shared_root
from lectern.sources.tables import table_path
from lectern.staging import RunTables

COUNTED_VOCABULARY = "byte_bpe_50k.json"
ENCODED_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return bound_batches(spark).read.parquet(table_path(root, name))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being good, learned from overlapping heuristic labellers."""
    return weak_labels.score_documents(_table(spark, root, "documents"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text counts, whether it fails the fixed limits, and the learned rules' verdict."""
    docs = _table(spark, root, "documents")
    return quality_rules.judge_documents(docs, quality_rules.rules_from_labels(docs, _table(spark, root, "labels")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every 50th vector with all other vectors."""
    vectors = _table(spark, root, "embeddings")
    with RunTables(spark, "nearest_embeddings", keep=("nearest",)) as tables:
        return tables.save("nearest", vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), tables))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in an order in which each source keeps to its target weight."""
    with RunTables(spark, "mixed_documents", keep=("mixed",)) as tables:
        mixed = source_mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "source"), tables)
        return tables.save("mixed", mixed)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds the context length."""
    tokenizer = token_counts.load_tokenizer(spark, _tokenizer_file(COUNTED_VOCABULARY))
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, root, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_counts.token_count_column(tokenizer)("text").alias("n_tokens")
    )
    return counted.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by its text, learned from two thirds of the labelled documents."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.build_model(language_id.labelled_text(docs.where(~held_out)))
    language = language_id.language_column(spark.sparkContext.broadcast(model))
    return docs.select("doc_id", held_out.alias("held_out"), language("text").alias("found")).select("doc_id", "held_out", "found.*")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the bytes."""
    ranks = byte_tokens.load_ranks(spark, _tokenizer_file(ENCODED_VOCABULARY))
    encoded = _table(spark, root, "documents").select("doc_id", byte_tokens.encode_column(ranks)("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_tokens.decode_column(ranks)("ids").alias("bytes"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    shared_root(spark)
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their four-word shingles, and whether it stands for the group."""
    with RunTables(spark, "near_duplicates", keep=("groups",)) as tables:
        groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), tables, shingle_words=4)
        return tables.save("groups", groups.drop("text_key").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of credentials by fixed pattern, and the spans of these and of random-looking tokens."""
    docs = _table(spark, root, "documents")
    ratios = secret_scan.learn_log_ratios(secret_scan.training_strings(docs))
    found = secret_scan.with_secret_spans(docs.select("doc_id", "text"), ratios)

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.sha2(secret_scan.spans_text(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, secret_scan.KINDS), base, secret_scan.spans_text(F.col("spans")).alias("spans"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most out of proportion."""
    with RunTables(bound_batches(spark), "document_collocations", keep=("found",)) as tables:
        return tables.save("found", phrase_mining.collocations(_table(spark, root, "documents"), tables))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier passage, and a digest of the rest."""
    with RunTables(bound_batches(spark), "documents_without_repeats", keep=("left",)) as tables:
        left = repeated_passages.without_repeats(_table(spark, root, "documents"), tables)
        return tables.save("left", left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def hard_negatives_of_every_100th(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, embedding) whose id is divisible by 100."""
    with RunTables(bound_batches(vectors.sparkSession), "hard_negatives", keep=("mined",)) as tables:
        return tables.save("mined", hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"), tables))
