"""Every corpus query and the pipeline over whole small tables, over odd rows and over empty tables."""

import os

import pytest

import corpus_pipeline
from lectern.llm import queries, source_mixing
from lectern.staging import RunTables

JOBS = [
    queries.document_quality_scores, queries.document_quality_rules, queries.nearest_embeddings, queries.mixed_documents,
    queries.document_languages, queries.page_url_verdicts, queries.near_duplicate_documents, queries.document_secrets,
]
if "TOKENIZER_DIR" in os.environ:
    JOBS += [queries.document_token_counts, queries.document_token_digests, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "labels"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_pipeline_over_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    done = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert 0 < done.count() < docs.count()
    assert done.where("n_tokens != size(tokens)").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_token_table_keeps_the_mixed_order(spark, tmp_path):
    # Made-up documents: one source outlasts the other, and its long texts make the last files the largest.
    rows = [(i, f"{i} " * (1 if i < 300 else 400), "a" if i % 2 and i < 300 else "b") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    with RunTables(spark, "test") as tables:
        wanted = [r.doc_id for r in source_mixing.mix_sources(docs, tables).orderBy("mix_slot", "mix_place").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "50")
    try:
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(mixed.inputFiles()) > 8
    corpus_pipeline.encode_texts(spark, mixed, "").write.parquet(f"{tmp_path}/tokens")
    got = spark.read.parquet(f"{tmp_path}/tokens").orderBy("position").select("doc_id", "position").collect()
    assert [r.position for r in got] == list(range(900)) and [r.doc_id for r in got] == wanted


def test_secret_counts_follow_the_spans(spark, data_dir):
    rows = queries.document_secrets(spark, f"{data_dir}/sf0.01").collect()
    assert sum(r.n_assign for r in rows) > 0
    for r in rows:
        for kind in ("assign", "access", "hex"):
            assert r[f"n_{kind}"] == r.spans.count(f"{kind}:")
