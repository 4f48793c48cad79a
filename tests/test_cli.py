"""The command line finds jobs by module and name and writes their results."""

import pytest

from lectern.__main__ import main, resolve
from lectern.plans import topic_reports
from lectern.streaming import jobs


def test_resolve_finds_batch_and_streaming_jobs():
    assert resolve("topic_reports.offset_gaps") is topic_reports.offset_gaps
    assert resolve("jobs.process_articles_stream") is jobs.process_articles_stream


def test_resolve_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        resolve("topic_reports.no_such_job")


def test_main_writes_the_result(spark, data_dir, tmp_path):
    out = tmp_path / "summary"
    main(["topic_reports.partition_offset_summary", "--root", f"{data_dir}/sf0.001", "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == topic_reports.partition_offset_summary(spark, f"{data_dir}/sf0.001").count()
