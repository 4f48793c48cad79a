"""Plan shape of the processing path: one shuffle, no Python, pruned scans."""

import shutil

from lectern.plans import topic_reports
from lectern.plans.processing import processed_messages
from lectern.sources.tables import read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_inputs(df) -> list[str]:
    """The input column lists of every shuffle in the formatted plan."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = text.split("\n\n")
    return [
        line
        for section in sections
        if section.lstrip().startswith("(") and ") Exchange" in section.splitlines()[0]
        for line in section.splitlines()
        if line.startswith("Input")
    ]


def test_processing_plan_has_one_shuffle_and_no_python(spark, data_dir):
    plan = plan_text(processed_messages(read_feed(spark, f"{data_dir}/sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_size_reports_never_shuffle_payloads(spark, data_dir):
    for report in (topic_reports.payload_size_profile, topic_reports.hourly_message_counts, topic_reports.republished_messages):
        inputs = exchange_inputs(report(spark, f"{data_dir}/sf0.01"))
        assert inputs
        assert all("value#" not in line for line in inputs), inputs


def test_processing_shuffles_each_message_once(spark, data_dir):
    plan = plan_text(processed_messages(read_feed(spark, f"{data_dir}/sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_folder_names_with_a_space(spark, data_dir, tmp_path):
    from lectern.plans import articles

    root = tmp_path / "two words"
    shutil.copytree(f"{data_dir}/sf0.001", root)
    assert articles.parse_articles(spark, str(root)).count() == articles.parse_articles(spark, f"{data_dir}/sf0.001").count()
