"""Tests for running pipeline stages and resuming after a failure."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from careratio.llm.runs import run_stages
from tests.llm.corpus import documents, prose


@pytest.fixture
def numbers(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/numbers")
    return f"{tmp_path}/numbers"


def test_resume_reruns_only_the_failed_stage(spark, numbers, tmp_path):
    started_stages = []

    def filter_even(spark, df, data_dir):
        started_stages.append("evens")
        return df.filter("id % 2 = 0")

    def filter_positive(spark, df, data_dir):
        started_stages.append("positive")
        should_succeed = F.lit(started_stages.count("positive") > 1) | (F.col("id") < 8)
        return df.filter(
            F.assert_true(should_succeed, "stopped").isNull() & (F.col("id") > 0)
        )

    def run():
        stages = [("evens", filter_even), ("positive", filter_positive)]
        return run_stages(
            spark.read.parquet(numbers), stages, "", f"{tmp_path}/out"
        ).collect()

    with pytest.raises(Exception, match="stopped"):
        run()
    report = run()
    assert run() == report and started_stages == ["evens", "positive", "positive"]
    assert [row[:4] for row in report] == [(1, "evens", 10, 5), (2, "positive", 5, 4)]
    assert sorted(row.id for row in spark.read.parquet(report[-1].path).collect()) == [
        2,
        4,
        6,
        8,
    ]


def test_resume_rejects_changed_input_files_or_stages(spark, numbers, tmp_path):
    def run(stage_name):
        stages = [(stage_name, lambda spark, df, data_dir: df.limit(0))]
        return run_stages(
            spark.read.parquet(numbers), stages, "", f"{tmp_path}/out"
        ).first()

    assert run("nothing").rows_out == 0
    with pytest.raises(ValueError, match="other documents or stages"):
        run("renamed")
    spark.range(1).write.mode("append").parquet(numbers)
    with pytest.raises(ValueError, match="other documents or stages"):
        run("nothing")


def test_pipeline_reports_row_counts_per_stage(spark, tmp_path):
    rows = [*enumerate(map(prose, range(40))), (40, prose(0)), (41, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = corpus_pipeline.build(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [row.rows_in for row in report[:4]] == [42, 41, 40, 40]
    chunks_df = spark.read.parquet(report[-1].path)
    assert 0 < chunks_df.filter("start = 0").count() == report[-1].rows_in < 40
