"""Tests for data quality thresholds and saved quality reports."""

import json

import pytest

from careratio.operators import quality
from careratio.plans import audits
from careratio.sources.csv_files import read_text_csv
from careratio.sources.folder import DataFolder
from tests.support import assert_same_rows, make_input_df, make_raw_row, to_tuples


def make_release_df(spark, row_count, invalid_count, **overrides):
    rows = [
        make_raw_row(str(i), **(overrides if i < invalid_count else {}))
        for i in range(row_count)
    ]
    return make_input_df(spark, rows)


@pytest.mark.parametrize(
    ("total", "missing", "outcome"),
    [(100, 5, ("PASS", 0)), (100, 6, ("FAIL", 6)), (1999, 100, ("PASS", 0))],
)
def test_column_fails_when_rounded_missing_rate_exceeds_five_percent(
    spark, total, missing, outcome
):
    result_df = quality.check_missing_values(
        make_release_df(spark, total, missing, footnote="NA")
    )
    assert (
        result_df.filter("column_name = 'footnote'").select("status", "issues").first()
        == outcome
    )


@pytest.mark.parametrize(
    ("issues", "verdict"), [(99, quality.PROCEED), (100, quality.NEEDS_CLEANING)]
)
def test_verdict_becomes_needs_cleaning_at_100_issues(spark, issues, verdict):
    metrics_df = quality.compute_quality_metrics(
        make_release_df(spark, 200, issues, state="PR")
    )
    assert metrics_df.select("total_issues", "verdict").first() == (issues, verdict)


def test_saved_report_lists_all_checks_and_overwrites_previous_report(spark, tmp_path):
    audits.save_quality_report(make_release_df(spark, 3, 0), str(tmp_path))
    audits.save_quality_report(make_release_df(spark, 10, 2, state="PR"), str(tmp_path))

    (report,) = (json.loads(file.read_text()) for file in tmp_path.glob("part-*"))
    outcomes = {
        check["check_name"]: (check["status"], check["issues"])
        for check in report["checks"]
    }
    all_passed = dict.fromkeys(quality.ISSUE_COLUMNS, ("PASS", 0))
    assert outcomes == all_passed | {
        "state_codes": ("FAIL", 2),
        "measure_codes": ("WARNING", 0),
    }
    assert report["verdict"] == quality.PROCEED


def test_saved_findings_include_metrics_for_each_check(spark, tmp_path):
    rows = [
        make_raw_row("7", "0.5", number_of_discharges="-20"),
        make_raw_row("07", "6", state="PR", footnote=None),
        make_raw_row(
            "12", "N/A", measure="OTHER", state="PR", number_of_discharges="40"
        ),
        make_raw_row("x", "1.0"),
    ]
    audits.save_quality_report(make_input_df(spark, rows), str(tmp_path))
    files = (tmp_path / audits.FINDINGS).glob("part-*")
    findings = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]

    def get_issue_metrics(check_name, *metric_names):
        issues = [
            item
            for item in findings
            if item["check_name"] == check_name and item["status"] != "PASS"
        ]
        return sorted(
            " ".join(item["figures"][name] for name in metric_names) for item in issues
        )

    missing = get_issue_metrics("missing_values", "column_name", "missing_pct")
    assert missing == ["excess_readmission_ratio 25.0", "footnote 25.0"]
    assert get_issue_metrics("duplicate_keys", "keys", "rows") == ["1 2"]
    assert get_issue_metrics("state_codes", "state", "row_count") == ["PR 2"]
    assert get_issue_metrics(
        "ratio_range", "parsed_rows", "min_ratio", "max_ratio"
    ) == ["3 0.5 6.0"]
    codes = get_issue_metrics("measure_codes", "finding", "measure_name")
    assert (len(codes), codes[0], codes[-1]) == (
        6,
        "absent READM-30-AMI-HRRP",
        "unexpected OTHER",
    )
    assert get_issue_metrics("facility_ids", "distinct_ids", "min_id", "max_id") == [
        "2 7 12"
    ]
    discharges = get_issue_metrics(
        "discharges", "min_discharges", "max_discharges", "avg_discharges"
    )
    assert discharges == ["-20.0 100.0 55.0"]


def test_checks_save_failing_rows(spark, tmp_path):
    raw_df = make_input_df(
        spark,
        [make_raw_row(ratio="7")] * 8
        + [make_raw_row("2", "5"), make_raw_row("3", "0")],
    )
    assert (
        audits.report_duplicates(raw_df, f"{tmp_path}/examples").first().row_count == 8
    )
    assert (
        audits.report_ratio_range(raw_df, f"{tmp_path}/range").first().above_rows == 8
    )
    assert read_text_csv(spark, f"{tmp_path}/examples").count() == 5
    out_of_range_df = read_text_csv(spark, f"{tmp_path}/range")
    assert to_tuples(out_of_range_df) == [("EXAMPLE GENERAL", "AL", "7.0")] * 8


def test_quarantined_and_accepted_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    raw_df = DataFolder(spark, awkward_dir).raw
    audits.quarantine(make_release_df(spark, 4, 2, state="PR"), str(tmp_path))
    quarantined_df = audits.quarantine(raw_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    assert_same_rows(
        to_tuples(accepted_df) + to_tuples(quarantined_df.drop("reasons")),
        to_tuples(raw_df),
    )
