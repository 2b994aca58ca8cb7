"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from careratio.config import ACTION_RULES
from careratio.queries.catalog import named_queries
from careratio.schemas import DISCHARGES, EXPECTED, PREDICTED, RATIO
from tests.support import (
    HEART_FAILURE,
    PNEUMONIA,
    assert_same_rows,
    make_raw_row,
    to_tuples,
    write_data_dir,
)

HF, PN = "Heart Failure", "Pneumonia"


def timestamp_at(seconds):
    return datetime(2026, 1, 1) + timedelta(seconds=seconds)


def make_correction(
    correction_id,
    issued_seconds,
    facility,
    ratio,
    change_type="upsert",
    delay=0,
    **overrides,
):
    timestamps = {
        "issued_at": timestamp_at(issued_seconds),
        "received_at": timestamp_at(issued_seconds + delay),
    }
    utc_timestamps = {name: ts.replace(tzinfo=UTC) for name, ts in timestamps.items()}
    return make_raw_row(
        facility,
        ratio,
        correction_id=correction_id,
        change_type=change_type,
        **utc_timestamps,
        **overrides,
    )


def make_request(request_id, facility, condition=HF, **filters):
    base_fields = {
        "request_id": request_id,
        "requested_at": timestamp_at(0).replace(tzinfo=UTC),
        "facility_id": facility,
    }
    return base_fields | {"insight_condition": condition} | filters


def make_reply(reply_id, seconds, text, request_id=None, facility=None, error=None):
    return {
        "reply_id": reply_id,
        "request_id": request_id,
        "replied_at": timestamp_at(seconds).replace(tzinfo=UTC),
        "facility_id": facility,
        "condition_name": HF,
        "reply_text": text,
        "error_message": error,
    }


# Three rows have a ratio above 1, so each is penalized $188,000,000 times its excess over 1.
RELEASE = [
    make_raw_row("9", "1.25", facility_name="ELM"),
    make_raw_row(
        "9", "1.05", PNEUMONIA, facility_name="ELM", number_of_discharges="300"
    ),
    make_raw_row("10", "0.5", state="TX", facility_name="OAK", **{PREDICTED: "6"}),
    make_raw_row(
        "011", "1.25", state="TX", facility_name="oak ", number_of_discharges="N/A"
    ),
    make_raw_row("12", "Not Available", state="ZZ", facility_name="FIR"),
]

HISTORY = [
    make_raw_row("9", "0.9", fiscal_year=2022, facility_name="ASH"),
    make_raw_row("9", "1.1", fiscal_year=2025, facility_name="ELM"),
    make_raw_row("9", "1.0", fiscal_year=2025, facility_name="ELM"),
    make_raw_row("11", "1.2", state="TX", fiscal_year=2025, facility_name="OAK"),
    make_raw_row("10", "1.15", state="TX", fiscal_year=2025, facility_name="YEW"),
    make_raw_row("3", "N/A", fiscal_year=2021, facility_name=" ash"),
    make_raw_row("4", "N/A", state="TX", fiscal_year=2021, facility_name="OAK"),
    make_raw_row("5", "N/A", state="TX", fiscal_year=2021, facility_name="ELM"),
]

CORRECTIONS = [
    make_correction(5, 180, "9", "1.9", "delete", delay=86_401),
    make_correction(1, 0, "9", "1.3"),
    make_correction(1, 0, "9", "1.3"),
    make_correction(2, 60, "9", "1.30", delay=86_400),
    make_correction(3, 120, "9", "7"),
    make_correction(4, 120, "9", "1.4"),
    make_correction(
        6, 86_400, "x", "N/A", state="ZZ", measure="?", number_of_discharges="-1"
    ),
]

REQUESTS = [
    make_request(1, "9", tier_choice="HIGH"),
    make_request(1, "9", tier_choice="HIGH"),
    make_request(2, "10", state_choice="AL"),
    make_request(3, "0010", state_choice="All States"),
    make_request(4, None, condition=None),
]

REPLIES = [
    make_reply(1, 300, "Insight: a Recommendation: b Recommendation: c", request_id=1),
    make_reply(1, 300, "Insight: a Recommendation: b Recommendation: c", request_id=1),
    make_reply(2, 59, "cut off", request_id=2, error="timeout"),
    make_reply(3, 59, "Recommendation: b Insight: a", request_id=2),
    make_reply(4, 301, " insight: a ", request_id=3),
]

EXPECTED_ROWS = {
    "ratio_versions": [
        (9, HEART_FAILURE, 1, 1, 1.3, timestamp_at(0), timestamp_at(120)),
        (9, HEART_FAILURE, 2, 4, 1.4, timestamp_at(120), timestamp_at(180)),
        (9, HEART_FAILURE, 3, 5, None, timestamp_at(180), None),
    ],
    "correction_impact": [
        ("AL", 2, 1, 1, 0, 56_400_000.0, 14_100_000.0, -42_300_000.0),
        ("TX", 2, 2, 1, 1, 47_000_000.0, 70_500_000.0, 23_500_000.0),
    ],
    "facility_lineage": [
        (3, 3, 2),
        (9, 3, 2),
        *((facility_id, facility_id, 1) for facility_id in (4, 5, 10, 11, 12)),
    ],
    "facility_exposure": [
        (9, 2, 2, 1, 56_400_000.0, 1.25, HEART_FAILURE, 1.1, 1),
        (11, 1, 1, 1, 47_000_000.0, 1.25, HEART_FAILURE, None, 2),
        (10, 1, 0, 0, 0.0, 0.5, HEART_FAILURE, 0.5, 3),
    ],
    "penalty_concentration": [
        (1, 1, 56_400_000.0, 6 / 11, 6 / 11),
        (4, 1, 47_000_000.0, 5 / 11, 1.0),
        (7, 1, 0.0, 0.0, 1.0),
    ],
    "regional_rollup": [
        ("condition", "First half", HF, 1, 1, 1, 1.25, 47_000_000.0),
        ("condition", "First half", PN, 1, 1, 0, 1.05, 9_400_000.0),
        ("condition", "Second half", HF, 2, 2, 1, 0.875, 47_000_000.0),
        ("region", "First half", None, 2, 1, 1, 1.15, 56_400_000.0),
        ("region", "Second half", None, 2, 2, 1, 0.875, 47_000_000.0),
        ("nation", None, None, 4, 3, 2, 1.0125, 103_400_000.0),
    ],
    "ratio_trend": [
        (9, HEART_FAILURE, 2022, 0.9, None, None, None, 0.9),
        (9, HEART_FAILURE, 2025, 1.1, 2022, 0.9, 0.2, 1.1),
        (9, HEART_FAILURE, 2026, 1.25, 2025, 1.1, 0.15, 1.175),
        (9, PNEUMONIA, 2026, 1.05, None, None, None, 1.05),
        (10, HEART_FAILURE, 2025, 1.15, None, None, None, 1.15),
        (10, HEART_FAILURE, 2026, 0.5, 2025, 1.15, -0.65, 0.825),
        (11, HEART_FAILURE, 2025, 1.2, None, None, None, 1.2),
        (11, HEART_FAILURE, 2026, 1.25, 2025, 1.2, 0.05, 1.225),
    ],
    "tier_transitions": [
        (HEART_FAILURE, "MEDIUM", "HIGH", 2, 2 / 3),
        (HEART_FAILURE, "MEDIUM", "LOW", 1, 1 / 3),
    ],
    "describe_ratio_and_rates": [
        (RATIO, 4, 1.0125, 0.3544, 0.5, 0.9125, 1.15, 1.25, 1.25),
        (PREDICTED, 5, 13.2, 4.025, 6.0, 15.0, 15.0, 15.0, 15.0),
        (EXPECTED, 5, 12.0, 0.0, 12.0, 12.0, 12.0, 12.0, 12.0),
    ],
    "profile_column_types": [
        ("facility_name", 5, 5, 0, 0, 4, "text"),
        ("facility_id", 5, 5, 5, 5, 4, "integer"),
        ("state", 5, 5, 0, 0, 3, "text"),
        ("measure_name", 5, 5, 0, 0, 2, "text"),
        (DISCHARGES, 5, 4, 4, 4, 2, "float"),
        ("footnote", 5, 5, 5, 5, 1, "integer"),
        (RATIO, 5, 5, 4, 0, 4, "text"),
        (PREDICTED, 5, 5, 5, 1, 2, "float"),
        (EXPECTED, 5, 5, 5, 0, 1, "float"),
        ("number_of_readmissions", 5, 5, 5, 5, 1, "integer"),
        ("start_date", 5, 5, 0, 0, 1, "text"),
        ("end_date", 5, 5, 0, 0, 1, "text"),
    ],
    "dashboard_filter_options": [
        ("state", "AL", 1),
        ("state", "TX", 2),
        ("condition", HF, 1),
        ("condition", PN, 2),
        ("facility", "9", 1),
        ("facility", "10", 2),
        ("facility", "11", 3),
    ],
    "dashboard_facility_cards": [
        (
            1,
            9,
            HF,
            "HIGH",
            "70.8/100",
            "$47,000,000",
            "125.0%",
            "#1",
            ACTION_RULES[0].action_text,
        ),
        (
            3,
            10,
            HF,
            "LOW",
            "8.3/100",
            "$0",
            "50.0%",
            "#2",
            ACTION_RULES[10].action_text,
        ),
    ],
    "parse_model_replies": [
        (1, "parsed", "a", "b"),
        (2, "failed", None, None),
        (3, "parsed", "", "b Insight: a"),
        (4, "unlabelled", "insight: a", None),
    ],
    "stream_model_usage": [
        (timestamp_at(0), 2, 1, 0, False),
        (timestamp_at(300), 2, 0, 1, False),
    ],
    "stream_quality_monitor": [
        (date(2026, 1, 1), 5, 1, 0, 0, 0, 1, 0, 0),
        (date(2026, 1, 2), 1, 0, 1, 1, 1, 0, 1, 1),
    ],
    "stream_request_replies": [
        (1, "answered", 1, 300.0),
        (2, "failed", 2, 59.0),
        (3, "unanswered", None, None),
    ],
    "check_ratio_consistency": [
        (HEART_FAILURE, 3, 0, 0.0, "PASS"),
        (PNEUMONIA, 1, 1, 0.2, "FAIL"),
    ],
    "excess_readmissions": [
        ("AL", HF, 100.0, 3.0, 3.0),
        ("AL", PN, 300.0, 9.0, 9.0),
        ("TX", HF, 100.0, -6.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("worked"),
        readmissions_raw=RELEASE,
        readmissions_history=HISTORY,
        readmission_corrections=CORRECTIONS,
        dashboard_requests=REQUESTS,
        model_replies=REPLIES,
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(
        to_tuples(named_queries()[name](spark, worked_dir)), EXPECTED_ROWS[name]
    )


def test_drift_compares_each_release_with_previous_available_release(spark, worked_dir):
    drift_by_key = {
        row[:3]: row[3:]
        for row in to_tuples(named_queries()["release_drift"](spark, worked_dir))
    }
    assert len(drift_by_key) == 3 * 6 * 5
    assert drift_by_key[2026, HEART_FAILURE, RATIO] == (
        2025,
        4,
        0.75,
        1.0,
        pytest.approx(2 / 3),
    )
    assert drift_by_key[2026, HEART_FAILURE, EXPECTED] == (2025, 4, 1.0, 1.0, 0.0)
    assert drift_by_key[2026, PNEUMONIA, RATIO] == (2025, 1, 1.0, None, None)
    assert drift_by_key[2025, HEART_FAILURE, RATIO] == (2022, 4, 1.0, 1.0, 1.0)
    assert drift_by_key[2022, HEART_FAILURE, RATIO] == (2021, 1, 1.0, 0.0, None)
    assert drift_by_key[2022, PNEUMONIA, RATIO] == (2021, 0, None, None, None)


def test_audit_validates_cited_ratios_at_their_stated_precision(spark, tmp_path):
    def make_reply_text(cited_ratio):
        return f"Insight: A RATIO of  9.9, or a Ratio Of {cited_ratio}. Recommendation: ratio of 7.0"

    cases = [
        ("1.2468", make_reply_text("1.25"), 1.25, "ok", None),
        ("1.2468", make_reply_text("1.2467"), 1.2467, "misquoted", 5),
        ("1.2450", make_reply_text("1.24"), 1.24, "ok", None),
        ("1.2449", make_reply_text("1.25"), 1.25, "misquoted", 7),
        ("1.2468", make_reply_text("01.2468" + "0" * 50), 1.2468, "ok", None),
        ("1.2468", make_reply_text("1.2468" + "0" * 50 + "1"), 1.2468, "misquoted", 6),
        ("1.3", make_reply_text("2"), None, "ok", None),
        ("1.3", "a ratio of 1.3", 1.3, "malformed", 2),
        ("1.3", "Insight: a Recommendation: ", None, "malformed", 3),
        ("1.3", None, None, "failed", 4),
        ("1.4", None, None, "absent", 1),
    ]
    data_dir = write_data_dir(
        tmp_path,
        readmissions_raw=[
            make_raw_row(str(n), case[0]) for n, case in enumerate(cases)
        ],
        model_replies=[
            make_reply(n, 0, case[1], facility=str(n))
            for n, case in enumerate(cases[:-1])
        ],
    )
    audit_rows = sorted(to_tuples(named_queries()["commentary_audit"](spark, data_dir)))
    assert [row[-3:] for row in audit_rows] == [case[2:] for case in cases]


def test_run_summary_does_not_depend_on_action_rules(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, readmissions_raw=RELEASE)
    (tmp_path / "action_rules.parquet").write_text(
        "deliberately corrupted for the test"
    )
    assert to_tuples(named_queries()["insight_run_summary"](spark, data_dir)) == [
        (2, 0, 2, 2, HF)
    ]


def test_extreme_ratios_do_not_cause_overflow_or_outlier_masking(spark, tmp_path):
    inlier_rows = [make_raw_row(str(n), "0.9" if n % 2 else "1.1") for n in range(40)]
    rows = [
        *inlier_rows,
        make_raw_row("50", "1e200"),
        make_raw_row("51", "-1e300", state="TX"),
        make_raw_row(state="OH"),
    ]
    data_dir = write_data_dir(tmp_path, readmissions_raw=rows)

    def run_query(name, *columns):
        return sorted(
            to_tuples(named_queries()[name](spark, data_dir).select(*columns))
        )

    benchmarks = run_query(
        "robust_state_benchmarks", "state", "kept_count", "pass_count", "robust_avg"
    )
    assert benchmarks[0] == ("AL", 40, 1, pytest.approx(1.0))
    scorecard = run_query("state_scorecard", "state_rank", "state", "avg_ratio")
    assert scorecard == [
        (1, "AL", pytest.approx(1e200 / 41)),
        (2, "OH", 1.0),
        (3, "TX", -1e300),
    ]
    summary_stats = run_query(
        "describe_ratio_and_rates", "min_value", "max_value", "std_value"
    )
    assert summary_stats[0] == (-1e300, 1e200, pytest.approx(1e300 / 43**0.5))
