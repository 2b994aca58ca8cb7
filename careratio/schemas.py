"""Column names and types of the tables that the package reads and publishes.

A schema is an ordered mapping from column name to SQL type, so `df.select(*FACT)` selects its
columns and `to_ddl(FACT)` builds the DDL string for a reader.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

RATIO = "excess_readmission_ratio"
PREDICTED = "predicted_readmission_rate"
EXPECTED = "expected_readmission_rate"
DISCHARGES = "number_of_discharges"
READMISSIONS = "number_of_readmissions"
PENALTY = "estimated_penalty_cost"
STATE_RANK = "hospital_rank_in_state"

# Release columns that hold numeric values.
NUMERIC_COLUMNS = (DISCHARGES, RATIO, PREDICTED, EXPECTED, READMISSIONS)

# Natural key of a release. Uniqueness is validated but never assumed.
KEY_COLUMNS = ("facility_id", "measure_name")


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for readers and CREATE TABLE."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def _select_fields(schema: Schema, *names: str) -> Schema:
    return {name: schema[name] for name in names}


RAW = {
    "facility_name": "string",
    "facility_id": "string",
    "state": "string",
    "measure_name": "string",
    DISCHARGES: "string",
    "footnote": "string",
    RATIO: "string",
    PREDICTED: "string",
    EXPECTED: "string",
    READMISSIONS: "string",
    "start_date": "string",
    "end_date": "string",
}

# Columns that every source file must contain.
REQUIRED_RAW_COLUMNS = tuple(name for name in RAW if name != "footnote")

INPUT_TABLES = {
    "readmissions_raw": RAW,
    "readmissions_history": {"fiscal_year": "int", **RAW},
    "readmission_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "received_at": "timestamp",
        "change_type": "string",
        **RAW,
    },
    "landed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
    "dashboard_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "state_choice": "string",
        "condition_choice": "string",
        "tier_choice": "string",
        "facility_id": "string",
        "insight_condition": "string",
    },
    "model_replies": {
        "reply_id": "bigint",
        "request_id": "bigint",
        "replied_at": "timestamp",
        "facility_id": "string",
        "condition_name": "string",
        "reply_text": "string",
        "error_message": "string",
    },
    "state_codes": {"state": "string", "census_region": "string"},
    "measure_codes": {"measure_name": "string", "condition_name": "string"},
    "action_rules": {
        "rule_no": "bigint",
        "risk_tier": "string",
        "condition_name": "string",
        "action_text": "string",
    },
}

CLEAN = {
    "facility_name": "string",
    "facility_id": "bigint",
    "state": "string",
    "measure_name": "string",
    DISCHARGES: "double",
    RATIO: "double",
    PREDICTED: "double",
    EXPECTED: "double",
    READMISSIONS: "double",
    "start_date": "date",
    "end_date": "date",
    "condition_name": "string",
}

_DERIVED = {
    "risk_tier": "string",
    "deviation_from_national": "double",
    "penalty_flag": "boolean",
    "state_avg_ratio": "double",
    STATE_RANK: "bigint",
    "deviation_from_state_avg": "double",
    PENALTY: "double",
}

FEATURES = {**CLEAN, **_DERIVED}

FACT = {
    **_select_fields(
        CLEAN,
        *KEY_COLUMNS,
        "state",
        RATIO,
        PREDICTED,
        EXPECTED,
        DISCHARGES,
        READMISSIONS,
    ),
    **_DERIVED,
    **_select_fields(CLEAN, "condition_name", "start_date", "end_date"),
}

DIM_HOSPITAL = _select_fields(CLEAN, "facility_id", "facility_name", "state")
DIM_CONDITION = _select_fields(CLEAN, "measure_name", "condition_name")

# Leading columns shared by all row-level views.
SUBJECT_FIELDS = _select_fields(
    FACT,
    "facility_id",
    "state",
    "condition_name",
    "measure_name",
    "risk_tier",
    "penalty_flag",
)

_INDICATORS = {
    "readmission_rate": "double",
    "penalty_cost": "double",
    "risk_score": "double",
    "improvement_rate": "double",
}

KPIS = {
    **SUBJECT_FIELDS,
    **_select_fields(FACT, STATE_RANK, RATIO, PREDICTED, EXPECTED),
    **_select_fields(FACT, "deviation_from_national", "state_avg_ratio", PENALTY),
    **_INDICATORS,
}

RECOMMENDATIONS = {
    **SUBJECT_FIELDS,
    **_INDICATORS,
    **_select_fields(FACT, RATIO, STATE_RANK),
    "recommended_action": "string",
    "priority_level": "bigint",
}

NATIONAL_SUMMARY = {
    "condition_name": "string",
    "total_hospitals": "bigint",
    "national_avg_ratio": "double",
    "best_ratio": "double",
    "worst_ratio": "double",
    "hospitals_penalized": "bigint",
    "pct_penalized": "double",
    "total_penalty_usd": "double",
}

STATE_SCORECARD = {
    "state": "string",
    "unique_hospitals": "bigint",
    "total_records": "bigint",
    "avg_ratio": "double",
    "high_risk_count": "bigint",
    "medium_risk_count": "bigint",
    "low_risk_count": "bigint",
    "hospitals_penalized": "bigint",
    "total_penalty_usd": "double",
    "state_rank": "bigint",
}
