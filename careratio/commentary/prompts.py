"""Select candidate rows for commentary and build their prompts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import HIGH
from careratio.functions import display, exact
from careratio.operators import dashboard
from careratio.operators.top import TIE_BREAK_COLUMNS
from careratio.operators.views import excess_ratio
from careratio.schemas import RATIO, STATE_RANK
from careratio.sources.warehouse import RECOMMENDATION_VIEW

INSIGHT_LABEL = "Insight:"
RECOMMENDATION_LABEL = "Recommendation:"

CANDIDATE_TIE_BREAK = (*TIE_BREAK_COLUMNS, "improvement_rate")

CANDIDATE_COLUMNS = {
    "facility_id": "bigint",
    "state": "string",
    "condition_name": "string",
    "risk_tier": "string",
    "recommended_action": "string",
    "excess_ratio": "double",
    "penalty_cost": "double",
    "risk_score": "double",
    "readmission_rate": "double",
    "improvement_rate": "double",
    STATE_RANK: "bigint",
}

_TIER_SQL = "SELECT * FROM IDENTIFIER(:view) WHERE risk_tier = :tier"

_TOP_RISK_SQL = f"""
    {_TIER_SQL}
    ORDER BY risk_score DESC, {", ".join(f"{name} NULLS LAST" for name in CANDIDATE_TIE_BREAK)}
    LIMIT :limit
"""

# Fixed-format template lines that describe a row in the prompt.
_FACT_LINES = (
    "- Facility ID: {facility_id}",
    "- State: {state}",
    "- Condition: {condition_name}",
    "- Risk Tier: {risk_tier}",
    "- Excess Readmission Ratio: {ratio} (1.0 = national average)",
    "- Readmission Rate vs National Avg: {rate}%",
    "- Estimated Penalty Cost: ${penalty}",
    "- Risk Score: {score}/100",
    "- Improvement Rate: {improvement}%",
    "- Rank in State: #{hospital_rank_in_state}",
)

_PROMPT_TEMPLATE = f"""These are one hospital's readmission figures for one condition.

{{facts}}

Answer in two labelled lines and nothing else:
{INSIGHT_LABEL} a two-sentence insight into how it compares with the nation
{RECOMMENDATION_LABEL} one concrete clinical step that its leaders should take"""


def round_prompt_metrics(df: DataFrame) -> DataFrame:
    """Round the excess ratio and convert the penalty to whole dollars for batch prompts."""
    return df.withColumns(
        {
            "excess_ratio": excess_ratio(),
            "penalty_cost": exact.to_whole_dollars("penalty_cost"),
        }
    )


def query_candidates(
    spark: SparkSession,
    tier: str = HIGH,
    limit: int | None = 50,
    view: str = RECOMMENDATION_VIEW,
) -> DataFrame:
    """Return a tier's highest-risk rows from the published recommendation view.

    Metrics are rounded by `round_prompt_metrics`. `limit=None` returns the whole tier, unordered.
    """
    statement = _TIER_SQL if limit is None else _TOP_RISK_SQL
    return round_prompt_metrics(
        spark.sql(statement, args={"view": view, "tier": tier, "limit": limit})
    )


def with_batch_prompt(rounded_df: DataFrame) -> DataFrame:
    """Add `facts` and `prompt` to the output of `round_prompt_metrics`, trimming trailing zeros."""
    return _with_prompt(
        rounded_df,
        _FACT_LINES,
        ratio=display.format_trimmed("excess_ratio"),
        rate=display.format_trimmed("readmission_rate"),
        score=display.format_trimmed("risk_score"),
        improvement=display.format_trimmed("improvement_rate"),
    )


def with_interactive_prompt(kpi_df: DataFrame) -> DataFrame:
    """Add `facts` and `prompt` in the dashboard format: fixed decimals, no improvement rate."""
    return _with_prompt(
        kpi_df,
        tuple(line for line in _FACT_LINES if "{improvement}" not in line),
        ratio=display.format_fixed(RATIO, 4),
        rate=display.format_fixed("readmission_rate", 2),
        score=display.format_fixed("risk_score", 1),
    )


def build_high_risk_prompts(kpi_df: DataFrame) -> DataFrame:
    """Return all HIGH-tier rows with their batch prompts."""
    return with_batch_prompt(
        round_prompt_metrics(kpi_df.filter(F.col("risk_tier") == HIGH))
    )


def build_request_prompts(kpi_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Join dashboard commentary requests to their KPI rows and add interactive prompts."""
    join_keys = ("facility_id", "condition_name")
    renamed_df = log_df.withColumnRenamed("insight_condition", "condition_name")
    requests_df = dashboard.parse_requests(renamed_df, "request_id", *join_keys)
    return with_interactive_prompt(
        dashboard.join_requested_facility_rows(kpi_df, requests_df, on=join_keys)
    )


def _with_prompt(df: DataFrame, lines: tuple[str, ...], **metrics: Column) -> DataFrame:
    facts = display.render_template(
        "\n".join(lines), penalty=display.format_thousands("penalty_cost"), **metrics
    )
    return df.withColumn("facts", facts).withColumn(
        "prompt", display.render_template(_PROMPT_TEMPLATE)
    )
