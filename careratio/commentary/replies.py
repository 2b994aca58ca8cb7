"""Parse model replies, apply fallbacks on failure and summarize commentary runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.commentary.prompts import (
    CANDIDATE_TIE_BREAK,
    INSIGHT_LABEL,
    RECOMMENDATION_LABEL,
)
from careratio.functions import display
from careratio.functions.text import strip
from careratio.operators.top import asc_nulls_last, top_n_ranked

PARSED = "parsed"
UNLABELLED = "unlabelled"
FAILED = "failed"

# User-facing fallback messages for when commentary is unavailable.
BATCH_FAILURE = "Error generating insight"
NOT_CONFIGURED = "No language model is configured."
MANUAL_REVIEW = "No advice is available for this row."

_CARD_TEMPLATE = """Card {place}
Facility: {facility_id}
State: {state}
Condition: {condition_name}
Risk score: {score_text}
Penalty: {penalty_text}
Excess ratio: {ratio_text}
Insight: {ai_insight}
Recommendation: {ai_recommendation}
"""


def reply_status(reply_col: str = "response") -> Column:
    """Return FAILED for an error or null reply, PARSED if it has both labels, else UNLABELLED."""
    text = F.col(reply_col)
    return (
        F.when(F.col("error_message").isNotNull() | text.isNull(), FAILED)
        .when(
            text.contains(INSIGHT_LABEL) & text.contains(RECOMMENDATION_LABEL), PARSED
        )
        .otherwise(UNLABELLED)
    )


def with_parsed_reply(df: DataFrame, reply_col: str = "response") -> DataFrame:
    """Add `status`, `insight` and `recommendation`. An unlabelled reply becomes the insight."""
    status = F.col("status")
    insight_part, recommendation_part = (
        F.split_part(reply_col, F.lit(RECOMMENDATION_LABEL), F.lit(n)) for n in (1, 2)
    )
    insight = F.when(
        status == PARSED, F.replace(insight_part, F.lit(INSIGHT_LABEL))
    ).when(status == UNLABELLED, F.col(reply_col))
    return df.withColumn("status", reply_status(reply_col)).withColumns(
        {
            "insight": strip(insight),
            "recommendation": F.when(status == PARSED, strip(recommendation_part)),
        }
    )


def parse_log(log_df: DataFrame) -> DataFrame:
    """Parse logged replies into insight and recommendation, and deduplicate the result."""
    parsed_df = with_parsed_reply(log_df, "reply_text")
    return parsed_df.select(
        "reply_id", "status", "insight", "recommendation"
    ).distinct()


def _fallback_recommendation(df: DataFrame) -> Column:
    has_recommended_action = "recommended_action" in df.columns
    return (
        F.col("recommended_action") if has_recommended_action else F.lit(MANUAL_REVIEW)
    )


def with_commentary(responses_df: DataFrame, show_errors: bool = False) -> DataFrame:
    """Add `status`, `ai_insight` and `ai_recommendation`, which defaults to the rule-based action.

    Failed calls get a generic message, or the service's error message if `show_errors` is set.
    """
    error_message = F.concat(
        F.lit("Error: "), F.coalesce("error_message", F.lit("no reply"))
    )
    fallback_insight = error_message if show_errors else F.lit(BATCH_FAILURE)
    return with_parsed_reply(responses_df).select(
        *responses_df.columns,
        "status",
        F.coalesce("insight", fallback_insight).alias("ai_insight"),
        F.coalesce("recommendation", _fallback_recommendation(responses_df)).alias(
            "ai_recommendation"
        ),
    )


def with_placeholder_commentary(df: DataFrame) -> DataFrame:
    """Add placeholder commentary for use when no model is configured."""
    return df.withColumns(
        {
            "ai_insight": F.lit(NOT_CONFIGURED),
            "ai_recommendation": _fallback_recommendation(df),
        }
    )


def summarize_run(commentary_df: DataFrame) -> DataFrame:
    """Summarize processed rows, successful and failed calls, and state and condition coverage."""
    is_failed = F.col("status") == FAILED
    return commentary_df.agg(
        F.count("*").alias("processed"),
        F.count_if(~is_failed).alias("successful"),
        F.count_if(is_failed).alias("errors"),
        F.count_distinct("state").alias("state_count"),
        F.array_join(F.sort_array(F.collect_set("condition_name")), "|").alias(
            "conditions"
        ),
    )


def build_insight_cards(commentary_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the highest-risk commentary rows, each with a formatted text `card`."""
    sort_order = [F.desc("risk_score"), *asc_nulls_last(*CANDIDATE_TIE_BREAK)]
    top_risk_df = top_n_ranked(commentary_df, sort_order, limit)
    formatted_cols = {
        "score_text": display.score("risk_score"),
        "penalty_text": display.dollars("penalty_cost"),
        "ratio_text": display.format_trimmed("excess_ratio"),
    }
    return top_risk_df.withColumns(formatted_cols).select(
        "place",
        "facility_id",
        *formatted_cols,
        "ai_insight",
        "ai_recommendation",
        display.render_template(_CARD_TEMPLATE).alias("card"),
    )
