"""Five of the six serving views; `profiles` has the sixth. All are lazy and can be published."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, HIGH, TIERS, Settings
from careratio.functions import exact, totals
from careratio.operators.kpis import with_actions, with_kpis
from careratio.schemas import (
    KPIS,
    PENALTY,
    RATIO,
    RECOMMENDATIONS,
    STATE_RANK,
    STATE_SCORECARD,
)


def total_penalty_usd() -> Column:
    """Return an aggregate for the total estimated penalty in whole dollars."""
    return exact.to_whole_dollars(exact.sum_amounts(PENALTY)).alias("total_penalty_usd")


def tier_counts() -> list[Column]:
    """Return a row count aggregate for each risk tier, such as `high_risk_count`."""
    return [
        F.count_if(F.col("risk_tier") == tier).alias(f"{tier.lower()}_risk_count")
        for tier in TIERS
    ]


def excess_ratio() -> Column:
    """Return the ratio rounded half-up to four decimal places for display in views."""
    return exact.to_exact_decimal(RATIO).half_up(4).alias("excess_ratio")


def hospital_kpis(
    fact_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every fact row with its four KPIs."""
    return with_kpis(fact_df, settings.policy).select(*KPIS)


def hospital_recommendations(
    kpis_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every KPI row with its recommended action and priority."""
    return with_actions(kpis_df, settings.rules).select(*RECOMMENDATIONS)


def national_summary(fact_df: DataFrame) -> DataFrame:
    """Summarize ratios and penalties per condition. Counts are of rows, not distinct hospitals."""
    row_count = F.count("*")
    penalized_count = F.count_if("penalty_flag")
    return fact_df.groupBy("condition_name").agg(
        row_count.alias("total_hospitals"),
        totals.mean(RATIO).half_up(4).alias("national_avg_ratio"),
        exact.to_exact_decimal(F.min(RATIO)).half_up(4).alias("best_ratio"),
        exact.to_exact_decimal(F.max(RATIO)).half_up(4).alias("worst_ratio"),
        penalized_count.alias("hospitals_penalized"),
        totals.count_percentage(penalized_count, row_count)
        .half_up(1)
        .alias("pct_penalized"),
        total_penalty_usd(),
    )


def state_scorecard(fact_df: DataFrame) -> DataFrame:
    """Facilities, mean ratio, tier counts and exposure per state, ranked by the unrounded mean."""
    mean_ratio = totals.mean(RATIO)
    states_df = fact_df.groupBy("state").agg(
        F.count_distinct("facility_id").alias("unique_hospitals"),
        F.count("*").alias("total_records"),
        mean_ratio.half_up(4).alias("avg_ratio"),
        *tier_counts(),
        F.count_if("penalty_flag").alias("hospitals_penalized"),
        total_penalty_usd(),
        mean_ratio.sort_key().alias("mean"),
    )
    return with_state_rank(states_df, F.col("mean")).select(*STATE_SCORECARD)


def with_state_rank(
    states_df: DataFrame, metric: Column, rank_col: str = "state_rank"
) -> DataFrame:
    """Rank states by `metric` descending. Expects one row per state; ties share a rank."""
    return states_df.withColumn(
        rank_col, F.rank().over(Window.orderBy(metric.desc())).cast("bigint")
    )


def high_risk_hospitals(fact_df: DataFrame) -> DataFrame:
    """Return the rows in the HIGH risk tier for alerting."""
    return fact_df.filter(F.col("risk_tier") == HIGH).select(
        "facility_id",
        "state",
        "condition_name",
        excess_ratio(),
        exact.to_whole_dollars(PENALTY).alias("penalty_usd"),
        STATE_RANK,
        "risk_tier",
        "deviation_from_national",
    )
