"""Standard business reports and top-N lists. "Hospital" counts here are row counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careratio.config import HIGH, LOW, MEDIUM
from careratio.functions import exact, totals
from careratio.operators import views
from careratio.operators.features import get_weighted_rows
from careratio.operators.sizing import Measured
from careratio.operators.top import TIE_BREAK_COLUMNS, asc_nulls_last, top_n_by
from careratio.schemas import PENALTY, RATIO


def worst_nationally(
    fact: DataFrame, max_rank: int = 10, census: Measured | None = None
) -> DataFrame:
    """Return the rows ranked up to `max_rank` by descending ratio. Ties can add any number of rows.

    Only the top ratios are ranked, then broadcast-joined to the fact table to find all their rows.
    Passing precomputed row counts (`count`) by ratio as `census` saves a scan.
    """
    higher_count = F.sum("count").over(Window.orderBy(F.desc(RATIO))) - F.col("count")
    top_ratios = (
        top_n_by(
            get_weighted_rows(fact, census).select(RATIO, "count"),
            RATIO,
            max_rank,
            ties=(),
        )
        .groupBy(RATIO)
        .agg(F.sum("count").alias("count"))
        .select(RATIO, (higher_count + 1).alias("national_rank"))
        .filter(F.col("national_rank") <= max_rank)
    )
    return (
        fact.join(F.broadcast(top_ratios), RATIO)
        .select(
            "national_rank",
            "facility_id",
            "state",
            "condition_name",
            views.excess_ratio(),
            exact.to_whole_dollars(PENALTY).alias("penalty_cost_usd"),
        )
        # Shuffle the few matching rows so the sort's range sampling does not rescan the table.
        .hint("rebalance")
        .orderBy("national_rank")
    )


def worst_condition_per_state(clean: DataFrame) -> DataFrame:
    """Return the condition with the highest unrounded mean ratio in each state, including ties."""
    mean = totals.mean(RATIO)
    condition_stats = clean.groupBy(
        "state", F.col("condition_name").alias("worst_condition")
    ).agg(
        mean.half_up(4).alias("avg_ratio"),
        F.count("*").alias("hospital_count"),
        mean.sort_key().alias("mean"),
    )
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("mean")))
    worst = condition_stats.withColumn("rank", rank).filter(F.col("rank") == 1)
    return worst.drop("mean", "rank").orderBy(F.desc("avg_ratio"))


def high_risk_states(fact: DataFrame, limit: int = 15) -> DataFrame:
    """Return the states with the most HIGH rows, with those rows' mean ratio and total penalty."""
    state_stats = (
        fact.filter(F.col("risk_tier") == HIGH)
        .groupBy("state")
        .agg(
            F.count("*").alias("high_risk_count"),
            totals.mean(RATIO).half_up(4).alias("avg_ratio"),
            views.total_penalty_usd().alias("total_penalty_exposure"),
        )
    )
    top_states = top_n_by(state_stats, "high_risk_count", limit, ties=["state"])
    return views.with_state_rank(top_states, F.col("high_risk_count"))


def national_by_condition(fact: DataFrame) -> DataFrame:
    """List conditions by descending mean ratio, with the percentage of rows penalized."""
    return (
        views.national_summary(fact)
        .select(
            "condition_name",
            "national_avg_ratio",
            "best_ratio",
            "worst_ratio",
            "total_hospitals",
            "hospitals_penalized",
            "pct_penalized",
        )
        .orderBy(F.desc("national_avg_ratio"))
    )


def penalty_by_state(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Return the states with the largest total penalties, ranked by whole-dollar amount."""
    state_stats = fact.groupBy("state").agg(
        F.count("*").alias("total_hospitals"),
        F.count_if("penalty_flag").alias("penalized_count"),
        views.total_penalty_usd(),
        totals.mean(RATIO).half_up(4).alias("avg_ratio"),
    )
    top_states = top_n_by(state_stats, "total_penalty_usd", limit, ties=["state"])
    return views.with_state_rank(top_states, F.col("total_penalty_usd"), "penalty_rank")


def tier_distribution(fact: DataFrame) -> DataFrame:
    """Compute row count, percentage, mean ratio and penalty per tier. Null tiers are excluded."""
    row_count = F.count("*")
    total_count = F.sum(row_count).over(Window.partitionBy())
    return (
        fact.filter(F.col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(
            row_count.alias("hospital_count"),
            totals.count_percentage(row_count, total_count)
            .half_up(1)
            .alias("pct_of_total"),
            totals.mean(RATIO).half_up(4).alias("avg_ratio"),
            views.total_penalty_usd(),
        )
        .sortWithinPartitions(F.desc("avg_ratio"))
    )


def top_risk_scores(kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows with the highest risk scores, with all four KPIs."""
    return top_n_by(
        kpis, "risk_score", limit, ties=(*TIE_BREAK_COLUMNS, "improvement_rate")
    ).select(
        "facility_id",
        "state",
        "condition_name",
        "risk_tier",
        "readmission_rate",
        "penalty_cost",
        "risk_score",
        "improvement_rate",
        views.excess_ratio(),
    )


def priority_queue(recommendations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top recommendations, ordered by priority and then by descending risk score."""
    order = [
        "priority_level",
        F.desc("risk_score"),
        *asc_nulls_last(*TIE_BREAK_COLUMNS),
    ]
    return (
        recommendations.orderBy(*order)
        .limit(limit)
        .select(
            "facility_id",
            "state",
            "condition_name",
            "risk_tier",
            "risk_score",
            exact.to_whole_dollars("penalty_cost").alias("penalty_usd"),
            "recommended_action",
        )
    )


def top_scorecard_states(scorecard: DataFrame, limit: int = 15) -> DataFrame:
    """Return the worst-ranked rows of the state scorecard."""
    return scorecard.orderBy(*asc_nulls_last("state_rank", "state")).limit(limit)


def costliest_high_risk(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the HIGH rows with the largest penalties, compared at cent precision."""
    costliest = top_n_by(fact.filter(F.col("risk_tier") == HIGH), PENALTY, limit)
    return views.high_risk_hospitals(costliest)


def load_summary(df: DataFrame) -> DataFrame:
    """Summarize a load from all source rows, including unscored ones, with tier and penalty added."""
    row_count = F.count("*")
    scored_count = F.count(RATIO)
    flagged_count = F.count_if("penalty_flag")
    total_penalty = exact.sum_amounts(PENALTY)
    return df.agg(
        row_count.alias("raw_rows"),
        scored_count.alias("kept_rows"),
        (row_count - scored_count).alias("dropped_rows"),
        *(
            F.count_if(F.col("risk_tier") == tier).alias(f"{tier.lower()}_rows")
            for tier in (LOW, MEDIUM, HIGH)
        ),
        flagged_count.alias("flagged_rows"),
        (scored_count - flagged_count).alias("unflagged_rows"),
        total_penalty.alias("total_penalty"),
        F.try_divide(total_penalty, flagged_count).alias("avg_flagged_penalty"),
        F.when(scored_count > 0, F.max(PENALTY)).alias("max_penalty"),
    )
