"""KPIs and recommended actions for each scored row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import ACTION_RULES, DEFAULT_POLICY, ActionRule, RiskPolicy
from careratio.functions import risk, totals
from careratio.operators.features import get_weighted_rows
from careratio.operators.sizing import Measured
from careratio.schemas import EXPECTED, PENALTY, PREDICTED, RATIO


def with_kpis(
    fact: DataFrame, policy: RiskPolicy = DEFAULT_POLICY, census: Measured | None = None
) -> DataFrame:
    """Add the four KPI columns.

    `readmission_rate` is the ratio as a percentage of its condition's unrounded national mean, and
    is null without a condition. The others are `penalty_cost`, `risk_score` and `improvement_rate`.
    Passing `census`, the row `count` by condition and ratio, avoids a scan to compute the means.
    """
    # Safe to broadcast: one row per condition name, and those come from the size-checked settings.
    national_means = F.broadcast(
        get_weighted_rows(fact, census)
        .groupBy("condition_name")
        .agg(totals.mean(RATIO, "count").as_benchmark().alias("_national"))
    )
    return fact.join(national_means, "condition_name", "left").select(
        *fact.columns,
        totals.percent_of(F.col(RATIO), F.col("_national"), 2).alias(
            "readmission_rate"
        ),
        F.col(PENALTY).alias("penalty_cost"),
        risk.risk_score(F.col(RATIO), policy).alias("risk_score"),
        risk.improvement_rate(F.col(PREDICTED), F.col(EXPECTED)).alias(
            "improvement_rate"
        ),
    )


def with_actions(
    fact: DataFrame, rules: Sequence[ActionRule] = ACTION_RULES
) -> DataFrame:
    """Add the first matching rule's recommended action and the risk tier's priority level."""
    tier = F.col("risk_tier")
    return fact.withColumns(
        {
            "recommended_action": risk.first_matching_rule(
                tier, F.col("condition_name"), rules
            ),
            "priority_level": risk.priority_level(tier),
        }
    )
