"""Penalty exposure by facility, facility decile, region and action rule."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.config import HIGH, ActionRule
from careratio.functions import exact, risk
from careratio.operators.facilities import aggregate_with_facility_count
from careratio.operators.joins import join_lookup
from careratio.operators.running import sum_before, with_running_aggregates
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.schemas import (
    DISCHARGES,
    EXPECTED,
    INPUT_TABLES,
    PENALTY,
    PREDICTED,
    RATIO,
)
from careratio.sources.literals import create_local_dataframe
from careratio.sources.scratch import checkpoint


def _high_risk_count() -> Column:
    return F.count_if(F.col("risk_tier") == HIGH).alias("high_rows")


def _facility_totals(fact: DataFrame) -> DataFrame:
    weight = F.when(F.col(DISCHARGES) > 0, F.col(DISCHARGES))
    worst_first = F.struct(-F.col(RATIO), F.isnull("measure_name"), "measure_name")
    return (
        fact.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if("penalty_flag").alias("penalized_rows"),
            _high_risk_count(),
            exact.sum_amounts(PENALTY).alias("total_penalty"),
            F.max(RATIO).alias("worst_ratio"),
            F.min(worst_first)["measure_name"].alias("worst_measure"),
            (F.sum(weight * F.col(RATIO)) / F.sum(weight)).alias("weighted_ratio"),
        )
    )


def _with_costlier_count(penalty_counts: Measured) -> DataFrame:
    return with_running_aggregates(
        penalty_counts, -F.col("total_penalty"), costlier=sum_before("count")
    )


def facility_exposure(fact: DataFrame) -> DataFrame:
    """Compute total penalty, worst measure, case-weighted ratio and national rank per facility."""
    facilities = checkpoint(_facility_totals(fact))
    penalty_counts = checkpoint_and_measure(facilities.groupBy("total_penalty").count())
    ranks = penalty_counts.bounding(_with_costlier_count(penalty_counts))
    ranked_df = join_lookup(
        facilities, ranks, ["total_penalty"], counts=penalty_counts.frame
    )
    return ranked_df.select(
        *facilities.columns, (F.col("costlier") + 1).alias("exposure_rank")
    )


def penalty_concentration(fact: DataFrame) -> DataFrame:
    """Compute each facility decile's share of total penalties, with the highest in decile 1.

    Facilities with equal totals are interchangeable, so each group of ties is split across deciles
    by count, which avoids assigning a row number to every facility.
    """
    penalty_counts = checkpoint_and_measure(
        _facility_totals(fact).groupBy("total_penalty").count()
    )
    tie_groups = _with_costlier_count(penalty_counts).withColumns(
        {
            "everyone": penalty_counts.frame.agg(F.sum("count")).scalar(),
            "decile": F.explode(F.sequence(F.lit(1), F.lit(10)).cast("array<bigint>")),
        }
    )
    # Overlap between the tie group and the decile, as positions in the overall facility ranking.
    start = F.greatest("costlier", F.expr("((decile - 1) * everyone + 9) div 10"))
    end = F.least(
        F.col("costlier") + F.col("count"), F.expr("(decile * everyone + 9) div 10")
    )
    deciles = (
        tie_groups.filter(end > start)
        .groupBy("decile")
        .agg(
            F.sum(end - start).alias("facility_count"),
            F.sum((end - start) * exact.to_cents("total_penalty")).alias("cents"),
        )
    )
    total_cents = F.sum("cents").over(Window.partitionBy())
    cumulative_cents = F.sum("cents").over(Window.orderBy("decile"))
    return deciles.select(
        "decile",
        "facility_count",
        (F.col("cents") / 100).alias("total_penalty"),
        F.try_divide("cents", total_cents).alias("penalty_share"),
        F.try_divide(cumulative_cents, total_cents).alias("cumulative_share"),
    )


def regional_rollup(fact: DataFrame, state_to_region: Mapping[str, str]) -> DataFrame:
    """Roll up metrics by region and condition. `level` distinguishes subtotals from null groups."""
    region = F.col("census_region")
    condition = F.col("condition_name")
    regional_df = fact.withColumn(
        "census_region", risk.translate(F.col("state"), state_to_region)
    )

    def build_key(
        name: str, region: Column | None = None, condition: Column | None = None
    ) -> Column:
        fields = {"level": name, "census_region": region, "condition_name": condition}
        return F.struct(
            *(F.lit(value).cast("string").alias(key) for key, value in fields.items())
        )

    rollup_keys = F.array(
        build_key("condition", region, condition),
        build_key("region", region),
        build_key("nation"),
    )
    group_cols = ["level", "census_region", "condition_name"]
    totals = aggregate_with_facility_count(
        regional_df.select(
            F.inline(rollup_keys), "facility_id", "risk_tier", RATIO, PENALTY
        ),
        group_cols,
        row_count=F.count("*"),
        high_rows=_high_risk_count(),
        ratios=F.sum(RATIO),
        cents=F.sum(exact.to_cents(PENALTY)),
    )
    return totals.select(
        *group_cols,
        "row_count",
        "facility_count",
        "high_rows",
        (F.col("ratios") / F.col("row_count")).alias("avg_ratio"),
        (F.col("cents") / 100).alias("total_penalty"),
    )


def excess_readmissions(clean: DataFrame) -> DataFrame:
    """Estimate readmissions in excess of the expected number, per state and condition.

    Rates are weighted by discharges. In `net_excess`, facilities below the expected rate offset
    those above it; `avoidable` is the reduction if no facility exceeded its expected rate.
    """
    excess = F.col(DISCHARGES) * (F.col(PREDICTED) - F.col(EXPECTED)) / 100
    return (
        clean.filter(
            (F.col(DISCHARGES) > 0) & (F.col(PREDICTED) >= 0) & (F.col(EXPECTED) > 0)
        )
        .groupBy("state", "condition_name")
        .agg(
            F.sum(DISCHARGES).alias("discharges"),
            F.sum(excess).alias("net_excess"),
            F.sum(F.greatest(excess, F.lit(0.0))).alias("avoidable"),
        )
    )


def rule_coverage(fact: DataFrame, rules: Sequence[ActionRule]) -> DataFrame:
    """Aggregate rows, facilities and penalties by first matching rule. Unused rules get zeros."""
    matched_rule = risk.first_matching_rule(
        F.col("risk_tier"), F.col("condition_name"), rules, "rule_no"
    )
    rule_totals = fact.groupBy(matched_rule.alias("rule_no")).agg(
        F.count("*").alias("decided_rows"),
        F.count_distinct("facility_id").alias("facility_count"),
        _high_risk_count(),
        exact.sum_amounts(PENALTY).alias("total_penalty"),
    )
    rules_df = create_local_dataframe(
        fact.sparkSession, rules, INPUT_TABLES["action_rules"]
    )
    return (
        rules_df.select("rule_no", "action_text")
        .join(rule_totals, "rule_no", "left")
        .fillna(0)
    )
