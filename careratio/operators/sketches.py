"""Approximate aggregates from small, mergeable sketches, for when exact ones are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, RiskPolicy
from careratio.functions import cells
from careratio.operators.profiling import unpivot_ratio_and_rates
from careratio.schemas import RATIO

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_LOG_REGISTERS = 15

# Percentile ranks use 2**8 equal-frequency buckets, each 0.4 percentile points wide.
_LOG_BANDS = 8


def rate_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of the ratio and both rates for each raw measure code."""
    values = unpivot_ratio_and_rates(
        raw.filter(~cells.is_missing("measure_name")), ["measure_name"]
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = values.groupBy("measure_name", "column_name").agg(
        F.count("value").alias("value_count"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return quantiles.select(
        "*", F.posexplode("quantiles").alias("at", "quantile_value")
    ).select(
        "measure_name",
        "column_name",
        F.get(F.lit(list(percentiles)), "at").cast("bigint").alias("percent_point"),
        "value_count",
        "quantile_value",
    )


def penalized_facility_counts(
    clean: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count penalized rows and estimate their distinct facilities, by state and fiscal year.

    Total rows have a null state or year. They merge the per-group sketches, so they do not
    double-count facilities or need a second pass.
    """
    sketch = F.hll_sketch_agg("facility_id", _LOG_REGISTERS)
    group_sketches = (
        clean.filter(F.col(RATIO) > policy.benchmark)
        .dropna(subset=["facility_id", "state"])
        .groupBy("state", "fiscal_year")
        .agg(F.count("*").alias("rows"), sketch.alias("ids"))
    )
    return group_sketches.cube("state", "fiscal_year").agg(
        F.sum("rows").alias("penalized_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("facility_estimate"),
    )


def national_percentile(clean: DataFrame) -> DataFrame:
    """Estimate each ratio's percentile rank (0-100) within its condition, to about half a point.

    The rows are neither sorted nor shuffled: each ratio is looked up in the broadcast bucket
    boundaries for its condition.
    """
    num_buckets = 2**_LOG_BANDS
    df = clean.filter(F.col("condition_name").isNotNull())
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    # Safe to broadcast: one short array per condition name, from the size-checked settings.
    boundaries = df.groupBy("condition_name").agg(
        F.percentile_approx(RATIO, probabilities, QUANTILE_ACCURACY).alias("cuts")
    )
    bucketed = df.join(F.broadcast(boundaries), "condition_name").withColumn(
        "band", F.lit(0)
    )
    # Binary search, unrolled so that it stays in whole-stage codegen.
    for power in reversed(range(_LOG_BANDS)):
        probe = F.col("band") + 2**power
        at_or_above_boundary = F.element_at("cuts", probe) <= F.col(RATIO)
        bucketed = bucketed.withColumn(
            "band", F.when(at_or_above_boundary, probe).otherwise(F.col("band"))
        )
    percentile = (F.col("band") + 0.5) * (100 / num_buckets)
    return bucketed.select(
        "facility_id", "condition_name", RATIO, percentile.alias("national_percentile")
    )
