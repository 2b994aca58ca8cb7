"""Impute withheld ratios from the same facility's other measures."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, RiskPolicy
from careratio.functions.risk import clamp
from careratio.operators.cleaning import parse_cells
from careratio.schemas import KEY_COLUMNS, RATIO
from careratio.sources.scratch import checkpoint

# Facilities whose id is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def estimate_withheld(
    raw_df: DataFrame, measures: Sequence[str], policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Predict withheld ratios (kind `withheld`) and known ratios in the holdout set (kind `test`).

    A ridge regression with per-measure coefficients predicts the ratio from the facility's mean
    excess on its other measures. Features exclude the target row's own values to prevent leakage.
    """
    features_df = checkpoint(_build_facility_context(raw_df, measures, policy))
    features_df = features_df.withColumn("features", _feature_vector(sorted(measures)))
    is_holdout = F.col("facility_id") % HOLDOUT_MODULUS == 0
    has_label = F.col("known_ratio").isNotNull()
    train_df = features_df.filter(has_label & ~is_holdout)
    inference_df = features_df.filter(F.col("withheld") | (has_label & is_holdout))
    if train_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", F.lit(policy.benchmark))
    else:
        regression = LinearRegression(
            labelCol="known_ratio", regParam=1e-4, solver="normal"
        )
        scored_df = regression.fit(train_df).transform(inference_df)
    clamped_prediction = clamp(
        F.col("prediction"), policy.score_floor, policy.score_ceiling
    )
    return scored_df.select(
        *KEY_COLUMNS,
        F.when(has_label, "test").otherwise("withheld").alias("kind"),
        "known_ratio",
        clamped_prediction.alias("estimated_ratio"),
    )


def _build_facility_context(
    raw_df: DataFrame, measures: Sequence[str], policy: RiskPolicy
) -> DataFrame:
    """Return one row per key with the count and mean excess of its facility's other known ratios.

    Keys whose facility has no other known ratio are dropped.
    """
    in_range = F.col(RATIO).between(policy.score_floor, policy.score_ceiling)
    ratios_df = (
        parse_cells(raw_df)
        .filter(
            F.col("facility_id").isNotNull()
            & F.col("measure_name").isin(list(measures))
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.avg(F.when(in_range, F.col(RATIO))).alias("known_ratio"),
            (F.count(RATIO) == 0).alias("withheld"),
        )
    )
    window = Window.partitionBy("facility_id")
    excess = F.col("known_ratio") - policy.benchmark
    other_count = F.count(excess).over(window) - excess.isNotNull().cast("int")
    other_mean = F.try_divide(
        F.sum(excess).over(window) - F.zeroifnull(excess), other_count
    )
    return ratios_df.withColumns({"others": other_count, "level": other_mean}).filter(
        F.col("others") > 0
    )


def _feature_vector(measures: Sequence[str]) -> Column:
    """Build per-measure intercept and slope terms, plus shrinkage for means over few measures."""
    one_hot = [(F.col("measure_name") == name).cast("double") for name in measures]
    other_mean = F.col("level")
    return array_to_vector(
        F.array(
            *one_hot,
            *(flag * other_mean for flag in one_hot),
            other_mean / F.col("others"),
        )
    )
