"""Forecast the penalty probability per facility and measure for the next release."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careratio.config import CURRENT_FISCAL_YEAR, DEFAULT_POLICY, RiskPolicy
from careratio.functions.risk import clamp
from careratio.schemas import KEY_COLUMNS, RATIO
from careratio.sources.scratch import checkpoint


def forecast_penalties(
    yearly_df: DataFrame,
    year: int = CURRENT_FISCAL_YEAR,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the penalty probability in `year` for every key scored in the previous year.

    Fits a logistic regression on all pairs of consecutive years before `year`. If there are no
    such pairs, every probability defaults to 0.5.
    """
    examples_df = checkpoint(
        _build_examples(yearly_df.filter(F.col("fiscal_year") < year), policy)
    )
    examples_df = examples_df.withColumn("features", array_to_vector(F.col("features")))
    train_df = examples_df.filter(F.col("label").isNotNull())
    inference_df = examples_df.filter(F.col("fiscal_year") == year - 1)
    if train_df.isEmpty():
        scored_df, probability = inference_df, F.lit(0.5)
    else:
        scored_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(inference_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    last_ratio = F.col(RATIO).alias("last_ratio")
    return scored_df.select(
        *KEY_COLUMNS, last_ratio, probability.alias("penalty_probability")
    )


def _build_examples(yearly_df: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Build point-in-time features per key and year, labelled with the next year's outcome."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("fiscal_year")
    excess = (
        clamp(F.col(RATIO), policy.score_floor, policy.score_ceiling) - policy.benchmark
    )
    running_mean = F.avg(excess).over(window)
    # The third feature lets the model give the running mean more weight when it covers more years.
    features = F.array(excess, running_mean, running_mean / F.count("*").over(window))
    has_next_year = F.lead("fiscal_year").over(window) == F.col("fiscal_year") + 1
    label = F.when(has_next_year, F.lead(RATIO).over(window) > policy.benchmark).cast(
        "double"
    )
    return yearly_df.withColumns({"features": features, "label": label})


def with_outcome(
    forecast_df: DataFrame, clean: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the actual outcome from the target release as `was_penalized`; null for unscored keys."""
    penalized = (F.max(RATIO) > policy.benchmark).alias("was_penalized")
    return forecast_df.join(
        clean.groupBy(*KEY_COLUMNS).agg(penalized), list(KEY_COLUMNS), "left"
    )
