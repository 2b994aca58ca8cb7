"""Exact summary statistics for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task. This module builds a
distributed histogram instead and derives quantiles from its cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.functions import exact, totals
from careratio.operators.joins import join_lookup
from careratio.operators.running import sum_before, with_running_aggregates
from careratio.operators.sizing import checkpoint_and_measure

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def compute_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `value_count` and the `STATISTICS` of the non-null values in each group.

    Use `round_statistic` to extract each statistic. Grouping columns must not be null. `std_value`
    is the sample standard deviation, and quartiles use linear interpolation.
    """
    value = F.col(value_col)
    mean = totals.mean(value_col, "count")
    histogram = checkpoint_and_measure(
        df.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("count")),
        group_cols,
    )
    # Scale by a power of two to keep the squares from overflowing without losing precision.
    exponent = F.ceil(F.log2(F.greatest(F.max(F.abs(value)), F.lit(1.0))))
    group_stats_df = histogram.frame.groupBy(*group_cols).agg(
        F.sum("count").alias("value_count"),
        _to_units_struct(mean.quotient()).alias("mean_value"),
        F.pow(2.0, -exponent).alias("scale"),
    )
    cumulative_df = with_running_aggregates(
        histogram, value, before=sum_before("count")
    )
    joined_df = join_lookup(
        cumulative_df, histogram.bounding_summary(group_stats_df), group_cols
    )

    n_minus_one = F.col("value_count") - 1
    scale = F.col("scale")
    deviation = _scaled_units(value, scale) - _scaled_units(
        F.col("mean_value.estimate"), scale
    )
    scaled_std = F.sqrt(
        F.try_divide(F.sum(deviation * deviation * F.col("count")), n_minus_one)
    )
    std = exact.Quotient(
        scaled_std / scale, estimate=scaled_std / exact.UNITS_PER_ONE / scale
    )
    return joined_df.groupBy(*group_cols, "value_count", "mean_value", scale).agg(
        _to_units_struct(std).alias("std_value"),
        _to_units_struct(exact.to_exact_decimal(F.min(value))).alias("min_value"),
        *(
            _to_units_struct(_interpolate_at(value, n_minus_one * quantile)).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        _to_units_struct(exact.to_exact_decimal(F.max(value))).alias("max_value"),
    )


def round_statistic(statistic: str, digits: int) -> Column:
    """Round a statistic from `compute_statistics` using half-even rounding."""
    units = F.col(f"{statistic}.units")
    estimate = F.col(f"{statistic}.estimate")
    return exact.Quotient(units, factor=exact.UNIT, estimate=estimate).half_even(digits)


def _to_units_struct(quotient: exact.Quotient) -> Column:
    return F.struct(
        quotient.numerator.alias("units"), quotient.estimate.alias("estimate")
    )


def _scaled_units(value: Column, scale: Column) -> Column:
    large_value_units = value * scale * exact.UNITS_PER_ONE
    return F.when(
        F.abs(value) < totals.LARGE_VALUE_THRESHOLD, exact.to_units(value) * scale
    ).otherwise(large_value_units)


def _interpolate_at(value: Column, position: Column) -> exact.Quotient:
    """Return an aggregate that linearly interpolates the sorted values at `position`."""
    lower, upper = (
        F.max(F.when(F.col("before") <= index, value))
        for index in (F.floor(position), F.ceil(position))
    )
    fraction = position - F.floor(position)
    units = (
        exact.to_units(lower)
        + (exact.to_units(upper) - exact.to_units(lower)) * fraction
    )
    return exact.Quotient(units, estimate=lower * (1 - fraction) + upper * fraction)
