"""Outlier-resistant state benchmarks, computed by iterative sigma clipping."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import measure_size
from careratio.schemas import RATIO
from careratio.sources.scratch import checkpoint

_GROUP_KEYS = ["state", "measure_name"]

# Bounds are inclusive; this stops floating-point error from clipping a ratio exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-10

# Ratios are scaled by the nearest power of 2**200 before squaring, to avoid overflow and
# underflow.
_BAND_BITS = 200
_LOWEST_BAND = -5.0


def robust_benchmarks(clean: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the mean ratio per state and measure before and after clipping to convergence.

    Each pass removes ratios more than `num_stddevs` sample standard deviations from the mean of the
    remaining ones. These always form an interval, so the only state between passes is two bounds
    per unconverged group, and each pass aggregates ratio counts instead of individual rows.
    """
    ratio_counts = checkpoint(
        clean.dropna(subset=_GROUP_KEYS).groupBy(*_GROUP_KEYS, RATIO).count()
    )
    inliers, pass_stats = ratio_counts, []
    for iteration in count():
        group_stats = checkpoint(
            _describe(inliers, num_stddevs).withColumn("pass", F.lit(iteration))
        )
        pass_stats.append(group_stats)
        has_outliers = (F.col("least") < F.col("low")) | (
            F.col("greatest") > F.col("high")
        )
        bounds = measure_size(
            group_stats.filter(has_outliers).select(*_GROUP_KEYS, "low", "high")
        )
        if bounds.size_bytes == 0:
            break
        inliers = join_lookup(ratio_counts, bounds, _GROUP_KEYS, "inner").filter(
            F.col(RATIO).between(F.col("low"), F.col("high"))
        )
    return (
        reduce(DataFrame.union, pass_stats)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.max("size").alias("row_count"),
            F.min_by("mean", "pass").alias("plain_avg"),
            F.min("size").alias("kept_count"),
            F.max_by("mean", "pass").alias("robust_avg"),
            F.max("least").alias("min_kept"),
            F.min("greatest").alias("max_kept"),
            F.max("pass").cast("bigint").alias("pass_count"),
        )
    )


def _describe(ratio_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's size, mean, min, max and clipping bounds for one pass."""
    # Spark's numerically stable variance does not support weights, so compute partial statistics
    # for ratios with the same frequency, then merge those few partial results.
    band = F.coalesce(F.rint(F.log2(F.abs(RATIO)) / _BAND_BITS), F.lit(_LOWEST_BAND))
    scaled_ratio = F.col(RATIO) / F.col("unit")
    partial_stats = (
        ratio_counts.withColumn("unit", F.pow(2.0, band * _BAND_BITS))
        .groupBy(*_GROUP_KEYS, "count", "unit")
        .agg(
            F.sum("count").alias("size"),
            F.avg(scaled_ratio).alias("part_mean"),
            F.var_pop(scaled_ratio).alias("part_variance"),
            F.min(RATIO).alias("least"),
            F.max(RATIO).alias("greatest"),
        )
    )
    window = Window.partitionBy(*_GROUP_KEYS)
    size = F.col("size")
    pooled_mean = F.col("centre")
    max_unit = F.col("top_unit")
    scale_factor = F.col("unit") / max_unit
    partial_mean = F.col("part_mean") * scale_factor
    pooled_df = partial_stats.withColumn(
        "top_unit", F.max("unit").over(window)
    ).withColumn(
        "centre", F.sum(size * partial_mean).over(window) / F.sum(size).over(window)
    )
    sum_of_squares = F.sum(
        size
        * (F.col("part_variance") * scale_factor**2 + (partial_mean - pooled_mean) ** 2)
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.sum(size) - 1))
    min_ratio = F.min("least")
    max_ratio = F.max("greatest")
    margin = F.when(
        (min_ratio < max_ratio) & (stddev > 0),
        stddev * (num_stddevs * _TOLERANCE_FACTOR),
    )
    return pooled_df.groupBy(*_GROUP_KEYS, pooled_mean, max_unit).agg(
        F.sum(size).alias("size"),
        (pooled_mean * max_unit).alias("mean"),
        min_ratio.alias("least"),
        max_ratio.alias("greatest"),
        F.greatest(min_ratio, (pooled_mean - margin) * max_unit).alias("low"),
        F.least(max_ratio, (pooled_mean + margin) * max_unit).alias("high"),
    )
