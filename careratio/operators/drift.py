"""Distribution drift of numeric columns between consecutive releases."""

from collections.abc import Iterable
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.functions import cells
from careratio.operators.joins import join_lookup
from careratio.operators.running import sum_before, with_running_aggregates
from careratio.operators.sizing import checkpoint_and_measure
from careratio.schemas import NUMERIC_COLUMNS
from careratio.sources.literals import create_local_dataframe

_COMPARISON_KEYS = ["fiscal_year", "measure_name", "column_name"]
_SIDES = ("now", "then")


def release_drift(releases: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Compare each fiscal year with the previous available year, per measure and numeric column.

    `coverage` is the fraction of rows with a numeric value. `distance` is the two-sample
    Kolmogorov-Smirnov statistic: the maximum difference between the two years' empirical CDFs. It
    is computed exactly from cumulative value counts, so no task holds an entire distribution.
    """
    measures = list(measures)
    years = sorted(
        year for (year,) in releases.select("fiscal_year").distinct().collect()
    )
    year_pairs = list(pairwise(years))
    counts = checkpoint_and_measure(
        _count_values_per_comparison(releases, measures, year_pairs), _COMPARISON_KEYS
    )
    is_number = F.col("value").isNotNull()
    sample_sizes = counts.frame.groupBy(*_COMPARISON_KEYS).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.sum(F.col(side) * is_number.cast("int")).alias(f"{side}_numbers")
            for side in _SIDES
        ),
    )
    running_aggs = {
        f"{side}_below": sum_before(F.when(is_number, F.col(side))) for side in _SIDES
    }
    cumulative_counts = with_running_aggregates(counts, F.col("value"), **running_aggs)
    cdf_diff = F.abs(
        F.try_divide("now_below", "now_numbers")
        - F.try_divide("then_below", "then_numbers")
    )
    drift_stats = (
        join_lookup(
            cumulative_counts, counts.bounding_summary(sample_sizes), _COMPARISON_KEYS
        )
        .groupBy(*sample_sizes.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )
    expected_keys = (
        create_local_dataframe(
            releases.sparkSession,
            year_pairs,
            {"previous_year": "int", "fiscal_year": "int"},
        )
        .withColumn("measure_name", F.explode(F.lit(measures).cast("array<string>")))
        .withColumn("column_name", F.explode(F.lit(list(NUMERIC_COLUMNS))))
    )
    return expected_keys.join(drift_stats, _COMPARISON_KEYS, "left").select(
        *_COMPARISON_KEYS,
        "previous_year",
        F.zeroifnull("now_rows").alias("row_count"),
        F.try_divide("now_numbers", "now_rows").alias("coverage"),
        F.try_divide("then_numbers", "then_rows").alias("previous_coverage"),
        "distance",
    )


def _count_values_per_comparison(
    releases: DataFrame, measures: list[str], year_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Count current (`now`) and previous (`then`) rows per comparison and `value`, including null."""
    numeric_df = releases.filter(cells.is_in("measure_name", measures)).select(
        "fiscal_year",
        "measure_name",
        *(cells.number(name).alias(name) for name in NUMERIC_COLUMNS),
    )
    unpivoted_df = numeric_df.unpivot(
        _COMPARISON_KEYS[:2], list(NUMERIC_COLUMNS), "column_name", "value"
    )
    next_year_map = F.create_map(*map(F.lit, chain.from_iterable(year_pairs))).cast(
        "map<int, int>"
    )
    comparison_years = F.array(
        "fiscal_year", F.try_element_at(next_year_map, "fiscal_year")
    )
    value_counts = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .select(
            F.posexplode(comparison_years).alias("side", "fiscal_year"),
            *_COMPARISON_KEYS[1:],
            "value",
            "count",
        )
    )

    def count_rows(side: int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("count")).otherwise(0)).alias(
            _SIDES[side]
        )

    has_previous = F.col("fiscal_year").isin([year for _, year in year_pairs])
    return (
        value_counts.filter(has_previous)
        .groupBy(*_COMPARISON_KEYS, "value")
        .agg(count_rows(0), count_rows(1))
    )
