"""Exploratory profiling of a raw release: shape, types, distributions and extremes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, TIERS, RiskPolicy
from careratio.functions import cells, risk, totals
from careratio.operators import statistics
from careratio.operators.top import asc_nulls_last, top_n_ranked, top_n_by
from careratio.schemas import EXPECTED, PREDICTED, RATIO
from careratio.sources.literals import create_local_dataframe

RATIO_AND_RATES = (RATIO, PREDICTED, EXPECTED)

_LABEL_COLUMNS = ("facility_name", "state", "measure_name")


def value_counts(df: DataFrame, column: str, domain: Sequence[str] = ()) -> DataFrame:
    """Count rows per non-null value of a string column. Absent `domain` values get a count of 0."""
    observed = df.select(column, F.lit(1).alias("weight")).filter(
        F.col(column).isNotNull()
    )
    domain_values = create_local_dataframe(
        df.sparkSession, zip(domain), {column: "string"}
    )
    combined = observed.unionByName(domain_values, allowMissingColumns=True)
    return combined.groupBy(column).agg(F.count("weight").alias("row_count"))


def _cell_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and raw value, so later steps parse each distinct value only once."""
    return (
        raw.unpivot([], list(columns), "column_name", "cell")
        .groupBy("column_name", cells.text("cell").alias("cell"))
        .agg(F.count("*").alias("row_count"))
    )


def unpivot_ratio_and_rates(raw: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the ratio and both rates to (column_name, value); non-numeric values become null."""
    parsed = raw.withColumns({name: cells.number(name) for name in RATIO_AND_RATES})
    return parsed.unpivot(list(id_cols), list(RATIO_AND_RATES), "column_name", "value")


def _include_all_columns(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = create_local_dataframe(
        column_stats.sparkSession, zip(columns), {"column_name": "string"}
    )
    return names.join(column_stats, "column_name", "left")


def eda_summary(raw: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Summarize shape, distinct labels, ratios, measures and tiers as (section, item, value)."""
    ratio = F.col(RATIO)
    above_count = F.count_if(ratio > policy.benchmark)
    scored_count = F.count(ratio)
    ratio_stats = _aggregate_summary_entries(
        raw.select(cells.number(RATIO).alias(RATIO)),
        {
            ("shape", "rows"): F.count("*"),
            ("shape", "columns"): F.lit(len(raw.columns)),
            ("ratio", "above"): above_count,
            ("ratio", "at_or_below"): scored_count - above_count,
            ("ratio", "pct_above"): totals.count_percentage(
                above_count, scored_count
            ).half_even(1),
            **{
                ("tier", tier): F.count_if(risk.risk_tier(ratio, policy) == tier)
                for tier in TIERS
            },
        },
    )
    labels = raw.select(*(cells.text(name).alias(name) for name in _LABEL_COLUMNS))
    distinct_counts = _aggregate_summary_entries(
        labels, {("distinct", name): F.count_distinct(name) for name in _LABEL_COLUMNS}
    )
    measure_counts = value_counts(labels, "measure_name").select(
        F.lit("measure"), "measure_name", F.col("row_count").cast("double")
    )
    return reduce(DataFrame.union, (ratio_stats, distinct_counts, measure_counts))


def _aggregate_summary_entries(
    df: DataFrame, aggregates: dict[tuple[str, str], Column]
) -> DataFrame:
    entries = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(item).alias("item"),
            aggregate.cast("double").alias("value"),
        )
        for (section, item), aggregate in aggregates.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def column_types(raw: DataFrame) -> DataFrame:
    """Count each column's values and infer the narrowest type that fits all of them.

    Integer columns with missing values are `float`, matching tools without nullable integers.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")))

    counts = (
        _cell_counts(raw, raw.columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(F.col("cell").isNotNull()).alias("filled_count"),
            count_rows_where(cells.is_number("cell")).alias("number_count"),
            count_rows_where(cells.is_integer("cell")).alias("integer_count"),
            F.count("cell").alias("distinct_count"),
        )
    )
    all_integers = (F.col("row_count") > 0) & (
        F.col("integer_count") == F.col("row_count")
    )
    inferred_type = (
        F.when(F.col("number_count") < F.col("filled_count"), "text")
        .when(all_integers, "integer")
        .otherwise("float")
    )
    return (
        _include_all_columns(counts, raw.columns)
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
    )


def describe_ratio_and_rates(raw: DataFrame) -> DataFrame:
    """Compute exact statistics, rounded to four decimals for the ratio and three for both rates."""
    summary = statistics.compute_statistics(
        unpivot_ratio_and_rates(raw), ["column_name"], "value"
    )
    return _include_all_columns(summary, RATIO_AND_RATES).select(
        "column_name",
        F.zeroifnull("value_count").alias("value_count"),
        *(
            F.when(F.col("column_name") == RATIO, statistics.round_statistic(name, 4))
            .otherwise(statistics.round_statistic(name, 3))
            .alias(name)
            for name in statistics.STATISTICS
        ),
    )


def _ratios_by(raw: DataFrame, group_col: str) -> DataFrame:
    return raw.filter(~cells.is_missing(group_col)).select(
        group_col, cells.number(RATIO).alias(RATIO)
    )


def ratio_by_measure(raw: DataFrame) -> DataFrame:
    """Compute the mean, exact median and count of the ratio for each raw measure code."""
    summary = statistics.compute_statistics(
        _ratios_by(raw, "measure_name"), ["measure_name"], RATIO
    )
    return summary.select(
        "measure_name",
        statistics.round_statistic("mean_value", 4).alias("avg_ratio"),
        statistics.round_statistic("median_value", 4).alias("median_ratio"),
        F.col("value_count").alias("ratio_count"),
    ).orderBy(F.desc("avg_ratio"))


def ratio_extremes(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows with the highest (`worst`) and lowest (`best`) ratios, with raw labels."""
    scored = raw.filter(cells.is_number(RATIO)).select(
        *(cells.text(name).alias(name) for name in _LABEL_COLUMNS),
        cells.number(RATIO).alias(RATIO),
    )

    def get_extremes(side: str, order: Column) -> DataFrame:
        ranked = top_n_ranked(scored, [order, *asc_nulls_last(*_LABEL_COLUMNS)], limit)
        return ranked.select(F.lit(side).alias("side"), "place", *scored.columns)

    return get_extremes("worst", F.desc(RATIO)).union(
        get_extremes("best", F.asc(RATIO))
    )


def top_states_by_ratio(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the states with the highest rounded mean ratio."""
    means = (
        _ratios_by(raw, "state")
        .groupBy("state")
        .agg(totals.mean(RATIO).half_even(4).alias("avg_ratio"))
    )
    return top_n_by(means, "avg_ratio", limit, ties=["state"])


def reporting_periods(raw: DataFrame) -> DataFrame:
    """List each distinct raw value in the two date columns, with its parsed date and row count."""
    return _cell_counts(raw, ("start_date", "end_date")).select(
        "column_name",
        F.col("cell").alias("raw_value"),
        cells.date("cell").alias("parsed_date"),
        "row_count",
    )
