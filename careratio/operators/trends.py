"""Facility trends across releases. Rows are deduplicated first, so windows have one row per year."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from careratio.config import CURRENT_FISCAL_YEAR, DEFAULT_POLICY, RiskPolicy
from careratio.functions import exact, risk
from careratio.operators.cleaning import clean
from careratio.schemas import KEY_COLUMNS, RATIO

# Maximum number of fiscal years to aggregate in wide format.
_WIDE_YEARS = 24


def _yearly_window() -> WindowSpec:
    return Window.partitionBy(*KEY_COLUMNS).orderBy("fiscal_year")


def union_releases(
    history_df: DataFrame, raw_df: DataFrame, year: int = CURRENT_FISCAL_YEAR
) -> DataFrame:
    """Union the archived releases with the current release, tagged with fiscal year `year`."""
    return history_df.unionByName(raw_df.withColumn("fiscal_year", F.lit(year)))


def yearly_ratios(releases_df: DataFrame) -> DataFrame:
    """Deduplicate to one ratio per facility, measure and fiscal year, keeping the maximum."""
    cleaned_df = clean(releases_df, carry=["fiscal_year"]).dropna(subset=KEY_COLUMNS)
    years = [
        year
        for (year,) in releases_df.select("fiscal_year")
        .distinct()
        .take(_WIDE_YEARS + 1)
    ]
    if not 0 < len(years) <= _WIDE_YEARS:
        return cleaned_df.groupBy(*KEY_COLUMNS, "fiscal_year").agg(
            F.max(RATIO).alias(RATIO)
        )

    # Pivoting on year shuffles by key only, so downstream windows need no additional shuffle.
    max_ratios = [
        F.max(F.when(F.col("fiscal_year") == year, F.col(RATIO))) for year in years
    ]
    wide_df = cleaned_df.groupBy(*KEY_COLUMNS).agg(
        F.map_from_arrays(F.lit(years), F.array(*max_ratios)).alias("years")
    )
    return wide_df.select(
        *KEY_COLUMNS, F.explode("years").alias("fiscal_year", RATIO)
    ).dropna(subset=[RATIO])


def ratio_trend(yearly_df: DataFrame) -> DataFrame:
    """Add each ratio's change since the last scored year and its three-year rolling average."""
    rolling_window = _yearly_window().rangeBetween(-2, Window.currentRow)
    rolling_mean = exact.Quotient(
        F.sum(exact.to_units(RATIO)).over(rolling_window),
        F.count(RATIO).over(rolling_window),
        exact.UNIT,
    )
    return yearly_df.withColumns(
        {
            "previous_year": F.lag("fiscal_year").over(_yearly_window()),
            "previous_ratio": F.lag(RATIO).over(_yearly_window()),
        }
    ).withColumns(
        {
            "ratio_change": exact.difference(RATIO, "previous_ratio").half_even(4),
            "three_year_avg": rolling_mean.unrounded(),
        }
    )


def tier_transitions(
    yearly_df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute counts and shares of risk tier transitions between consecutive years, per measure."""
    tier = risk.risk_tier(F.col(RATIO), policy)
    is_consecutive = (
        F.lag("fiscal_year").over(_yearly_window()) == F.col("fiscal_year") - 1
    )
    transitions_df = yearly_df.select(
        "measure_name",
        F.when(is_consecutive, F.lag(tier).over(_yearly_window())).alias("from_tier"),
        tier.alias("to_tier"),
    ).dropna()
    from_tier_total = F.sum("move_count").over(
        Window.partitionBy("measure_name", "from_tier")
    )
    return (
        transitions_df.groupBy(*transitions_df.columns)
        .agg(F.count("*").alias("move_count"))
        .withColumn("move_share", F.col("move_count") / from_tier_total)
    )


def penalty_streaks(
    yearly_df: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    min_years: int = 3,
    current_year: int = CURRENT_FISCAL_YEAR,
) -> DataFrame:
    """Find streaks of at least `min_years` consecutive penalized years per facility and measure."""
    # Gaps and islands: year minus row number is constant within a streak, so it identifies it.
    streak_id = F.col("fiscal_year") - F.row_number().over(_yearly_window())
    return (
        yearly_df.filter(F.col(RATIO) > policy.benchmark)
        .withColumn("run", streak_id)
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.count("*").alias("year_count"),
            F.max(RATIO).alias("worst_ratio"),
            (F.max("fiscal_year") == current_year).alias("is_current"),
        )
        .filter(F.col("year_count") >= min_years)
        .drop("run")
    )
