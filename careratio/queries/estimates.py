"""Queries for approximate statistics, robust benchmarks and ML models."""

from pyspark.sql import DataFrame, SparkSession

from careratio.learning import forecast, peers, volume, withheld
from careratio.operators import cleaning, outliers, sketches, trends
from careratio.queries.release import Release
from careratio.sources.folder import DataFolder


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the ratio and both rates for each measure."""
    return sketches.rate_quantiles(DataFolder(spark, data_dir).raw)


def approx_facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of penalized facilities by state and release, and in total."""
    data = DataFolder(spark, data_dir)
    releases_df = trends.union_releases(data.history, data.raw)
    return sketches.penalized_facility_counts(
        cleaning.clean(releases_df, carry=["fiscal_year"])
    )


def approx_national_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the national percentile of each row's ratio within its condition."""
    return sketches.national_percentile(Release(spark, data_dir).clean)


def robust_state_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ratio by state and measure, excluding outliers."""
    return outliers.robust_benchmarks(Release(spark, data_dir).scored)


def penalty_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each key's current-year penalty probability from history and join the outcome."""
    release = Release(spark, data_dir)
    predictions_df = forecast.forecast_penalties(trends.yearly_ratios(release.history))
    return forecast.with_outcome(predictions_df, release.scored)


def facility_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into five peer groups by their ratios across conditions."""
    release = Release(spark, data_dir)
    return peers.cluster_peer_groups(release.scored, list(release.conditions))


def suppressed_ratio_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed ratios and predict a holdout set of known ratios for evaluation."""
    data = DataFolder(spark, data_dir)
    return withheld.estimate_withheld(data.raw, list(data.conditions))


def volume_outcome_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the relationship between case volume and the ratio for each condition."""
    return volume.fit_volume_outcome(Release(spark, data_dir).clean)
