"""Data profiling queries for the raw release."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators import profiling
from careratio.plans import audits
from careratio.sources.folder import DataFolder
from careratio.sources.scratch import make_unique_path


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the data profile: shape, distinct labels, and row counts by ratio, measure and tier."""
    return audits.save_profile(
        DataFolder(spark, data_dir).raw, make_unique_path(spark, "profile")
    )


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and distinct count of each column."""
    return profiling.column_types(DataFolder(spark, data_dir).raw)


def describe_ratio_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles of the ratio and both rates."""
    return profiling.describe_ratio_and_rates(DataFolder(spark, data_dir).raw)


def ratio_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and count of the ratio for each measure code."""
    return profiling.ratio_by_measure(DataFolder(spark, data_dir).raw)


def ratio_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 worst and 10 best rows by ratio, with facility names."""
    return profiling.ratio_extremes(DataFolder(spark, data_dir).raw)


def top_states_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 states with the highest mean ratio."""
    return profiling.top_states_by_ratio(DataFolder(spark, data_dir).raw)


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw date strings used for the reporting period."""
    return profiling.reporting_periods(DataFolder(spark, data_dir).raw)
