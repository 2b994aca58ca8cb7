"""Queries that compute the six serving views directly from the raw release."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators import profiles, views
from careratio.queries.release import Release


def hospital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's rate vs. the national mean, penalty, risk score and improvement rate."""
    return Release(spark, data_dir).kpis


def hospital_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended action and priority for each scored row."""
    return Release(spark, data_dir).recommendations


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratio statistics, share penalized and total penalty by condition."""
    return views.national_summary(Release(spark, data_dir).priced)


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities, mean ratio, tier counts, exposure and rank of each state."""
    return views.state_scorecard(Release(spark, data_dir).penalties)


def high_risk_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HIGH-tier row with its ratio, penalty and rank within its state."""
    return views.high_risk_hospitals(Release(spark, data_dir).fact)


def hospital_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row with the KPIs and recommended action for its facility and measure."""
    return profiles.full_profile(Release(spark, data_dir).advised_kpis)
