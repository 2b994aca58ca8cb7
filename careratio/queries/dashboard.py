"""Dashboard panel queries for all logged requests."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators import dashboard, profiles
from careratio.plans import serving
from careratio.queries.release import Release
from careratio.sources.scratch import make_unique_path


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted filter options for state, condition and facility ID."""
    return dashboard.filter_options(Release(spark, data_dir).clean)


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the KPI cards for every possible filter selection as a serving table."""
    return serving.publish_kpi_cube(
        Release(spark, data_dir).rated, make_unique_path(spark, "kpi-cube")
    )


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPI cards for each request."""
    release = Release(spark, data_dir)
    return dashboard.cards_per_request(
        dashboard.kpi_cube(release.rated), release.requests
    )


def dashboard_condition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratio, penalty and facility count by condition for each requested selection."""
    release = Release(spark, data_dir)
    panel_df = dashboard.condition_breakdown_per_selection(release.rated)
    return dashboard.filter_requested_selections(panel_df, release.requests)


def dashboard_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by risk tier for each requested selection."""
    release = Release(spark, data_dir)
    panel_df = dashboard.tier_counts_per_selection(release.priced)
    return dashboard.filter_requested_selections(panel_df, release.requests)


def dashboard_high_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 riskiest HIGH-tier rows for each requested selection."""
    release = Release(spark, data_dir)
    panel_df = dashboard.high_risk_table_per_selection(release.advised)
    return dashboard.filter_requested_selections(panel_df, release.requests)


def dashboard_facility_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted card rows for each request that opened a facility."""
    release = Release(spark, data_dir)
    return dashboard.facility_cards(release.recommendations, release.requests)


def facility_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five profile rows for each facility that users searched for."""
    release = Release(spark, data_dir)
    searched_facilities_df = dashboard.searched_facilities(release.requests)
    return profiles.facility_profiles(release.advised_kpis, searched_facilities_df)
