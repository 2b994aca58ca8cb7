"""History queries: corrections to the current release and facility trends across releases."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators import corrections, drift, lineage, trends
from careratio.plans.merge import CorrectedRelease, record_ratio_versions
from careratio.queries.release import Release
from careratio.schemas import KEY_COLUMNS
from careratio.sources.folder import DataFolder
from careratio.sources.scratch import make_unique_path


def _load_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return trends.union_releases(data.history, data.raw)


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows to a table, merge in the correction feed, and return the result."""
    release = Release(spark, data_dir)
    table = CorrectedRelease(spark, make_unique_path(spark, "corrected")).load(
        release.spread_clean
    )
    return table.merge(release.corrections, release.conditions).read()


def unusable_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that a merge rejects, with the reason to report to the sender."""
    invalid_df = corrections.get_invalid_corrections(
        DataFolder(spark, data_dir).corrections
    )
    return invalid_df.select("correction_id", "change_type", *KEY_COLUMNS, "reason")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how corrections change each state's row count, HIGH-tier count and penalties."""
    release = Release(spark, data_dir)
    return corrections.correction_impact(
        release.scored, corrections.parse_valid_corrections(release.corrections)
    )


def ratio_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the audit history of corrected ratios, with the validity period of each version."""
    corrections_df = DataFolder(spark, data_dir).corrections
    return record_ratio_versions(
        corrections_df, make_unique_path(spark, "ratio-versions")
    )


def ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio by facility, measure and year, with its change and three-year mean."""
    return trends.ratio_trend(trends.yearly_ratios(_load_releases(spark, data_dir)))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk tier transitions between consecutive releases for each measure."""
    return trends.tier_transitions(
        trends.yearly_ratios(_load_releases(spark, data_dir))
    )


def penalty_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities penalized on the same measure in three or more consecutive releases."""
    return trends.penalty_streaks(trends.yearly_ratios(_load_releases(spark, data_dir)))


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and distribution drift between releases for each measure's values."""
    return drift.release_drift(
        _load_releases(spark, data_dir), DataFolder(spark, data_dir).conditions
    )


def facility_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each facility's historical IDs across name and ID changes."""
    return lineage.facility_lineage(_load_releases(spark, data_dir))
