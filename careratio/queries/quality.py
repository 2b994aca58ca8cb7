"""Data quality checks for the raw release and landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import Settings
from careratio.operators import quality
from careratio.plans import audits
from careratio.sources import landed
from careratio.sources.folder import DataFolder
from careratio.sources.scratch import checkpoint, make_unique_path


def _build_settings(data: DataFolder) -> Settings:
    return Settings(states=data.states, conditions=data.conditions)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks, save the report, and return its totals and overall status."""
    data = DataFolder(spark, data_dir)
    return audits.save_quality_report(
        data.raw, make_unique_path(spark, "quality"), _build_settings(data)
    )


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and issue count for each of the seven checks."""
    data = DataFolder(spark, data_dir)
    findings = quality.compute_findings(data.raw, _build_settings(data))
    return quality.summarize_findings(findings).select(F.inline("checks"))


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column. A column fails if more than 5% are missing."""
    return quality.check_missing_values(DataFolder(spark, data_dir).raw)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, flag those with conflicting rows, and save five examples."""
    raw_df = DataFolder(spark, data_dir).raw
    return audits.report_duplicates(raw_df, make_unique_path(spark, "duplicates"))


def check_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct state value with its row count and validity."""
    data = DataFolder(spark, data_dir)
    return quality.check_state_codes(data.raw, Settings(states=data.states))


def check_ratio_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all ratios are between 0 and 5, and save the out-of-range rows."""
    return audits.report_ratio_range(
        DataFolder(spark, data_dir).raw, make_unique_path(spark, "range")
    )


def out_of_range_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility name, state and ratio of each row that fails the range check."""
    return quality.out_of_range_rows(DataFolder(spark, data_dir).raw)


def check_ratio_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratios that are inconsistent with their predicted and expected rates, per measure."""
    return quality.check_ratio_consistency(DataFolder(spark, data_dir).raw)


def check_measure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected measure codes to find missing or unexpected ones."""
    data = DataFolder(spark, data_dir)
    return quality.check_measure_codes(data.raw, Settings(conditions=data.conditions))


def check_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all facility IDs are numeric, and report their count and range."""
    return quality.check_facility_ids(DataFolder(spark, data_dir).raw)


def check_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that discharge counts are non-negative, and report their range and mean."""
    return quality.check_discharges(DataFolder(spark, data_dir).raw)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the release into accepted and quarantined rows, and return the latter with reasons."""
    data = DataFolder(spark, data_dir)
    return audits.quarantine(
        data.raw, make_unique_path(spark, "quarantine"), _build_settings(data)
    )


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks on each landed file separately and report its overall status."""
    data = DataFolder(spark, data_dir)
    records_df = checkpoint(
        landed.get_accepted_records(landed.parse_files(data.landed_files))
    )
    metrics_df = quality.compute_quality_metrics(
        records_df, _build_settings(data), per=["file_id"]
    )
    return metrics_df.select("file_id", *quality.SUMMARY_COLUMNS)
