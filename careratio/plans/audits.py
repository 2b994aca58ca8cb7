"""Write profiling and data quality reports for a raw release, and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.operators import profiling, quality
from careratio.plans.together import run_concurrently
from careratio.schemas import RAW
from careratio.sources.batches import replace_table
from careratio.sources.csv_files import write_and_read_csv, write_csv
from careratio.sources.release_csv import ACCEPTED, screen_release
from careratio.sources.scratch import checkpoint, staging_dir, overwrite_table

FINDINGS = "findings"

_log = logging.getLogger(__name__)


def save_profile(
    raw_df: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the CSV report at `path` with the release's data profile, and return it."""
    return write_and_read_csv(
        profiling.eda_summary(raw_df, settings.policy).hint("rebalance"), path
    )


def save_quality_report(
    raw_df: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the JSON quality report at `path`, and return its totals and verdict.

    The report lists each check's status, and the `findings` subdirectory holds the full metrics.
    The verdict is advisory and does not fail the pipeline.
    """
    findings_df = checkpoint(
        quality.compute_findings(raw_df, settings).hint("rebalance")
    )
    report_df = quality.summarize_findings(findings_df, settings)
    report_df.write.mode("overwrite").json(path)
    findings_df.write.json(f"{path}/{FINDINGS}")
    return raw_df.sparkSession.read.schema(report_df.schema).json(path).drop("checks")


def screen_source(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split a source CSV into the `raw` and `refused` tables, and return their union.

    A record with more fields than the header is rejected and stored with its raw text, because its
    values may be misaligned. Accepted records can be passed to `etl.load_rows`. A rerun replaces
    both tables.
    """
    is_accepted = F.col("status") == ACCEPTED
    with staging_dir(spark) as staging_path:
        screened_df = screen_release(spark, source, staging_path)
        raw_df, rejected_df = run_concurrently(
            spark,
            lambda: replace_table(
                screened_df.filter(is_accepted).drop("record_text"), f"{target}/raw"
            ),
            lambda: replace_table(
                screened_df.filter(~is_accepted).drop(*RAW), f"{target}/refused"
            ),
        )
    return raw_df.unionByName(rejected_df, allowMissingColumns=True)


def report_duplicates(raw_df: DataFrame, path: str) -> DataFrame:
    """Run the duplicate key check, and write a few example rows as CSV to `path`."""
    duplicates_df = checkpoint(quality.duplicate_rows(raw_df))
    write_csv(quality.duplicate_examples(duplicates_df), path)
    _log.info("Examples of repeated keys are in %s", path)
    return quality.check_duplicate_keys(duplicates_df)


def report_ratio_range(
    raw_df: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the ratio range check, and write all out-of-range rows as CSV to `path`."""
    write_csv(quality.out_of_range_rows(raw_df, settings), path)
    _log.info("Rows with a ratio out of range are in %s", path)
    return quality.check_ratio_range(raw_df, settings)


def quarantine(
    raw_df: DataFrame, target: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split a release into the `accepted` and `quarantined` tables, and return the latter.

    Source values are written unchanged, and a rerun overwrites both tables.
    """
    validated_df = quality.with_failure_reasons(raw_df, settings)
    is_valid = F.col("reasons") == ""
    _, quarantined_df = run_concurrently(
        raw_df.sparkSession,
        lambda: overwrite_table(
            validated_df.filter(is_valid).drop("reasons"), f"{target}/accepted"
        ),
        lambda: overwrite_table(
            validated_df.filter(~is_valid), f"{target}/quarantined"
        ),
    )
    return quarantined_df
