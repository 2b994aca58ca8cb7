"""Consolidate the release, landed files and correction feed into one current fact table."""

from pyspark.sql import DataFrame

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.operators import corrections
from careratio.operators.cleaning import clean
from careratio.operators.features import features
from careratio.plans.together import run_concurrently
from careratio.schemas import FACT
from careratio.sources import landed
from careratio.sources.batches import replace_table
from careratio.sources.folder import ensure_min_partitions
from careratio.sources.scratch import staging_dir, overwrite_table
from careratio.sources.warehouse import FACT_TABLE

REJECTED_RECORDS = "rejected_records"
UNUSABLE_CORRECTIONS = "unusable_corrections"

# Identify the landed file record or correction a row came from. All null for release rows.
PROVENANCE_COLUMNS = ("file_name", "record_no", "correction_id")


def consolidate(
    raw_df: DataFrame,
    files_df: DataFrame,
    feed_df: DataFrame,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the fact table under `target` from all three sources, and return it.

    Redelivered files are deduplicated. Corrections are applied to both release and landed rows
    before benchmarks, ranks and penalties are computed. Invalid input is written alongside the
    table with its rejection reason. The previous table remains active until the new one is
    verified.
    """
    spark = raw_df.sparkSession
    with staging_dir(spark) as staging_path:
        parsed_df = landed.parse_files(
            landed.deduplicate_files(files_df), carry=["file_name"]
        )
        parsed_df = overwrite_table(parsed_df, f"{staging_path}/records")
        combined_df = clean(
            ensure_min_partitions(raw_df), settings.conditions
        ).unionByName(
            clean(
                landed.get_accepted_records(parsed_df),
                settings.conditions,
                PROVENANCE_COLUMNS[:2],
            ),
            allowMissingColumns=True,
        )

        def apply_corrections() -> DataFrame:
            base_df = corrections.init_corrected_table(combined_df)
            merged_df = corrections.merge(
                base_df,
                corrections.parse_valid_corrections(feed_df, settings.conditions),
            )
            return overwrite_table(
                corrections.get_active_rows(merged_df), f"{staging_path}/rows"
            )

        corrected_df, *_ = run_concurrently(
            spark,
            apply_corrections,
            lambda: replace_table(
                landed.rejected(parsed_df), f"{target}/{REJECTED_RECORDS}"
            ),
            lambda: replace_table(
                corrections.get_invalid_corrections(feed_df),
                f"{target}/{UNUSABLE_CORRECTIONS}",
            ),
        )
        fact_df = features(
            corrected_df, settings.policy, carry=PROVENANCE_COLUMNS
        ).select(*FACT, *PROVENANCE_COLUMNS)
        return replace_table(
            fact_df, f"{target}/{FACT_TABLE}", expected_rows=corrected_df.count()
        )
