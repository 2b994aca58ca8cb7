"""Backfill archived releases into a single fact table partitioned by fiscal year."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.functions import cells
from careratio.operators.cleaning import clean
from careratio.operators.features import features
from careratio.schemas import FACT, RATIO, to_ddl
from careratio.sources import files
from careratio.sources.batches import verify_row_count

_YEAR = "fiscal_year"

# Stored in the partition directory, so overwriting a partition also removes its marker.
_VERIFIED_MARKER = "_VERIFIED"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the multi-year fact table."""
    return (
        spark.read.schema(f"{to_ddl(FACT)}, {_YEAR} int")
        .parquet(path)
        .select(_YEAR, *FACT)
    )


def loaded_years(spark: SparkSession, path: str) -> set[int]:
    """Return the fiscal years that have been loaded and verified."""
    marker_paths = files.glob(spark, f"{path}/{_YEAR}=*/{_VERIFIED_MARKER}")
    return {
        int(marker_path.split("/")[-2].partition("=")[2])
        for marker_path in marker_paths
    }


def backfill_releases(
    history_df: DataFrame,
    path: str,
    settings: Settings = DEFAULT_SETTINGS,
    reload_years: Collection[int] = (),
) -> list[int]:
    """Load years missing from `path`, plus `reload_years`, in one pass. Return the years loaded.

    Benchmarks, ranks and penalties are computed per year. Other partitions are left unchanged.
    """
    spark = history_df.sparkSession
    skipped_years = sorted(loaded_years(spark, path).difference(reload_years))
    pending_df = history_df.filter(~F.col(_YEAR).isin(skipped_years))
    expected_counts = dict(
        pending_df.groupBy(_YEAR).agg(F.count_if(cells.is_number(RATIO))).collect()
    )
    files.make_folder(spark, path)
    if not expected_counts:
        return []

    cleaned_df = clean(pending_df, settings.conditions, carry=[_YEAR])
    fact_df = features(cleaned_df, settings.policy, per=[_YEAR]).select(_YEAR, *FACT)
    writer = fact_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(_YEAR).parquet(path)
    # Dynamic overwrite only replaces partitions that receive rows, so write empty years explicitly.
    for year in (year for year, row_count in expected_counts.items() if row_count == 0):
        fact_df.drop(_YEAR).limit(0).write.mode("overwrite").parquet(
            f"{path}/{_YEAR}={year}"
        )

    written_df = read_archive(spark, path).filter(
        F.col(_YEAR).isin(list(expected_counts))
    )
    actual_counts = dict(written_df.groupBy(_YEAR).count().collect())
    for year, row_count in expected_counts.items():
        verify_row_count(f"Fiscal year {year}", row_count, actual_counts.get(year, 0))
        files.touch(spark, f"{path}/{_YEAR}={year}/{_VERIFIED_MARKER}")
    return sorted(expected_counts)
