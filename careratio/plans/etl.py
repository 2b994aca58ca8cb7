"""ETL job that transforms a source CSV into cleaned rows, features and the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.operators import dimensions
from careratio.operators.cleaning import clean
from careratio.operators.features import features
from careratio.plans.together import run_concurrently
from careratio.sources.batches import LoadError
from careratio.sources.csv_files import write_csv
from careratio.sources.release_csv import read_release
from careratio.sources.scratch import staging_dir, write_intermediate_table
from careratio.sources.warehouse import FACT_TABLE, Warehouse

CLEAN_CSV = "clean_readmissions"
FEATURES_CSV = "readmission_features"
WAREHOUSE = "warehouse"

_log = logging.getLogger(__name__)


def load_release(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    database: str | None = None,
) -> Warehouse:
    """Load a release from the CSV file or directory `source`, replacing the outputs in `target`.

    A record with too many fields fails the load before anything is replaced.
    """
    with staging_dir(spark) as staging_path:
        return load_rows(
            read_release(spark, source, staging_path), target, settings, database
        )


def load_rows(
    raw_df: DataFrame,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    database: str | None = None,
) -> Warehouse:
    """Write a raw release's cleaned rows and features as CSV, then load and verify the warehouse.

    Cleaned rows are staged as Parquet, so the source text is parsed only once for all outputs. If
    the warehouse load fails, the CSV files and the previous fact table are preserved and a
    `LoadError` is raised.
    """
    spark = raw_df.sparkSession
    with staging_dir(spark) as staging_path:
        cleaned_df = write_intermediate_table(
            clean(raw_df, settings.conditions), f"{staging_path}/clean"
        )
        _, warehouse = run_concurrently(
            spark,
            lambda: write_csv(cleaned_df, f"{target}/{CLEAN_CSV}", bulk=True),
            lambda: _load_features(cleaned_df, target, settings, database),
        )
    return warehouse


def _load_features(
    cleaned_df: DataFrame, target: str, settings: Settings, database: str | None
) -> Warehouse:
    features_df = features(cleaned_df, settings.policy)
    _, warehouse = run_concurrently(
        cleaned_df.sparkSession,
        lambda: write_csv(features_df, f"{target}/{FEATURES_CSV}", bulk=True),
        lambda: _load_warehouse(cleaned_df, features_df, target, database),
    )
    return warehouse


def _load_warehouse(
    cleaned_df: DataFrame, features_df: DataFrame, target: str, database: str | None
) -> Warehouse:
    try:
        warehouse = open_warehouse(cleaned_df.sparkSession, target, database)
        row_count = cleaned_df.count()
        warehouse.replace(FACT_TABLE, features_df, row_count)
        load_dimensions(cleaned_df, warehouse)
    except Exception as error:
        raise LoadError(
            f"The load failed; the CSV files in {target} are complete"
        ) from error
    _log.info("Loaded %d rows into %s", row_count, FACT_TABLE)
    return warehouse


def open_warehouse(
    spark: SparkSession, target: str, database: str | None = None
) -> Warehouse:
    """Open the warehouse under `target`, creating its tables if needed."""
    return Warehouse(spark, f"{target}/{WAREHOUSE}", database).create_tables()


def load_dimensions(cleaned_df: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the hospital and condition dimensions from the cleaned rows."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("dim_hospital", dimensions.dim_hospital(cleaned_df)),
        lambda: warehouse.replace(
            "dim_condition", dimensions.dim_condition(cleaned_df)
        ),
    )
