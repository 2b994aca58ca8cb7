"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from careratio.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark sizes tasks by bytes and file count, so large, highly compressed files would produce a few
# skewed tasks.
_WORKING_FILE_ROWS = 100_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="careratio-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, or under the checkpoint directory by default."""
    parent = parent or f"{get_checkpoint_dir(spark)}/careratio"
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


def staging_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary staging directory under the checkpoint directory."""
    return files.temporary_folder(spark, f"{get_checkpoint_dir(spark)}/careratio")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def overwrite_table(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_intermediate_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table that only the current job reads, with stronger compression than its outputs."""
    return overwrite_table(
        df, path, compression="zstd", maxRecordsPerFile=_WORKING_FILE_ROWS
    )
