"""Checkpointed execution of pipeline stages, so that an interrupted run can be resumed.

Each stage attempt writes to its own directory and is only committed once its completion marker
exists. Nothing is overwritten or deleted, and atomic renames are not required.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.sources import files
from careratio.sources.literals import create_local_dataframe

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED, _ORIGIN = "_FINISHED", "_ORIGIN"
_REPORT_SCHEMA = {
    "position": "int",
    "stage": "string",
    "rows_in": "long",
    "rows_out": "long",
    "path": "string",
}


def run_stages(
    source_df: DataFrame, stages: Sequence[Stage], folder: str, target: str
) -> DataFrame:
    """Run the stages not yet checkpointed in `target`, each on the previous stage's saved output.

    `source_df` must be read directly from files, and `folder` is passed to every stage. Returns one
    row per stage with `position`, `stage` (its name), `rows_in`, `rows_out` and the output `path`.
    Raises ValueError if `target` holds a run with different source files or stage names. Changes
    to a stage's logic are not detected and require a new target.
    """
    spark = source_df.sparkSession
    _claim_output_dir(
        spark, target, _run_fingerprint(source_df, [name for name, _ in stages])
    )
    df = source_df
    row_count = source_df.count()
    report = []
    for position, (name, transform) in enumerate(stages, 1):
        compute = partial(transform, spark, df, folder)
        path = _get_or_create_checkpoint(spark, f"{target}/{position}-{name}", compute)
        df = spark.read.parquet(path)
        input_count = row_count
        row_count = df.count()
        report.append((position, name, input_count, row_count, path))
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def _run_fingerprint(source_df: DataFrame, stage_names: Sequence[str]) -> str:
    """Hash the stage names and the path, size and modification time of each file that has rows."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    hashes_df = source_df.select(F.xxhash64(*metadata_cols).alias("hash")).distinct()
    return hashes_df.agg(
        F.hex(F.xxhash64(F.bit_xor("hash"), *map(F.lit, stage_names)))
    ).first()[0]


def _claim_output_dir(spark: SparkSession, target: str, fingerprint: str) -> None:
    if not files.exists(spark, f"{target}/{_ORIGIN}-{fingerprint}"):
        if files.glob(spark, f"{target}/{_ORIGIN}-*"):
            raise ValueError(f"{target} holds a run over other documents or stages")
        files.touch(spark, f"{target}/{_ORIGIN}-{fingerprint}")


def _get_or_create_checkpoint(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a completed attempt in `stage_dir`, writing one if none exists."""
    marker_glob = f"{stage_dir}/attempt-*/{_FINISHED}"
    if not files.glob(spark, marker_glob):
        path = f"{stage_dir}/attempt-{uuid.uuid4().hex[:12]}"
        compute().write.parquet(path)
        files.touch(spark, f"{path}/{_FINISHED}")
    return min(files.glob(spark, marker_glob)).removesuffix(f"/{_FINISHED}")
