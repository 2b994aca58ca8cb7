"""Streaming ingestion and cleaning of landed CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import MEASURE_CONDITIONS
from careratio.operators.cleaning import clean
from careratio.schemas import CLEAN, to_ddl
from careratio.sources import landed
from careratio.sources.batches import AppendTable
from careratio.sources.scratch import checkpoint
from careratio.streaming.job import StreamJob, create_batch_writer, deduplicate_events


def quarantine_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table of rejected records and files. Rejected files have `record_no` 0."""
    schema = "file_name string, record_no bigint, reason string, record string"
    return AppendTable(spark, f"{target}/quarantine", schema)


def clean_landed_files(
    landed_files: DataFrame,
    target: str,
    conditions: Mapping[str, str] = MEASURE_CONDITIONS,
) -> StreamJob:
    """Append each file's cleaned rows to a table, deduplicating files by name and content."""
    spark = landed_files.sparkSession
    schema = f"file_name string, record_no bigint, {to_ddl(CLEAN)}"
    table = AppendTable(spark, f"{target}/table", schema)
    quarantine = quarantine_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(landed.parse_files(batch_df, carry=["file_name"]))
        quarantine.write(landed.rejected(parsed), batch_id)
        table.write(
            clean(
                landed.get_accepted_records(parsed),
                conditions,
                ["file_name", "record_no"],
            ),
            batch_id,
        )

    hashed_files = landed_files.withColumn("digest", F.sha2("content", 256))
    unique_files = deduplicate_events(hashed_files, ["file_name", "digest"])
    return StreamJob(
        create_batch_writer(unique_files, target, process_batch), table.read
    )
