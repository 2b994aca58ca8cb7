"""Incremental ingestion of landed CSV files into one raw table."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.schemas import RAW, to_ddl
from careratio.sources import landed
from careratio.sources.batches import AppendTable
from careratio.sources.scratch import checkpoint


def raw_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the append-only table of accepted records."""
    return AppendTable(
        spark, f"{target}/raw", f"file_id bigint, record_no bigint, {to_ddl(RAW)}"
    )


def quarantine_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the append-only table of rejected records and files (`record_no` 0 for a file)."""
    schema = "file_id bigint, record_no bigint, reason string, record string"
    return AppendTable(spark, f"{target}/quarantine", schema)


def ingest_files(files_df: DataFrame, target: str) -> DataFrame:
    """Ingest files not yet loaded into `target`, and return the full raw table.

    A file's rows are appended to each table atomically and exactly once. The quarantine table is
    written first, so if a run fails between the two writes, the next run completes it.
    """
    raw_sink = raw_table(files_df.sparkSession, target)
    quarantine_sink = quarantine_table(files_df.sparkSession, target)
    parsed_df = checkpoint(landed.parse_files(_filter_new_files(files_df, raw_sink)))
    quarantine_sink.write(
        _filter_new_files(landed.rejected(parsed_df), quarantine_sink),
        quarantine_sink.next_batch(),
    )
    raw_sink.write(landed.get_accepted_records(parsed_df), raw_sink.next_batch())
    return raw_sink.read()


def _filter_new_files(df: DataFrame, table: AppendTable) -> DataFrame:
    if not table.finished():
        return df
    ingested_file_ids = checkpoint_and_measure(
        table.read().select("file_id").distinct()
    )
    return join_lookup(df, ingested_file_ids, ["file_id"], "left_anti")
