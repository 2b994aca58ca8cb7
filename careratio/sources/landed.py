"""Parsing of landed CSV files, stored as (file_id, file_name, content) rows with per-file headers.

Spark's CSV reader applies one header to all files in a read, so column expressions are used
instead to split files into records and records into fields. Splitting succeeds on any text, so a
malformed file never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.functions import cells
from careratio.functions.evaluation import evaluate_once
from careratio.functions.text import strip
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.schemas import RAW, REQUIRED_RAW_COLUMNS
from careratio.sources import csv_text
from careratio.sources.files import list_empty_files
from careratio.sources.literals import create_local_dataframe


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory as one row. `file_id` hashes its path and landing time."""
    nonempty_df = spark.read.load(path, "binaryFile").select(
        "path", "modificationTime", F.make_valid_utf8(F.col("content").cast("string"))
    )
    # Spark skips zero-byte files, but empty deliveries must be reported too.
    empty_df = create_local_dataframe(
        spark, list_empty_files(spark, path), {"path": "string", "millis": "bigint"}
    )
    files_df = nonempty_df.union(
        empty_df.select("path", F.timestamp_millis("millis"), F.lit(""))
    )
    return files_df.toDF("path", "landed_at", "content").select(
        F.xxhash64("path", "landed_at").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "landed_at",
        "content",
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by name and content, comparing hashes to avoid shuffling the content."""
    min_ids_df = files_df.groupBy("file_name", F.sha2("content", 256)).agg(
        F.min("file_id").alias("file_id")
    )
    return join_lookup(
        files_df,
        checkpoint_and_measure(min_ids_df.select("file_id")),
        ["file_id"],
        "left_semi",
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    header = F.transform(csv_text.split_fields(F.get("records", 0)), csv_text.unquoted)
    return files_df.withColumn(
        "records", csv_text.split_records(F.col("content"))
    ).withColumn("header", F.coalesce(header, F.array().cast("array<string>")))


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return each file's size, data row count, column count and raw header names."""
    return _with_header(files_df).select(
        "file_id",
        "file_name",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("row_count"),
        F.size("header").cast("bigint").alias("column_count"),
        F.array_join("header", "|").alias("headers"),
    )


def parse_files(files_df: DataFrame, carry: Sequence[str] = ("file_id",)) -> DataFrame:
    """Parse files into records with the twelve raw columns, matched by header name.

    `record_no` starts at 1 after the header. A record with too many fields gets a rejection
    `reason` and keeps its raw text in `record`. A file that is empty or missing a required column
    yields a single row with `record_no` 0, its header in `record` and a `reason`.
    """
    has_file_error = F.col("file_fault").isNotNull()
    records_to_emit = F.when(has_file_error, F.array(F.get("records", 0))).otherwise(
        F.col("records")
    )
    records_df = _with_column_positions(files_df).select(
        *carry,
        "positions",
        "file_fault",
        F.size("header").alias("width"),
        F.posexplode(records_to_emit).alias("record_no", "record"),
    )
    # Only finding record boundaries needs a whole file in one task, so rebalance for the rest.
    rebalanced_df = records_df.filter((F.col("record_no") > 0) | has_file_error).hint(
        "rebalance"
    )
    fields_df = rebalanced_df.withColumn(
        "fields", evaluate_once(csv_text.split_fields(F.col("record")))
    )
    record_error = F.when(
        F.size("fields") > F.col("width"), "more fields than the header"
    )
    projected_df = fields_df.select(
        *carry,
        F.col("record_no").cast("bigint"),
        *(
            F.get("fields", F.col("positions")[i]).alias(name)
            for i, name in enumerate(RAW)
        ),
        F.coalesce("file_fault", record_error).alias("reason"),
        "record",
    )
    return (
        projected_df.withColumns({name: csv_text.unquoted(F.col(name)) for name in RAW})
        .withColumns({name: cells.text(name) for name in RAW})
        .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    )


def _with_column_positions(files_df: DataFrame) -> DataFrame:
    """Add each raw column's header index (-1 if missing) and any file-level rejection reason."""
    normalized_names = F.transform(
        "header", lambda name: F.translate(F.lower(strip(name)), " ", "_")
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_RAW_COLUMNS)), "names")
    file_error = F.when(F.size("names") == 0, "empty file").when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("header lacks "), F.array_join(missing_columns, ", ")),
    )
    positions = F.transform(
        F.lit(list(RAW)), lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    return (
        _with_header(files_df)
        .withColumn("names", evaluate_once(normalized_names))
        .withColumns({"positions": positions, "file_fault": file_error})
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from `parse_files` output."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "record")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the files and records that `parse_files` rejected, with the reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*RAW)
