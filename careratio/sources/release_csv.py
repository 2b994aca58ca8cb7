"""Parallel reader for a release's source CSV that never drops, shifts or alters a value.

Spark's CSV reader supports splittable files or multiline fields, but not both, and it silently
drops extra fields. This module reads files as plain text lines instead. A first pass validates
headers and looks for lines that end inside a quoted field. If there are none, each line is a
record. Otherwise multiline records are identified from the running quote state, and only their
lines are shuffled.

That requires staging the lines as Parquet to keep line numbers stable. The copy is written to the
caller's `staging_path`, which must exist for as long as the records are read. Without one, the
copy is left in the checkpoint directory.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.functions import cells
from careratio.functions.evaluation import evaluate_once
from careratio.functions.text import BYTE_ORDER_MARK
from careratio.operators.joins import join_lookup
from careratio.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.schemas import RAW, REQUIRED_RAW_COLUMNS
from careratio.sources import csv_text
from careratio.sources.scratch import (
    checkpoint,
    make_unique_path,
    write_intermediate_table,
)

ACCEPTED = "accepted"
TOO_MANY_FIELDS = "too_many_fields"

_END_STATES = ("from_outside", "from_inside")


def normalize_name(header: str) -> str:
    """Convert a header name to snake case, e.g. ` Facility Name ` to `facility_name`."""
    return header.strip().lower().replace(" ", "_")


def read_release(
    spark: SparkSession, path: str, staging_path: str | None = None
) -> DataFrame:
    """Read the twelve raw string columns, with nulls for missing values and absent trailing fields.

    A record with more fields than the header raises an error when evaluated. Use `screen_release`
    to flag such records instead.
    """
    column_names, records_df = read_records(spark, path, staging_path)
    fields = F.col("fields")
    error_message = F.concat(
        F.lit("A record has more fields than the header: "), "record"
    )
    validated_fields = F.when(F.size(fields) <= len(column_names), fields).otherwise(
        F.raise_error(error_message)
    )
    return _with_cells(
        records_df.withColumn("fields", evaluate_once(validated_fields)), column_names
    ).select(*RAW)


def screen_release(
    spark: SparkSession, path: str, staging_path: str | None = None
) -> DataFrame:
    """Return each record's `status`, `field_count` and values, or its `record_text` if rejected.

    A filter on `status` is applied before records are parsed into columns.
    """
    column_names, records_df = read_records(spark, path, staging_path)
    is_valid = F.col("field_count") <= len(column_names)
    classified_df = records_df.withColumn(
        "field_count", csv_text.field_count(F.col("record"))
    ).select(
        F.when(is_valid, ACCEPTED).otherwise(TOO_MANY_FIELDS).alias("status"),
        F.col("field_count").cast("bigint"),
        F.when(is_valid, F.col("fields")).alias("fields"),
        F.when(~is_valid, F.col("record")).alias("record_text"),
    )
    return _with_cells(classified_df, column_names).select(
        "status", "field_count", *RAW, "record_text"
    )


def read_records(
    spark: SparkSession, path: str, staging_path: str | None = None
) -> tuple[list[str], DataFrame]:
    """Return the column names and a DataFrame with each `record` and its `fields`.

    All files must have the same header. Lines end in LF or CRLF. An unclosed quote raises an error.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.make_valid_utf8("value").alias("line"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
    )
    line = F.col("line")
    is_header_candidate = F.col("leads")
    lines_df = _with_line_metadata(lines_df)
    text = _strip_line_ending(line)
    first_row = lines_df.filter(is_header_candidate).select(text).first()
    header = first_row[0].removeprefix(BYTE_ORDER_MARK) if first_row else ""
    column_names = [normalize_name(name) for name in next(csv.reader([header]))]
    if missing_columns := [
        name for name in REQUIRED_RAW_COLUMNS if name not in column_names
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    is_header = text.isin(header, BYTE_ORDER_MARK + header)
    first_line_no, header_line_no = (
        F.min(F.when(condition, F.col("number")))
        for condition in (is_header_candidate, is_header_candidate & is_header)
    )
    needs_multiline_parse = F.bool_or(F.col("from_outside") == 1) | (
        F.count_if(is_header) > 1
    )
    file_checks_df = lines_df.groupBy("file").agg(
        first_line_no.eqNullSafe(header_line_no).alias("fits"),
        needs_multiline_parse.alias("odd"),
    )
    mismatch_count, multiline_file_count = file_checks_df.agg(
        F.count_if(~F.col("fits")), F.count_if("odd")
    ).first()
    if mismatch_count:
        raise ValueError(
            f"The header does not conform to the others in {mismatch_count} files of {path}"
        )

    if multiline_file_count:
        data_lines_df = _merge_multiline_records(
            write_intermediate_table(
                lines_df, make_unique_path(spark, "lines", staging_path)
            )
        )
    else:
        data_lines_df = lines_df.filter(~is_header)
    records_df = data_lines_df.select(text.alias("record")).filter("record <> ''")
    return column_names, records_df.withColumn(
        "fields", evaluate_once(csv_text.split_fields(F.col("record")))
    )


def _with_line_metadata(lines_df: DataFrame) -> DataFrame:
    """Add the metadata needed to find record boundaries without rereading the staged line text.

    `leads` marks lines that could be their file's header. Lines containing a quote also get
    `from_outside` and `from_inside`: 1 if the line ends inside a quoted field when it starts
    outside or inside one, respectively, and 0 otherwise.
    """
    line = F.col("line")

    def ends_in_quoted_field(text: Column) -> Column:
        return F.when(line.contains('"'), csv_text.has_unclosed_quote(text).cast("int"))

    return lines_df.withColumns(
        {
            "leads": (F.col("split") == 0) & ~line.isin("", "\r"),
            "from_outside": ends_in_quoted_field(line),
            "from_inside": ends_in_quoted_field(F.concat(F.lit('"'), line)),
        }
    )


def _strip_line_ending(line: Column) -> Column:
    # Slicing bytes is a plain copy, whereas slicing characters would scan the line twice.
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def _with_cells(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    positions = {
        name: column_names.index(name) if name in column_names else -1 for name in RAW
    }
    return (
        records_df.withColumns(
            {name: F.get("fields", pos) for name, pos in positions.items()}
        )
        .withColumns({name: csv_text.unquoted(F.col(name)) for name in RAW})
        .withColumns({name: cells.text(name) for name in RAW})
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Drop file headers from the staged lines and merge each multiline record into one `line`."""
    split_key = ["file", "split"]
    line_key = ["file", "number"]
    split_stats = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("size"),
        F.min("number").alias("first"),
        F.min(F.when(F.col("leads"), F.col("number"))).alias("header"),
    )
    split_stats = checkpoint_and_measure(split_stats, ["file"])
    offsets_df = with_running_aggregates(
        split_stats, F.col("split"), earlier=sum_before("size")
    )
    numbered_df = (
        join_lookup(lines_df, split_stats.bounding(offsets_df), split_key)
        .filter("NOT number <=> header")
        .selectExpr("file", "number - first + earlier AS number", "line", *_END_STATES)
    )
    line_to_record = _map_lines_to_records(numbered_df)
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    multiline_records = join_lookup(
        numbered_df, line_to_record, line_key, "inner"
    ).groupBy("file", "record")
    multiline_records = multiline_records.agg(
        F.array_join(sorted_lines, "\n").alias("line")
    )
    single_line_records = join_lookup(
        numbered_df, line_to_record, line_key, "left_anti"
    )
    return single_line_records.select("line").union(
        checkpoint(multiline_records.select("line"))
    )


def _map_lines_to_records(lines_df: DataFrame) -> Measured:
    """Map each line (`file`, `number`) of a multiline record to its `record` ID.

    Only a line containing a quote can enter or leave a quoted field. Such a line either resets the
    quote state to a fixed value, toggles it, or leaves it unchanged. The state at any line can
    therefore be derived from the last reset and the number of toggles since.
    """
    line_no = F.col("number")
    quote_lines = lines_df.filter("from_outside IS NOT NULL").drop("line")
    quote_lines = checkpoint_and_measure(quote_lines, ["file"])
    toggle_count = sum_before(F.expr("int(from_outside > from_inside)"))
    toggles_df = with_running_aggregates(
        quote_lines, line_no, swaps=toggle_count, following=min_after(line_no)
    )
    state_reset = F.expr(
        "if(from_outside = from_inside, struct(number, from_inside + swaps AS state), NULL)"
    )
    open_quotes_df = (
        with_running_aggregates(
            quote_lines.bounding(toggles_df), line_no, fixed=max_before(state_reset)
        )
        .withColumn(
            "begins_inside", F.expr("(zeroifnull(fixed.state) + swaps) % 2 = 1")
        )
        .filter("if(begins_inside, from_inside, from_outside) = 1")
    )
    record_start = F.when(~F.col("begins_inside"), line_no)
    error_message = F.format_string("A quote on line %d is never closed", line_no + 1)
    line_range = F.sequence(
        F.coalesce(record_start, line_no + 1),
        F.nvl("following", F.raise_error(error_message)),
    )
    spans_df = with_running_aggregates(
        quote_lines.bounding(open_quotes_df), line_no, start=max_before(record_start)
    )
    record_id = F.coalesce(record_start, "start").alias("record")
    return checkpoint_and_measure(
        spans_df.select("file", F.explode(line_range).alias("number"), record_id)
    )
