"""Tests for landed CSV files, using Python's CSV reader as a reference. Malformed files are synthetic."""

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from careratio.functions.cells import MISSING_MARKERS
from careratio.functions.text import BYTE_ORDER_MARK
from careratio.plans import ingest
from careratio.queries import quality, sql
from careratio.schemas import RAW, REQUIRED_RAW_COLUMNS
from careratio.sources import landed
from careratio.sources.batches import AppendTable
from careratio.sources.folder import DataFolder
from tests.support import assert_same_rows, make_input_df, run_sql, to_tuples

HEADER = ",".join(RAW)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_landed_files(data_dir):
    return pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()


def split(content):
    reader = csv.reader(io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline=""))
    header, *records = [fields for fields in reader if fields] or [[]]
    return header, records


def normalize_column_names(header):
    return [name.strip().lower().replace(" ", "_") for name in header]


def accepted_records(content):
    """Yield (record_no, raw row) for each record that ingestion should accept."""
    header, records = split(content)
    columns = normalize_column_names(header)
    if set(REQUIRED_RAW_COLUMNS) <= set(columns):
        for record_no, fields in enumerate(records, 1):
            row = dict(reversed(list(zip(columns, fields))))
            non_missing = {
                name: value
                for name, value in row.items()
                if value not in MISSING_MARKERS
            }
            if len(fields) <= len(columns):
                yield record_no, {name: non_missing.get(name) for name in RAW}


def make_landed_files_df(spark, *contents):
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]
    return make_input_df(spark, rows, "landed_files")


def test_quality_by_file_matches_quality_report_for_each_file(spark, awkward_dir):
    rows_by_file = defaultdict(list)
    for file in read_landed_files(awkward_dir):
        rows_by_file[file["file_id"]] += (
            row for _, row in accepted_records(file["content"])
        )
    statement = sql.statement("quality_report")
    expected = [
        (file_id, *to_tuples(run_sql(statement, awkward_dir, readmissions_raw=rows))[0])
        for file_id, rows in rows_by_file.items()
        if rows
    ]
    assert_same_rows(to_tuples(quality.quality_by_file(spark, awkward_dir)), expected)


def test_rejects_are_quarantined_with_reason(spark, tmp_path):
    too_many_fields = "," * len(RAW)
    files_df = make_landed_files_df(
        spark, "", HEADER.replace("state", "st"), f"{HEADER}\na\n{too_many_fields}\n"
    )
    assert ingest.ingest_files(files_df, str(tmp_path)).count() == 1
    assert sorted(to_tuples(ingest.quarantine_table(spark, str(tmp_path)).read())) == [
        (0, 0, "empty file", None),
        (1, 0, "header lacks state", HEADER.replace("state", "st")),
        (2, 2, "more fields than the header", too_many_fields),
    ]


def test_ingestion_is_idempotent_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df = DataFolder(spark, awkward_dir).landed_files
    output_dir = str(tmp_path)
    ingest.ingest_files(files_df.filter("file_id < 8"), output_dir)

    original_write = AppendTable.write

    def fail_on_raw_table(table, df, batch):
        if table.path.endswith("raw"):
            raise OSError("made-up crash")
        original_write(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "write", fail_on_raw_table)
        ingest.ingest_files(files_df.filter("file_id < 14"), output_dir)

    parsed_df = landed.parse_files(files_df)
    assert_same_rows(
        to_tuples(ingest.ingest_files(files_df, output_dir)),
        to_tuples(landed.get_accepted_records(parsed_df)),
    )
    quarantined_df = ingest.quarantine_table(spark, output_dir).read()
    assert_same_rows(to_tuples(quarantined_df), to_tuples(landed.rejected(parsed_df)))


def test_parser_tolerates_malformed_quotes_and_large_fields(spark):
    long_name = 'a "" b,\n' * 100_000
    files_df = make_landed_files_df(
        spark,
        f'{HEADER}\n"{long_name}",1',
        f'{HEADER}\n5" PIPE,2\n"never closed,3\nok,4',
    )
    names_by_id = dict(
        landed.parse_files(files_df).select("facility_id", "facility_name").collect()
    )
    assert (names_by_id["1"], names_by_id["2"], names_by_id["4"]) == (
        long_name.replace('""', '"'),
        '5" PIPE',
        "ok",
    )
