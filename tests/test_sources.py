"""Tests for CSV, batch table and JDBC round trips, and for scratch storage."""

from itertools import product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careratio.operators.sizing import BROADCAST_BYTES
from careratio.plans import audits
from careratio.queries.release import Release
from careratio.schemas import RAW, REQUIRED_RAW_COLUMNS
from careratio.sources import (
    csv_files,
    csv_text,
    files,
    folder,
    landed,
    release_csv,
    scratch,
)
from careratio.sources.batches import (
    AppendTable,
    LoadError,
    SnapshotTable,
    SortedLog,
    UpsertTable,
)
from careratio.sources.jdbc import Database
from careratio.sources.literals import create_local_dataframe
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    get_physical_plan,
    to_tuples,
    write_data_dir,
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        "",
        None,
        " padded ",
        'a "quote"',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
    ]
    values += ["#comment", "naïve 病院", "null", "\t"]
    df = create_local_dataframe(
        spark, zip(values, reversed(values)), {"a": "string", "b": "string"}
    )
    csv_files.write_csv(spark.range(3), str(tmp_path))
    assert_same_rows(
        to_tuples(csv_files.write_and_read_csv(df, str(tmp_path))), to_tuples(df)
    )


@pytest.mark.parametrize(
    ("settings", "suffix"), [({}, ".gz"), ({csv_files.CSV_COMPRESSION: "none"}, ".csv")]
)
def test_bulk_csv_is_compressed_unless_disabled_in_session_config(
    spark, tmp_path, settings, suffix
):
    values = [
        "",
        None,
        " padded ",
        'a "quote"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\\",
        "naïve 病院",
    ]
    df = create_local_dataframe(
        spark, zip(values, reversed(values)), {"a": "string", "b": "string"}
    )
    with configured(spark, settings):
        reloaded_df = csv_files.write_and_read_csv(df, str(tmp_path), bulk=True)
    assert {part.suffix for part in tmp_path.glob("part-*")} == {suffix}
    assert_same_rows(to_tuples(reloaded_df), to_tuples(df))


def test_read_release_maps_columns_by_header_name(spark, tmp_path):
    columns = REQUIRED_RAW_COLUMNS[::-1]
    header = ",".join(f'" {name.replace("_", " ").title()} "' for name in columns)
    record = ",".join(["N/A"] * 8 + ["CA ", "010001", '"THE ""OAKS"", INC"'])
    (tmp_path / "release.csv").write_bytes(
        f"{header}\r\n{record}\r\n".encode("utf-8-sig")
    )

    row = release_csv.read_release(spark, str(tmp_path)).first().asDict()
    non_null_values = {
        "facility_name": 'THE "OAKS", INC',
        "facility_id": "010001",
        "state": "CA ",
    }
    assert row == dict.fromkeys(RAW) | non_null_values


def test_read_release_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "release.csv").write_text("Facility Name,State\nA,CA\n")
    with pytest.raises(ValueError, match="facility_id"):
        release_csv.read_release(spark, str(tmp_path))


def test_read_release_rejects_mismatched_headers(spark, tmp_path):
    for name, columns in {"a.csv": list(RAW), "b.csv": list(RAW)[::-1]}.items():
        (tmp_path / name).write_text(f"{','.join(columns)}\n" * 2)
    with pytest.raises(ValueError, match="header does not conform"):
        release_csv.read_release(spark, str(tmp_path)).collect()


def write_release(directory, *records, name="release.csv", end="\n"):
    (directory / name).write_bytes(
        end.join([",".join(RAW), *records]).encode("utf-8-sig")
    )
    return str(directory)


def test_single_line_records_are_read_in_parallel_without_shuffle(spark, tmp_path):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        raw_df = release_csv.read_release(
            spark, write_release(tmp_path, *["A,1"] * 9000)
        )
        assert (
            raw_df.rdd.getNumPartitions() == 4
            and "Exchange" not in get_physical_plan(raw_df)
        )
        assert raw_df.filter("facility_name = 'A'").count() == 9000


@pytest.mark.parametrize(("end", "settings"), [("\n", {}), ("\r\n", LARGE_SCALE_CONF)])
def test_multiline_fields_are_preserved_across_file_splits(
    spark, tmp_path, end, settings
):
    values_to_quote = [
        "A\r\nB",
        "\n",
        "\r",
        '"\n"',
        ',"\n\n",',
        "x\n" * 400,
        f"\n{','.join(RAW)}{end}",
        "\\",
    ]
    parsed_values = {
        '"' + value.replace('"', '""') + '"': value for value in values_to_quote
    }
    parsed_values |= {'5" pipe': '5" pipe', " a ": " a ", "": None}
    records = [*product(parsed_values, repeat=2), ("a", "b")]
    write_release(tmp_path, *map(",".join, records[:60]), "", "", end=end)
    write_release(
        tmp_path, *map(",".join, records[60:]), ",".join(RAW), name="more.csv", end=end
    )
    with configured(spark, settings | {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = to_tuples(release_csv.read_release(spark, str(tmp_path)))
    expected = [
        (parsed_values.get(a, a), parsed_values.get(b, b), *[None] * 10)
        for a, b in records
    ]
    assert_same_rows(actual, [*expected, tuple(RAW)])


def test_read_release_rejects_unclosed_quote(spark, tmp_path):
    with pytest.raises(PySparkException, match="quote on line 3"):
        release_csv.read_release(spark, write_release(tmp_path, "A,1", '"B,2', "C,3"))


def test_extra_fields_raise_on_read_and_are_flagged_by_screening(
    spark, tmp_path, tmp_path_factory
):
    unquoted_comma = "OAKS, INC,010002,AL,M,9,5,N/A,,,,,"
    trailing_commas = "ELM" + "," * 13
    source_dir = write_release(
        tmp_path, unquoted_comma, '"FIR, INC"' + "," * 11, trailing_commas, end="\r\n"
    )
    with pytest.raises(PySparkException, match="more fields than the header"):
        release_csv.read_release(spark, source_dir).filter("state = 'TX'").count()

    output_dir = str(tmp_path_factory.mktemp("screened"))
    audits.screen_source(spark, source_dir, output_dir)
    screened_df = audits.screen_source(spark, source_dir, output_dir)
    result_df = screened_df.select(
        "field_count", "status", "facility_name", "record_text"
    )
    assert sorted(to_tuples(result_df)) == [
        (12, "accepted", "FIR, INC", None),
        (13, "too_many_fields", None, unquoted_comma),
        (14, "too_many_fields", None, trailing_commas),
    ]


def test_rejected_record_filter_is_applied_before_field_parsing(spark, tmp_path):
    source_dir = write_release(tmp_path, '"A\nB",1', "ELM" + "," * 12, end="\r\n")
    rejected_df = release_csv.screen_release(spark, source_dir).filter(
        "status <> 'accepted'"
    )
    plan = get_physical_plan(rejected_df)
    assert "Generate" in plan and "Filter" not in plan.partition("Generate")[0]
    assert to_tuples(rejected_df.select("field_count")) == [(13,)]


def test_multiline_records_are_reassembled_only_once(spark, tmp_path):
    raw_df = release_csv.read_release(spark, write_release(tmp_path, '"A\nB",1', "C,2"))
    assert "collect_list" not in get_physical_plan(raw_df)
    assert sorted(to_tuples(raw_df.select("facility_name"))) == [("A\nB",), ("C",)]


def test_field_count_follows_csv_parsing_rules(spark):
    expected = {
        "a": 1,
        ",": 2,
        "病,院,,": 4,
        '"a,b",c': 2,
        '5" pipe,"': 2,
        '"a"",\n",,': 3,
        " ,\r": 2,
    }
    records_df = create_local_dataframe(spark, zip(expected), {"record": "string"})
    assert (
        dict(records_df.select("*", csv_text.field_count(F.col("record"))).collect())
        == expected
    )


def test_read_landing_folder_includes_empty_files(spark, tmp_path):
    for name, content in {"a.csv": b"x\xff", "empty.csv": b"", "_SUCCESS": b""}.items():
        (tmp_path / name).write_bytes(content)
    files_df = landed.read_landing_folder(spark, str(tmp_path)).select(
        "file_name", "content"
    )
    assert dict(files_df.collect()) == {
        "a.csv": "x\N{REPLACEMENT CHARACTER}",
        "empty.csv": "",
    }


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), 1)
    assert (table.read().count(), table.next_batch()) == (2, 1)

    table.write(spark.range(3), 1)
    table.write(spark.range(50), 1)
    assert table.read().count() == 5
    assert SnapshotTable(spark, str(tmp_path), "id bigint").read().count() == 3


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.compact_every = 2
    expected = {}
    batches = [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}, {}, {3: "e"}]
    for batch_id, changes in enumerate(batches):
        table.write(
            create_local_dataframe(
                spark, changes.items(), {"id": "bigint", "note": "string"}
            ),
            batch_id,
        )
        assert dict(table.read(before=batch_id).collect()) == expected
        expected |= changes
    assert dict(table.read().collect()) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch-4",
        "batch-5",
    }


def test_sorted_log_compacts_without_losing_or_duplicating_rows(spark, tmp_path):
    log = SortedLog(spark, str(tmp_path), "id bigint", order="id")
    log.fan_in = 3
    for batch_id in [0, 1, 2, 2, *range(3, 13)]:
        log.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sorted(to_tuples(log.read())) == to_tuples(spark.range(13))
    assert sorted(to_tuples(log.read(before=8))) == to_tuples(spark.range(8))
    batch_dirs = {path.split("/")[-2] for path in log.read().inputFiles()}
    assert batch_dirs == {"batch-8", "batch-11", "batch-12"}


def test_jdbc_round_trip_preserves_fact_table(spark, awkward_dir):
    # Derby runs embedded in the Spark process and does not listen on a port.
    database = Database("jdbc:derby:memory:fact_test;create=true")
    fact_df = scratch.checkpoint(
        Release(spark, awkward_dir).fact.filter("year(end_date) > 1600")
    )
    database.replace("fact", fact_df.limit(3))
    assert database.replace("fact", fact_df) == fact_df.count()
    assert_same_rows(to_tuples(database.read(spark, "fact")), to_tuples(fact_df))


def test_jdbc_load_retries_after_duplicate_writes(spark, monkeypatch):
    original_overwrite = Database._overwrite
    duplicate_counts = iter([1, 0, 1])

    def overwrite_with_duplicates(database, table, df):
        original_overwrite(database, table, df.union(df.limit(next(duplicate_counts))))

    monkeypatch.setattr(Database, "_overwrite", overwrite_with_duplicates)
    database = Database("jdbc:derby:memory:retry_test;create=true")
    assert database.replace("numbers", spark.range(5)) == 5
    with pytest.raises(LoadError, match="6 rows after a load of 5"):
        database.replace("numbers", spark.range(10, 15), attempts=1)
    assert sorted(to_tuples(database.read(spark, "numbers"))) == to_tuples(
        spark.range(5)
    )


def test_jdbc_load_preserves_existing_rows_when_swap_fails(spark):
    database = Database("jdbc:derby:memory:switch_test;create=true")
    database.replace("numbers", spark.range(5))
    with pytest.raises(Py4JJavaError):
        database.replace("numbers", spark.range(2).toDF("unknown_column"))
    assert database.row_count(spark, "numbers") == 5


def test_staging_cleanup_preserves_other_scratch_data(spark):
    other_df = scratch.overwrite_table(
        spark.range(3), scratch.make_unique_path(spark, "neighbour")
    )
    with scratch.staging_dir(spark) as staging_path:
        scratch.overwrite_table(other_df, f"{staging_path}/copy")
    assert not files.exists(spark, staging_path)
    assert other_df.count() == 3


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert scratch.make_unique_path(spark, "test").startswith(
        spark.conf.get(scratch.CHECKPOINT_DIR)
    )


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_settings_table_must_fit_broadcast_threshold(spark, tmp_path):
    codes = [{"state": str(i), "census_region": "x"} for i in range(20_000)]
    data_dir = write_data_dir(tmp_path, state_codes=codes)
    assert len(folder.DataFolder(spark, data_dir).states) == 20_000
    with configured(spark, {BROADCAST_BYTES: "1000000"}):
        with pytest.raises(ValueError, match="state_codes"):
            assert folder.DataFolder(spark, data_dir).states
