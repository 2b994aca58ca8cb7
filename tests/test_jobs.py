"""Tests for batch job outputs, idempotency and failure recovery."""

import csv
import gzip
import io
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careratio import cli
from careratio.operators import corrections
from careratio.operators.cleaning import clean
from careratio.plans import consolidate, etl, extracts, publish, serving
from careratio.plans.merge import CorrectedRelease, record_ratio_versions
from careratio.plans.refresh import Refresh
from careratio.plans.together import run_concurrently
from careratio.queries import sql
from careratio.queries.release import Release
from careratio.schemas import CLEAN, FEATURES, RATIO, RAW, to_ddl
from careratio.sources.batches import LoadError, SnapshotTable, UpsertTable
from careratio.sources.csv_files import read_csv
from careratio.sources.warehouse import (
    FACT_TABLE,
    KPI_VIEW,
    PUBLISHED_RELATIONS,
    SCORECARD_VIEW,
    Warehouse,
)
from tests.support import (
    HEART_FAILURE,
    assert_matches_sql,
    make_input_df,
    make_raw_row,
    to_tuples,
)


def write_source(path, rows):
    with open(path, "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(name.replace("_", " ").title() for name in RAW)
        writer.writerows([row[name] for name in RAW] for row in rows)
    return str(path)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case release, export its extracts and return the output directory."""
    output_dir = tmp_path_factory.mktemp("loaded")
    rows = pq.read_table(f"{awkward_dir}/readmissions_raw.parquet").to_pylist()
    warehouse = etl.load_release(
        spark, write_source(output_dir / "release.csv", rows), str(output_dir)
    )
    extracts.export_extracts(warehouse.read(FACT_TABLE), f"{output_dir}/extracts")
    return str(output_dir)


def assert_gzipped_csv(directory, columns, row_count):
    """Check the headers and row count of gzipped CSV part files using only the standard library."""
    contents = [
        gzip.decompress(part.read_bytes()).decode()
        for part in Path(directory).glob("part-*")
    ]
    parts = [list(csv.reader(io.StringIO(content, newline=""))) for content in contents]
    assert {tuple(header) for header, *_ in parts} == {tuple(columns)}
    assert sum(len(records) for _, *records in parts) == row_count


def test_clean_and_features_csvs_are_compressed(spark, loaded):
    row_count = etl.open_warehouse(spark, loaded).read(FACT_TABLE).count()
    assert_gzipped_csv(f"{loaded}/{etl.CLEAN_CSV}", CLEAN, row_count)
    assert_gzipped_csv(f"{loaded}/{etl.FEATURES_CSV}", FEATURES, row_count)


def test_only_fact_grain_extracts_are_compressed(spark, loaded):
    row_count = etl.open_warehouse(spark, loaded).read(FACT_TABLE).count()
    for name in ("hospital_kpis", "hospital_recommendations"):
        assert_gzipped_csv(
            f"{loaded}/extracts/{name}", extracts.EXTRACTS[name].schema, row_count
        )
    uncompressed = {
        part.parent.name for part in Path(loaded).glob("extracts/*/part-*.csv")
    }
    assert uncompressed == {"national_summary", "state_scorecard"}


@pytest.mark.parametrize(
    ("spoil", "cause"),
    [
        (lambda df: df.limit(1), "holds 1 rows after a load of 2"),
        (
            lambda df: df.filter("assert_true(facility_id > 1, 'made-up') IS NULL"),
            "made-up",
        ),
    ],
)
def test_failed_load_preserves_csv_output_and_previous_table(
    spark, tmp_path, monkeypatch, spoil, cause
):
    def replace_with_fault(
        warehouse, table, df, *args, original_replace=Warehouse.replace
    ):
        original_replace(
            warehouse, table, spoil(df) if table == FACT_TABLE else df, *args
        )

    publish.publish_views(
        etl.load_rows(make_input_df(spark, [make_raw_row("7")]), str(tmp_path))
    )
    monkeypatch.setattr(Warehouse, "replace", replace_with_fault)
    with pytest.raises(LoadError) as exc_info:
        etl.load_rows(
            make_input_df(spark, [make_raw_row("1"), make_raw_row("2")]), str(tmp_path)
        )
    assert cause in str(exc_info.value.__cause__)
    assert (
        read_csv(spark, f"{tmp_path}/{etl.FEATURES_CSV}", to_ddl(FEATURES)).count() == 2
    )
    reopened = etl.open_warehouse(spark, str(tmp_path), f"reopened_{len(cause)}")
    for df in (
        spark.table(KPI_VIEW),
        reopened.read(FACT_TABLE),
        reopened.read("dim_hospital"),
    ):
        assert to_tuples(df.select("facility_id")) == [(7,)]


def test_concurrent_steps_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(
            spark, *[lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly", "nightly"]


def test_views_reflect_each_reload(spark, loaded, tmp_path):
    fact_df = etl.open_warehouse(spark, loaded).read(FACT_TABLE)
    high_risk_row_df = (
        fact_df.filter("risk_tier = 'HIGH'").dropna().limit(1).checkpoint()
    )
    warehouse = etl.open_warehouse(spark, str(tmp_path))
    publish.publish_views(warehouse)
    for copies in (1, 3, 2):
        replicated_df = high_risk_row_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
        )
        warehouse.replace(FACT_TABLE, replicated_df)
        counts = {
            name: row_count
            for name, row_count, _ in publish.count_objects(spark).collect()
        }
        assert [counts[name] for name in PUBLISHED_RELATIONS] == [
            *[copies] * 3,
            1,
            1,
            copies,
            copies**3,
        ]


def test_extracts_match_view_sql(spark, awkward_dir, loaded):
    for name in extracts.EXTRACTS:
        extract_df = extracts.read_extract(spark, f"{loaded}/extracts", name)
        assert_matches_sql(extract_df, sql.statement(name), awkward_dir)


def test_serving_falls_back_to_extracts_for_all_datasets(spark, loaded, tmp_path):
    def read_with_failing_scorecard(view):
        should_fail = F.lit(view == SCORECARD_VIEW) & (F.rand() < 2)
        return spark.table(view).filter(F.assert_true(~should_fail).isNull())

    publish.publish_views(etl.open_warehouse(spark, loaded))
    from_views, without_reader, after_failure = (
        serving.load_serving(spark, read_view, f"{loaded}/extracts")
        for read_view in (spark.table, None, read_with_failing_scorecard)
    )
    assert (from_views.source, without_reader.source, after_failure.source) == (
        "views",
        "csv",
        "csv",
    )
    for name in serving.DATASETS:
        assert from_views.datasets[name].dtypes == after_failure.datasets[name].dtypes
    totals = [
        to_tuples(data.control_totals().drop("source"))
        for data in (from_views, after_failure)
    ]
    assert totals[0] == totals[1]
    with pytest.raises(PySparkException):
        serving.load_serving(spark, read_with_failing_scorecard, str(tmp_path))


def test_failed_merge_leaves_table_readable(spark, tmp_path, monkeypatch):
    table = CorrectedRelease(spark, str(tmp_path)).load(
        clean(make_input_df(spark, [make_raw_row()]))
    )
    delete_row = make_raw_row(
        correction_id=1, issued_at=datetime.now(UTC), change_type="delete"
    )
    corrections_df = make_input_df(spark, [delete_row], "readmission_corrections")
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_filter = F.assert_true(F.col(RATIO) < 0).isNull()
        patch.setattr(
            UpsertTable, "rows_of", lambda _, keys: keys.frame.filter(failing_filter)
        )
        table.merge(corrections_df)
    assert table.read().count() == 1
    assert table.merge(corrections_df).read().count() == 0


def make_corrections_df(spark, *changes):
    """Build corrections from (change type, facility ID, ratio) tuples, issued at the current time."""
    rows = [
        make_raw_row(
            facility_id,
            ratio,
            correction_id=i,
            change_type=change_type,
            issued_at=datetime.now(UTC),
        )
        for i, (change_type, facility_id, ratio) in enumerate(changes)
    ]
    return make_input_df(spark, rows, "readmission_corrections")


def test_small_merge_writes_only_changed_rows(spark, tmp_path):
    release_df = clean(make_input_df(spark, [make_raw_row(str(i)) for i in range(300)]))
    table = CorrectedRelease(spark, str(tmp_path)).load(release_df)
    before = set(tmp_path.rglob("*.parquet"))
    table.merge(
        make_corrections_df(spark, ("upsert", "1", "1.5"), ("delete", "2", None))
    )
    after = set(tmp_path.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 2
    )
    assert table.read().count() == 299
    assert table.load(release_df).read().filter("correction_id IS NULL").count() == 300


def test_ratio_history_handles_late_and_replayed_corrections(
    spark, awkward_dir, tmp_path
):
    corrections_df = Release(spark, awkward_dir).corrections
    for predicate in ("correction_id > 200", "true", "correction_id < 50"):
        versions_df = record_ratio_versions(
            corrections_df.filter(predicate), str(tmp_path)
        )
    assert_matches_sql(versions_df, sql.statement("ratio_versions"), awkward_dir)


def test_republishing_kpi_cube_replaces_previous_snapshot(spark, awkward_dir, tmp_path):
    kpis_df = Release(spark, awkward_dir).rated
    schema = serving.publish_kpi_cube(
        kpis_df.filter("state = 'TX'"), str(tmp_path)
    ).schema
    serving.publish_kpi_cube(kpis_df, str(tmp_path))
    snapshot_df = SnapshotTable(spark, f"{tmp_path}/{serving.KPI_CUBE}", schema).read()
    assert_matches_sql(snapshot_df, sql.statement("dashboard_kpi_cube"), awkward_dir)


def test_consolidation_merges_all_three_sources_idempotently(spark, tmp_path):
    facility_ratios = (
        ("2", "1.9"),
        ("3", "N/A"),
        ("4", "1.3"),
        ("1", "1.1"),
        ("5,shifted", "1.0"),
    )
    records = [
        ",".join(make_raw_row(facility_id, ratio).values())
        for facility_id, ratio in facility_ratios
    ]
    landed_file = {
        "file_name": "a.csv",
        "content": "\n".join([",".join(RAW), *records]),
    }
    files_df = make_input_df(
        spark, [landed_file | {"file_id": i} for i in (1, 2)], "landed_files"
    )
    raw_df = make_input_df(
        spark,
        [make_raw_row("1", "1.1"), make_raw_row("2", "0.7"), make_raw_row("6", "3")],
    )
    corrections_df = make_corrections_df(
        spark, ("upsert", "2", "0.5"), ("delete", "6", None), ("hold", "1", "2")
    )
    for _ in range(2):
        fact_df = consolidate.consolidate(
            raw_df, files_df, corrections_df, str(tmp_path)
        )

    columns = ("facility_id", RATIO, "hospital_rank_in_state", "estimated_penalty_cost")
    assert set(to_tuples(fact_df.select("measure_name", "state_avg_ratio"))) == {
        (HEART_FAILURE, 1.0)
    }
    assert sorted(
        to_tuples(fact_df.select(*columns, *consolidate.PROVENANCE_COLUMNS)), key=str
    ) == [
        (1, 1.1, 2, 18_800_000.0, "a.csv", 4, None),
        (1, 1.1, 2, 18_800_000.0, None, None, None),
        (2, 0.5, 3, 0.0, None, None, 0),
        (4, 1.3, 1, 56_400_000.0, "a.csv", 3, None),
    ]
    for name, reason in (
        (consolidate.REJECTED_RECORDS, "more fields than the header"),
        (consolidate.UNUSABLE_CORRECTIONS, "unknown change type"),
    ):
        assert to_tuples(
            SnapshotTable(spark, f"{tmp_path}/{name}", "reason string").read()
        ) == [(reason,)]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["list"], "state_scorecard: Facilities, mean ratio"),
        (["inspect", "{loaded}/release.csv"], "Facility Name|Facility Id"),
        (["check", "{loaded}/release.csv", "{scratch}"], "NEEDS CLEANING"),
        (
            [
                "sql",
                "{loaded}",
                "SELECT min(state_rank) AS best FROM v_state_scorecard",
            ],
            "|1   |",
        ),
        (["merge", "{data}", "{scratch}"], "correction_id"),
        (["screen", "{loaded}/release.csv", "{scratch}"], "accepted"),
        (["cube", "{loaded}"], "hospital_count"),
        (["audit", "{data}", "{loaded}"], "queue_place"),
        (["query", "check_state_codes", "{data}"], "is_valid"),
    ],
)
def test_cli_prints_expected_output(
    awkward_dir, loaded, tmp_path, capsys, command, shown
):
    cli.main(
        [
            arg.format(loaded=loaded, scratch=tmp_path, data=awkward_dir)
            for arg in command
        ]
    )
    assert shown in capsys.readouterr().out
