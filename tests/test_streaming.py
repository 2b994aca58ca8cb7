"""Streaming recovery from mid-batch failures. Failure-free replays are tested with the named queries."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from careratio.operators.sizing import checkpoint_and_measure
from careratio.queries import sql, streams
from careratio.schemas import KEY_COLUMNS, RATIO, to_ddl
from careratio.sources import skipping
from careratio.sources.batches import AppendTable, UpsertTable
from careratio.streaming.job import StreamJob
from careratio.streaming.release import PinnedRelease
from tests.support import (
    assert_same_rows,
    configured,
    make_raw_row,
    to_tuples,
    write_data_dir,
)


@pytest.fixture
def crashes(monkeypatch):
    """Make the second micro-batch fail right after its first write, and restart the stream."""
    original_write = AppendTable.write
    original_catch_up = StreamJob.catch_up
    runs, failures = [], []

    def write_and_crash(table, df, batch_id):
        original_write(table, df, batch_id)
        if len(runs) == 2 and not failures:
            failures.append(table.path)
            raise OSError("made-up crash")

    def catch_up_with_restart(job):
        runs.append(job)
        try:
            original_catch_up(job)
        except StreamingQueryException:
            original_catch_up(job)

    monkeypatch.setattr(AppendTable, "write", write_and_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    yield
    assert len(failures) == 1


def test_crash_between_quarantine_and_table_writes_loses_no_files(
    spark, awkward_dir, crashes
):
    recovered_rows = to_tuples(streams.stream_landed_files(spark, awkward_dir))
    baseline_rows = to_tuples(streams.stream_landed_files(spark, awkward_dir))
    assert_same_rows(recovered_rows, baseline_rows)


def test_deleted_extreme_ratio_does_not_affect_scorecard(spark, tmp_path):
    now = datetime.now(UTC)
    delete_event = make_raw_row(
        "2", correction_id=1, issued_at=now, received_at=now, change_type="delete"
    )
    release_rows = [make_raw_row("1", "1.1"), make_raw_row("2", "1e200")]
    data_dir = write_data_dir(
        tmp_path, readmissions_raw=release_rows, readmission_corrections=[delete_event]
    )
    assert to_tuples(streams.stream_state_scorecard(spark, data_dir)) == [
        ("AL", 1, 1.1, 0, 1, 0, 1)
    ]


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows read by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_small_batch_key_lookup_uses_data_skipping(spark, tmp_path):
    source_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id * 7919 % 400000 AS facility_id",
        "'M' AS measure_name",
        "'AL' AS state",
        f"1D AS {RATIO}",
    )
    PinnedRelease(source_df, str(tmp_path))
    reloaded_release = PinnedRelease(source_df.limit(0), str(tmp_path))
    upsert_table = UpsertTable(
        spark, f"{tmp_path}/winners", to_ddl(dict(source_df.dtypes)), KEY_COLUMNS
    )
    upsert_table.write(source_df, 0)

    keys = checkpoint_and_measure(
        source_df.filter("facility_id IN (7, 399990)").select(*KEY_COLUMNS)
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for matched_df in (reloaded_release.rows_of(keys), upsert_table.rows_of(keys)):
            assert 0 < count_scanned_rows(matched_df) <= 40_000
            assert sorted(row.facility_id for row in matched_df.collect()) == [
                7,
                399_990,
            ]


def test_late_event_adds_range_without_widening_others(spark):
    batch_df = spark.range(10**6, 10**6 + 500).union(spark.range(5, 6)).toDF("at")
    predicate = skipping.build_range_predicate(
        "at", skipping.compute_covering_ranges(batch_df, "at"), margin=2
    )
    assert spark.range(2 * 10**6).toDF("at").filter(predicate).count() == 504 + 5
