"""Tables maintained from the correction feed: the corrected release and its ratio history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from careratio.config import MEASURE_CONDITIONS
from careratio.operators import corrections
from careratio.operators.sizing import checkpoint_and_measure
from careratio.schemas import CLEAN, INPUT_TABLES, KEY_COLUMNS, RATIO, to_ddl
from careratio.sources.batches import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    replace_table,
)


class CorrectedRelease:
    """A merge-on-read table of a release's cleaned rows and corrections, stored under `target`.

    The release is written once. Each merge stores only the latest correction per affected key, and
    readers apply those to the release once the write has been committed.
    """

    def __init__(self, spark: SparkSession, target: str):
        feed_ddl = to_ddl(INPUT_TABLES["readmission_corrections"])
        self.spark, self.target = spark, target
        self.releases = SnapshotTable(spark, f"{target}/releases", to_ddl(CLEAN))
        self.set_aside = AppendTable(
            spark, f"{target}/set_aside", f"{feed_ddl}, reason string"
        )

    @property
    def winners(self) -> UpsertTable:
        """The latest correction per key, among those merged since the last `load`."""
        path = f"{self.target}/winners-{self.releases.next_batch()}"
        return UpsertTable(
            self.spark, path, to_ddl(corrections.CORRECTED_SCHEMA), KEY_COLUMNS
        )

    def load(self, clean: DataFrame) -> "CorrectedRelease":
        """Replace the base snapshot with `clean` and reset the merged corrections."""
        self.releases.replace(clean)
        return self

    def merge(
        self, feed_df: DataFrame, conditions: Mapping[str, str] = MEASURE_CONDITIONS
    ) -> "CorrectedRelease":
        """Upsert a full or partial feed, in any order, and quarantine invalid corrections."""
        _append_new_corrections(
            self.set_aside, corrections.get_invalid_corrections(feed_df)
        )
        valid_df = corrections.parse_valid_corrections(feed_df, conditions).select(
            *corrections.CORRECTED_SCHEMA
        )
        updates = checkpoint_and_measure(corrections.get_latest_corrections(valid_df))
        latest_table = self.winners
        candidates_df = latest_table.rows_of(updates).unionByName(updates.frame)
        latest_table.write(
            corrections.get_latest_corrections(candidates_df), latest_table.next_batch()
        )
        return self

    def read(self) -> DataFrame:
        """Read the corrected release: the cleaned columns, plus `correction_id` where corrected."""
        release_df = corrections.init_corrected_table(self.releases.read())
        return corrections.get_active_rows(
            corrections.upsert_corrections(
                release_df, checkpoint_and_measure(self.winners.read())
            )
        )


def record_ratio_versions(feed_df: DataFrame, target: str) -> DataFrame:
    """Add a full or partial feed to the ratio history under `target`, and return all versions.

    A late-arriving correction can split or close an earlier validity period, so each correction is
    stored once and the versions are rebuilt from the full log. Replaying a feed is idempotent.
    """
    changes_df = (
        corrections.parse_valid_corrections(feed_df)
        .select(*KEY_COLUMNS, "correction_id", "issued_at", RATIO)
        .distinct()
    )
    change_log = AppendTable(
        feed_df.sparkSession, f"{target}/ratio_steps", changes_df.schema
    )
    _append_new_corrections(change_log, changes_df)
    return replace_table(
        corrections.ratio_versions(change_log.read()), f"{target}/ratio_versions"
    )


def _append_new_corrections(table: AppendTable, df: DataFrame) -> None:
    table.write(df.join(table.read(), "correction_id", "left_anti"), table.next_batch())
