"""Baseline release snapshot for a correction stream, stored for lookups by key."""

from pyspark.sql import DataFrame

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import Measured
from careratio.schemas import KEY_COLUMNS, RATIO
from careratio.sources.batches import SnapshotTable
from careratio.sources.skipping import build_batch_predicate


class PinnedRelease:
    """Snapshot of the cleaned rows' key, state and ratio, written under `target` on a job's first run.

    Every file is sorted by facility for data skipping, so a micro-batch reads only the Parquet
    pages around the facilities that it corrects.
    """

    def __init__(self, clean: DataFrame, target: str):
        projected = clean.select(*KEY_COLUMNS, "state", RATIO)
        table = SnapshotTable(clean.sparkSession, f"{target}/release", projected.schema)
        table.write(projected.sortWithinPartitions("facility_id"), 0)
        self._rows = table.read()

    def all_rows(self) -> DataFrame:
        """Return all rows in the release."""
        return self._rows

    def rows_of(self, keys: Measured) -> DataFrame:
        """Return the rows whose facility and measure match one of the distinct `keys`."""
        return join_lookup(
            self._rows.filter(build_batch_predicate(keys.frame, "facility_id")),
            keys,
            KEY_COLUMNS,
            "left_semi",
        )
