"""Parquet tables written in numbered batches, for jobs that must recover after a restart.

Each batch is a `batch-<id>` directory and becomes visible only once its commit marker exists.
Readers therefore never see a failed write, and retrying a committed batch is a no-op.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import Measured
from careratio.sources import files
from careratio.sources.scratch import overwrite_table
from careratio.sources.skipping import build_batch_predicate

_COMMIT_MARKER = "_FINISHED"


class LoadError(RuntimeError):
    """Raised when a table load fails or the stored data does not match the input."""


def verify_row_count(table: str, expected_count: int, actual_count: int) -> None:
    """Raise `LoadError` if a table's row count differs from the number of rows loaded."""
    if actual_count != expected_count:
        raise LoadError(
            f"{table} holds {actual_count} rows after a load of {expected_count}"
        )


class AppendTable:
    """An append-only table made up of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob(self.spark, f"{self.path}/batch-*/{_COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )

    def is_finished(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(self.spark, f"{self.folder(batch_id)}/{_COMMIT_MARKER}")

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.finished(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless already committed, overwriting output from any failed attempt."""
        if not self.is_finished(batch_id):
            self._write(df, batch_id)

    def _write(
        self, df: DataFrame, batch_id: int, expected_rows: int | None = None
    ) -> None:
        stored_df = overwrite_table(df, self.folder(batch_id))
        if expected_rows is not None:
            verify_row_count(self.path, expected_rows, stored_df.count())
        files.touch(self.spark, f"{self.folder(batch_id)}/{_COMMIT_MARKER}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID `before`."""
        batch_ids = [
            batch_id
            for batch_id in self.finished()
            if before is None or batch_id < before
        ]
        if not batch_ids:
            return self.spark.createDataFrame([], self.schema).limit(0)
        batch_paths = map(self.folder, self._in_force(batch_ids))
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def _in_force(self, batch_ids: list[int]) -> list[int]:
        return batch_ids

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's directory."""
        return f"{self.path}/batch-{batch_id}"


class SnapshotTable(AppendTable):
    """A table where each batch is a full snapshot. Earlier versions stay readable."""

    def replace(self, df: DataFrame, expected_rows: int | None = None) -> None:
        """Write a new snapshot, committing only if the write and any row count check succeed."""
        self._write(df, self.next_batch(), expected_rows)

    def _in_force(self, batch_ids: list[int]) -> list[int]:
        return batch_ids[-1:]


def replace_table(
    df: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Replace the `SnapshotTable` at `path` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df, expected_rows)
    return table.read()


class SortedLog(AppendTable):
    """An append table with files sorted by one column. Batch IDs must be consecutive from 0.

    Compaction is tiered: every `fan_in`-th batch merges the batches since the previous compaction,
    every `fan_in`-th compacted batch merges those in turn, and so on. Readers therefore open few
    directories, and each row is rewritten only a few times.
    """

    fan_in = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, order: str
    ):
        super().__init__(spark, path, schema)
        self.order = order

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting earlier batches into it when due."""
        batches_to_compact = [
            prior_id
            for prior_id in self._covering(batch_id - 1)
            if prior_id > self._below(batch_id)
        ]
        if batches_to_compact:
            reader = self.spark.read.schema(self.schema)
            df = df.unionByName(reader.parquet(*map(self.folder, batches_to_compact)))
        super().write(df.sortWithinPartitions(self.order), batch_id)

    def _in_force(self, batch_ids: list[int]) -> list[int]:
        return self._covering(batch_ids[-1])

    def _covering(self, batch_id: int) -> list[int]:
        """Return the batch IDs that together cover every row through `batch_id` exactly once."""
        return (
            [*self._covering(self._below(batch_id)), batch_id] if batch_id >= 0 else []
        )

    def _below(self, batch_id: int) -> int:
        """Return the ID of the last earlier batch that is not compacted into `batch_id`."""
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id - span


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch stores only changed rows.

    Every `compact_every`-th batch is a full snapshot, which bounds what a reader must merge.
    """

    compact_every = 16

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, batch_no bigint")
        self.key = list(key)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of rows. Keys must be unique within the batch."""
        df = df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        if batch_id > 0 and batch_id % self.compact_every == 0:
            df = self._newest(super().read(before=batch_id).unionByName(df))
        super().write(df.sortWithinPartitions(*self.key), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally prior to batch ID `before`."""
        return self._newest(super().read(before)).drop("batch_no")

    def rows_of(self, keys: Measured, before: int | None = None) -> DataFrame:
        """Return the latest row for each of `keys`, using data skipping to narrow the scan.

        The keys must be distinct, and the first key column must be a long.
        """
        pruned_df = (
            super().read(before).filter(build_batch_predicate(keys.frame, self.key[0]))
        )
        return self._newest(join_lookup(pruned_df, keys, self.key, "left_semi")).drop(
            "batch_no"
        )

    def _in_force(self, batch_ids: list[int]) -> list[int]:
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.compact_every == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.key]
        latest_values = [
            F.max_by(name, "batch_no").alias(name) for name in value_columns
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*df.columns)
