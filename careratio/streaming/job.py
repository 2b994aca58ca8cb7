"""Shared helpers for building streaming jobs and replaying archived feeds."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from careratio.schemas import to_ddl
from careratio.sources import files
from careratio.sources.batches import UpsertTable
from careratio.sources.scratch import staging_dir

# Number of salt buckets for partial deduplication before the final shuffle by key.
_NUM_BUCKETS = 64

# Target input splits per core in each replay batch, and the minimum number of batches.
_SPLITS_PER_CORE = 4
_MIN_REPLAY_BATCHES = 3


class StreamJob(NamedTuple):
    """A stream writer and a reader for its output table. The caller sets the trigger and starts it."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def create_batch_writer(
    stream: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create an update-mode `foreachBatch` writer that checkpoints under `target`.

    Spark commits state only as rows are computed, so `process_batch` must always consume every row.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{target}/progress")


def deduplicate_events(events: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, however late duplicates arrive."""
    salted = events.withColumn("_lane", F.spark_partition_id() % _NUM_BUCKETS)
    return (
        salted.dropDuplicates([*key_columns, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key_columns))
    )


def create_upsert_job(
    aggregate: DataFrame, key_columns: Sequence[str], target: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregate into a table."""
    table = UpsertTable(
        aggregate.sparkSession,
        f"{target}/table",
        to_ddl(dict(aggregate.dtypes)),
        key_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.is_finished(batch_id):
            # The batch was written before a restart, but Spark still needs to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_df, batch_id)

    return StreamJob(create_batch_writer(aggregate, target, process_batch), table.read)


def replay(job_factory: Callable[..., StreamJob], *archives: DataFrame) -> DataFrame:
    """Rebuild a job's table from archived feeds, and return it.

    `job_factory` receives one stream per archive. All rows are split into batches of bounded size,
    which land one at a time. After each batch, the job processes the available data and stops.
    """
    spark = archives[0].sparkSession
    num_splits = sum(archive.rdd.getNumPartitions() for archive in archives)
    splits_per_batch = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    num_batches = max(_MIN_REPLAY_BATCHES, ceil(num_splits / splits_per_batch))
    with staging_dir(spark) as staging:
        feed_dirs = [f"{staging}/feed-{index}" for index in range(len(archives))]
        job = job_factory(
            *(
                _stage_replay_batches(archive, feed_dir, num_batches)
                for archive, feed_dir in zip(archives, feed_dirs)
            )
        )
        for batch_index in range(num_batches):
            for feed_dir in feed_dirs:
                staged_path = f"{feed_dir}/waiting/delivery={batch_index}"
                if files.exists(spark, staged_path):
                    files.move(spark, staged_path, f"{feed_dir}/landed/{batch_index}")
            job.catch_up()
    return job.read()


def _stage_replay_batches(
    archive: DataFrame, feed_dir: str, num_batches: int
) -> DataFrame:
    """Stage an archive partitioned by replay batch, and return a stream over the landing directory."""
    batched = archive.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched.write.partitionBy("delivery").parquet(f"{feed_dir}/waiting")
    files.make_folder(archive.sparkSession, f"{feed_dir}/landed")
    reader = archive.sparkSession.readStream.schema(archive.schema)
    return reader.option("recursiveFileLookup", True).parquet(f"{feed_dir}/landed")
