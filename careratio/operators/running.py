"""Running aggregates over sorted groups of any size.

Ranks, row numbers, quantiles and lags are all aggregates over the preceding rows. A plain window
computes them by sending each group to one task, which fails under skew, such as a group holding a
third of a large table. Skewed input is split into range partitions of bounded size. Each partition
runs its own window and then merges in a one-row summary of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.operators.sizing import TASK_BYTES, Measured, get_byte_limit
from careratio.sources.scratch import checkpoint


@dataclass(frozen=True, eq=False)
class Running:
    """An aggregate over a group's preceding (or following) rows, with mergeable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column | str, by: Sequence[str], order: Column) -> Column:
        """Aggregate `value` over a running window that excludes the current row."""
        window = Window.partitionBy(*by).orderBy(
            order.desc() if self.backwards else order
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resumed(
        self, prefix_aggregate: Column, by: Sequence[str], order: Column
    ) -> Column:
        """Merge the window's running aggregate with `prefix_aggregate` from preceding partitions."""
        return self.merge(self.over(self.value, by, order), prefix_aggregate)


def sum_before(weight: Column | str) -> Running:
    """Sum `weight` over the preceding rows; 0 for the first row."""
    return Running(
        weight,
        F.sum,
        lambda local_sum, prefix_sum: F.zeroifnull(local_sum)
        + F.zeroifnull(prefix_sum),
    )


def count_before() -> Running:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> Running:
    """Take the maximum over the preceding rows; null for the first row."""
    return Running(value, F.max, F.greatest)


def min_after(value: Column | str) -> Running:
    """Take the minimum over the following rows; null for the last row."""
    return Running(value, F.min, F.least, backwards=True)


def with_running_aggregates(
    measured: Measured, order: Column, /, **aggregates: Running
) -> DataFrame:
    """Add running aggregates partitioned by `measured.by` and sorted ascending by `order`.

    `order` must be unique within each group: aggregate ties into one row first.
    """
    spark = measured.frame.sparkSession
    task_bytes = get_byte_limit(spark, TASK_BYTES)
    if measured.largest_group_bytes <= task_bytes:
        return measured.frame.withColumns(
            {
                name: spec.resumed(F.lit(None), measured.by, order)
                for name, spec in aggregates.items()
            }
        )

    num_partitions = max(
        ceil(measured.size_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )
    # Range bounds come from a sample. The checkpoint pins them, so both consumers below, and any
    # task retried after executor loss, see each row in the same range partition.
    repartitioned = measured.frame.repartitionByRange(
        num_partitions, *measured.by, order
    )
    checkpointed = checkpoint(
        repartitioned.withColumn(
            "_range", F.struct(*measured.by, F.spark_partition_id().alias("_number"))
        )
    )
    partial_aggregates = checkpointed.groupBy("_range").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    group_cols = [f"_range.{name}" for name in measured.by]
    partition_id = F.col("_range._number")
    prefix_aggregates = partial_aggregates.withColumns(
        {
            name: spec.over(name, group_cols, partition_id)
            for name, spec in aggregates.items()
        }
    )
    merged = {
        name: spec.resumed(F.col(name), ["_range"], order)
        for name, spec in aggregates.items()
    }
    return (
        checkpointed.join(prefix_aggregates, "_range")
        .withColumns(merged)
        .drop("_range")
    )
