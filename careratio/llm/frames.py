"""DataFrame helpers for joins and row numbering on skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careratio.sources.scratch import checkpoint, make_unique_path, overwrite_table

# Maximum number of hot keys joined by broadcast instead of a shuffle. Each remaining key accounts
# for less than 1 / `MAX_HOT_KEYS` of the rows.
MAX_HOT_KEYS = 4096

# Minimum buckets per group and approximate maximum rows per bucket for row numbering.
MIN_BUCKETS = 256
BUCKET_ROWS = 100_000


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared directory as Parquet, which compresses wide rows."""
    return overwrite_table(df, make_unique_path(df.sparkSession, label))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def skew_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left-join `df` to a narrow lookup table on a skewed join key.

    Both inputs must be materialized, and `lookup_df` must have at most one row per non-null key.
    Lookup rows for the `hot_keys` most frequent keys are broadcast, so only rows with other keys
    are shuffled.
    """
    counts_df = df.groupBy(F.col(key).alias("key")).count().filter(F.col("count") > 1)
    hot_keys_df = counts_df.orderBy(F.desc("count"), "key").limit(hot_keys)
    hot_keys_df = F.broadcast(checkpoint(hot_keys_df.select(F.col("key").alias(key))))
    skewed_df = df.join(hot_keys_df, key, "semi")
    skewed_df = skewed_df.join(
        F.broadcast(lookup_df.join(hot_keys_df, key, "semi")), key, "left"
    )
    return skewed_df.unionByName(
        df.join(hot_keys_df, key, "anti").join(lookup_df, key, "left")
    )


def with_group_index(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    output_col: str,
    largest_group: int,
) -> DataFrame:
    """Add `output_col`, a contiguous 0-based row index within each non-null `group_col` value.

    `df` must be materialized. Each group is bucketed by a hash of `id_cols`. Buckets are numbered
    independently and offset by the row count of preceding buckets, so no task sorts a whole group.
    """
    bucket_col = unique_column_name(df, "bucket")
    offset_col = unique_column_name(df, "before")
    num_buckets = max(MIN_BUCKETS, ceil(largest_group / BUCKET_ROWS))
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(*id_cols), F.lit(num_buckets))
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(group_col, bucket_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, F.zeroifnull(F.sum(offset_col).over(offset_window)))
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(*id_cols)
    )
    return (
        bucketed_df.join(offsets_df.hint("shuffle_hash"), [group_col, bucket_col])
        .withColumn(output_col, F.col(offset_col) + row_in_bucket - 1)
        .drop(bucket_col, offset_col)
    )
