"""Skew-resistant joins for data in which one key holds a large share of the rows.

Spark estimates an aggregate to be about as large as its input, so it would shuffle a whole table
to join a small lookup. Its built-in skew handling does not apply next to an aggregate either, and
relies on compressed sizes, which hide hot keys made of duplicate rows. These joins broadcast a
side whose measured size is small, and otherwise salt the hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.operators.sizing import (
    TASK_BYTES,
    Measured,
    get_byte_limit,
    checkpoint_and_measure,
)
from careratio.sources.scratch import checkpoint

# A key is hot if its rows would exceed the per-task byte limit even at this row width.
_NARROW_ROW_BYTES = 32

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLE_HITS = 100

# Target output rows per salt bucket of a key, and the maximum number of its buckets per task.
_PAIRS_PER_SALT_BUCKET = 1000
_SALT_BUCKETS_PER_TASK = 8


def join_lookup(
    df: DataFrame,
    lookup: Measured,
    join_keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key (left, inner, semi or anti).

    `counts` optionally provides the row `count` of `df` by the join keys or at a finer grain, which
    avoids sampling for hot keys.
    """
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.frame), list(join_keys), how)
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = lookup.size_bytes <= num_partitions * get_byte_limit(
        spark, TASK_BYTES
    )
    df, lookup_df, salt_cols = _salt_hot_keys(df, lookup.frame, join_keys, counts)
    lookup_df = lookup_df.hint("shuffle_hash" if fits_in_memory else "merge")
    return df.join(lookup_df, [*join_keys, *salt_cols], how).drop(*salt_cols)


def join_many_to_many(
    left_df: DataFrame, right: Measured, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables whose keys may be duplicated, and skewed, on either side.

    Skew is measured by each key's output size (left rows times right rows). Hot keys are salted in
    two dimensions: each side is split into buckets, and each pair of buckets is joined in one task.
    """
    join_keys = list(join_keys)
    right_side = right.bounding(
        right.frame.groupBy(*join_keys).agg(F.count("*").alias("_theirs"))
    )
    left_df = checkpoint(join_lookup(left_df, right_side, join_keys, "inner"))
    counts = left_df.groupBy(*join_keys, "_theirs").agg(
        F.count("*").cast("double").alias("_ours")
    )
    num_partitions = get_fanout_partition_count(left_df)
    num_buckets = F.least(
        F.expr(f"ceil(_ours * _theirs / {_PAIRS_PER_SALT_BUCKET})"),
        F.lit(_SALT_BUCKETS_PER_TASK * num_partitions),
    )
    left_buckets = F.least(
        num_buckets, F.ceil(F.sqrt(num_buckets * F.col("_ours") / F.col("_theirs")))
    )
    bucket_counts = (
        left_buckets.alias("_down"),
        F.ceil(num_buckets / left_buckets).alias("_across"),
    )
    hot_keys = checkpoint_and_measure(
        counts.filter(num_buckets > 1).select(*join_keys, *bucket_counts)
    )

    left_df = left_df.drop("_theirs")
    right_df = (
        F.broadcast(right.frame) if right.fits_broadcast else right.frame.hint("merge")
    )
    if hot_keys.size_bytes == 0:
        return left_df.join(right_df, join_keys)
    left_side, right_side = (
        join_lookup(df, hot_keys, join_keys, "inner") for df in (left_df, right.frame)
    )
    left_side = assign_salt(left_side, "_down").withColumn(
        "_across", explode_salts("_across")
    )
    right_side = assign_salt(right_side, "_across").withColumn(
        "_down", explode_salts("_down")
    )
    salted_keys = [*join_keys, "_down", "_across"]
    salted_result = left_side.repartition(num_partitions, *salted_keys).join(
        right_side.hint("merge"), salted_keys
    )
    if not right.fits_broadcast:
        right_df = join_lookup(right.frame, hot_keys, join_keys, "left_anti").hint(
            "merge"
        )
    unsalted_result = join_lookup(left_df, hot_keys, join_keys, "left_anti").join(
        right_df, join_keys
    )
    return unsalted_result.unionByName(salted_result.drop("_down", "_across"))


def get_fanout_partition_count(df: DataFrame) -> int:
    """Return the partition count for a fan-out join, which Spark would size by its small input."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_salt(df: DataFrame, buckets_col: str) -> DataFrame:
    """Replace the bucket count in `buckets_col` with a salt in the range [0, count).

    Salts are based on row position, so even duplicate rows are spread across buckets. Partitions
    are sorted first so that a retried task assigns the same salts regardless of input order.
    """
    row = F.struct(*(f"`{name.replace('`', '``')}`" for name in df.columns))
    row_hash = F.xxhash64(F.to_json(row) if "map<" in df.schema.simpleString() else row)
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    return df.sortWithinPartitions(row_hash).withColumn(
        buckets_col, F.pmod(position_hash, F.col(buckets_col))
    )


def explode_salts(buckets_col: str) -> Column:
    """Replicate a row for every salt value that `assign_salt` can assign."""
    return F.explode(F.sequence(F.lit(0), F.col(buckets_col) - 1))


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in `df` and replicate their `lookup_df` rows for every salt value.

    Also returns the salt column to join on, if any key is hot. Sampling is only used to detect hot
    keys and does not affect the join result.
    """
    rows_per_task = max(
        1, get_byte_limit(df.sparkSession, TASK_BYTES) // _NARROW_ROW_BYTES
    )
    if counts is None:
        fraction = min(1.0, _SAMPLE_HITS / rows_per_task)
        counts = df.select(*join_keys, F.lit(1 / fraction).alias("count")).sample(
            fraction, seed=0
        )
    # Struct fields are compared null-safely, so skewed null keys are salted too.
    key = F.struct(*join_keys).alias("_key")
    bucket_counts = counts.groupBy(key).agg(
        F.ceil(F.sum("count") / rows_per_task).alias("_parts")
    )
    hot_keys = checkpoint_and_measure(bucket_counts.filter(F.col("_parts") > 1))
    if hot_keys.size_bytes == 0:
        return df, lookup_df, []

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        hot_keys_df = (
            F.broadcast(hot_keys.frame) if hot_keys.fits_broadcast else hot_keys.frame
        )
        return (
            input_df.select("*", key)
            .join(hot_keys_df, "_key", "left")
            .fillna({"_parts": 1})
        )

    return (
        assign_salt(with_bucket_count(df).drop("_key"), "_parts"),
        with_bucket_count(lookup_df)
        .drop("_key")
        .withColumn("_parts", explode_salts("_parts")),
        ["_parts"],
    )
