"""Tests for the DataFrame helpers that handle data skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from careratio.llm.frames import skew_left_join, with_group_index
from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture
def half_hot(spark):
    """Yield a skewed DataFrame where half the rows have key 0, with AQE partition coalescing off."""
    with configured(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield spark.range(0, 8000, 1, 8).selectExpr("id % 2 * (id % 500) AS key", "id")


def max_partition_fraction(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


def test_skew_join_distributes_hot_keys_and_matches_left_join(spark, half_hot):
    df = half_hot.union(spark.sql("SELECT NULL, explode(array(-1, -2))"))
    lookup_df = spark.range(0, 500, 3).selectExpr("id AS key", "id + 1 AS note")
    result = (
        skew_left_join(df, lookup_df, "key", hot_keys=2)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max_partition_fraction(result) < 0.25
    assert Counter(row[:3] for row in result) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )


def test_group_index_distributes_hot_key_across_partitions(half_hot):
    indexed = with_group_index(half_hot, "key", ["id"], "number", largest_group=4000)
    result = indexed.withColumn("task", F.spark_partition_id()).collect()
    group_sizes = Counter(row.key for row in result)
    assert len(result) == 8000 and max_partition_fraction(result) < 0.25
    assert {(row.key, row.number) for row in result} == {
        (k, n) for k in group_sizes for n in range(group_sizes[k])
    }
