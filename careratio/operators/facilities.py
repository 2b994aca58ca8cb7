"""Exact distinct facility counts for groupings in which a facility appears many times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_facility_count(
    df: DataFrame, group_cols: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Compute additive aggregates (0 if empty) and a distinct `facility_count` per group.

    Ids are shuffled as 64-bit bitmaps. Nearby ids share a row, and sparse ids cost no more than
    they would in a plain distinct count.
    """
    id_bit = F.expr("shiftleft(1L, int(facility_id & 63))")
    bitmaps = df.groupBy(*group_cols, F.shiftright("facility_id", 6)).agg(
        F.bit_or(id_bit).alias("ids"), *(agg.alias(name) for name, agg in aggs.items())
    )
    return bitmaps.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum(F.bit_count("ids"))).alias("facility_count"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in aggs),
    )
