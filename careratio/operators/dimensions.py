"""Dimension tables of the star schema, with one row per natural key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_hospital(clean: DataFrame) -> DataFrame:
    """Return each facility's name and state from its most complete row; break ties alphabetically."""
    null_count = F.isnull("facility_name").cast("int") + F.isnull("state").cast("int")
    return (
        clean.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.min(F.struct(null_count, "facility_name", "state")).alias("best"))
        .select("facility_id", "best.facility_name", "best.state")
    )


def dim_condition(clean: DataFrame) -> DataFrame:
    """Return each distinct measure code with its condition, which is null for unknown codes."""
    return (
        clean.filter(F.col("measure_name").isNotNull())
        .select("measure_name", "condition_name")
        .distinct()
    )
