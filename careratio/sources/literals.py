"""Conversion of small Python lists to DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from careratio.schemas import Schema, to_ddl


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation from rows via Arrow, so that reading it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
