"""Deterministic top-N queries. Each task keeps only its local top N rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.schemas import KEY_COLUMNS, RATIO

# Scores are coarse and capped, so ties are common. Break them on these columns in ascending order.
TIE_BREAK_COLUMNS = (*KEY_COLUMNS, RATIO, "state")


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(col_name) for col_name in col_names]


def top_n_by(
    df: DataFrame, metric_col: str, limit: int, ties: Sequence[str] = TIE_BREAK_COLUMNS
) -> DataFrame:
    """Return the top `limit` rows by `metric_col`, in descending order."""
    return df.orderBy(F.desc(metric_col), *asc_nulls_last(*ties)).limit(limit)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn("place", row_number).filter(F.col("place") <= limit)
    return top_df.withColumn("place", F.col("place").cast("bigint"))


def top_n_ranked(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows in global sort order, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn("place", row_number)
