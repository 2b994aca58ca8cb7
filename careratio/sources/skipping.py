"""Data skipping predicates that limit a scan of sorted Parquet files to a small batch's key ranges.

They can match extra rows, so they must be followed by an exact join.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame

# A batch with more distinct values than this falls back to a full scan.
_SMALL_BATCH_ROWS = 20_000

# Maximum number of ranges per predicate. Beyond this, the closest ranges are merged.
_MAX_RANGES = 48

_LEAST, _GREATEST = -(2**63), 2**63 - 1


def compute_covering_ranges(batch_df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return up to `_MAX_RANGES` ranges covering a long column, split at the widest gaps."""
    distinct_rows = (
        batch_df.select(column).dropna().distinct().take(_SMALL_BATCH_ROWS + 1)
    )
    if len(distinct_rows) > _SMALL_BATCH_ROWS:
        return [(_LEAST, _GREATEST)]
    values = sorted(value for (value,) in distinct_rows)
    split_indices = nlargest(
        _MAX_RANGES - 1, range(1, len(values)), lambda i: values[i] - values[i - 1]
    )
    boundaries = sorted({0, *split_indices, len(values)})
    return [(values[start], values[end - 1]) for start, end in pairwise(boundaries)]


def build_range_predicate(
    column: str, ranges: list[tuple[int, int]], margin: int = 0
) -> str:
    """Build a SQL predicate matching column values within `margin` of any of the ranges."""
    if len(ranges) > 1:
        halves = ranges[: len(ranges) // 2], ranges[len(ranges) // 2 :]
        return " OR ".join(
            f"({build_range_predicate(column, half, margin)})" for half in halves
        )
    if not ranges:
        return "false"
    low = max(ranges[0][0] - margin, _LEAST)
    high = min(ranges[0][1] + margin, _GREATEST)
    return f"{column} >= {low}L AND {column} <= {high}L"


def build_batch_predicate(batch_df: DataFrame, column: str) -> str:
    """Build a SQL predicate matching a superset of the batch's values in a long column."""
    return build_range_predicate(column, compute_covering_ranges(batch_df, column))
