"""Measured sizes of intermediate results, for planning decisions that cannot rely on estimates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from careratio.sources.scratch import checkpoint

# Session config keys, in bytes of row data: the maximum size to broadcast, and the maximum size
# for a single task to sort or hash.
BROADCAST_BYTES = "spark.careratio.broadcastBytes"
TASK_BYTES = "spark.careratio.taskBytes"

_DEFAULTS = {BROADCAST_BYTES: 128 * 2**20, TASK_BYTES: 32 * 2**20}


def get_byte_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for `BROADCAST_BYTES` or `TASK_BYTES`."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and its sizes: total, largest `by` group, and one row per group."""

    frame: DataFrame
    by: Sequence[str]
    size_bytes: int
    largest_group_bytes: int
    summary_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size_bytes <= get_byte_limit(
            self.frame.sparkSession, BROADCAST_BYTES
        )

    def bounding(self, derived: DataFrame) -> "Measured":
        """Reuse these sizes for a DataFrame with no more rows and at most slightly wider ones."""
        return replace(self, frame=derived)

    def bounding_summary(self, summary: DataFrame) -> "Measured":
        """Return size bounds for an aggregate of this DataFrame with one row per group."""
        return Measured(summary, (), *[self.summary_bytes] * 3)


def checkpoint_and_measure(df: DataFrame, by: Sequence[str] = ()) -> Measured:
    """Checkpoint a DataFrame of numeric and string columns, and measure its size."""
    return measure_size(checkpoint(df), by)


def measure_size(df: DataFrame, by: Sequence[str] = ()) -> Measured:
    """Measure the size of a DataFrame that is cheap to rescan."""
    row_bytes = F.expr(_row_bytes(df.schema))
    group_sizes = df.groupBy(*by).agg(
        F.sum(row_bytes).alias("whole"), F.max(row_bytes).alias("widest")
    )
    sizes = group_sizes.selectExpr("sum(whole)", "max(whole)", "sum(widest)").first()
    return Measured(df, by, *(size or 0 for size in sizes))


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row's in-memory size: a header, 8 bytes per field, and its string bytes."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StringType):
            terms.append(f"zeroifnull(octet_length({name}))")
        elif isinstance(field.dataType, StructType):
            terms.append(_row_bytes(field.dataType, f"{name}."))
    return " + ".join(terms)
