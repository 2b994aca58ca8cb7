"""Reader for a directory of input tables stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from careratio.config import ActionRule
from careratio.operators.sizing import BROADCAST_BYTES, get_byte_limit
from careratio.schemas import INPUT_TABLES, to_ddl

# Settings are embedded in query plans sent to every executor, so they must fit the broadcast limit
# at this estimated row size. Small tables are allowed even when broadcasting is disabled.
_SETTING_BYTES = 256
_SHORT_LIST = 1000


class DataFolder:
    """Reads input tables with explicit schemas and collects settings tables as Python values."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        reader = self.spark.read.schema(to_ddl(INPUT_TABLES[name]))
        return reader.parquet(f"{self.path}/{name}.parquet")

    @cached_property
    def raw(self) -> DataFrame:
        """The current release, with values exactly as in its source file."""
        return self.table("readmissions_raw")

    @cached_property
    def history(self) -> DataFrame:
        """Earlier releases, identified by `fiscal_year`."""
        return self.table("readmissions_history")

    @cached_property
    def corrections(self) -> DataFrame:
        """The feed of upserts and deletes against the current release."""
        return self.table("readmission_corrections")

    @cached_property
    def landed_files(self) -> DataFrame:
        """Supplementary CSV files, one row per delivery."""
        return self.table("landed_files")

    @cached_property
    def requests(self) -> DataFrame:
        """The log of dashboard user selections."""
        return self.table("dashboard_requests")

    @cached_property
    def replies(self) -> DataFrame:
        """The response log of the language model service."""
        return self.table("model_replies")

    @cached_property
    def regions(self) -> dict[str, str]:
        """The census region of each valid state code."""
        return dict(self._settings("state_codes"))

    @property
    def states(self) -> tuple[str, ...]:
        """The valid state codes."""
        return tuple(self.regions)

    @cached_property
    def conditions(self) -> dict[str, str]:
        """The condition name of each expected measure code."""
        return dict(self._settings("measure_codes"))

    @cached_property
    def rules(self) -> tuple[ActionRule, ...]:
        """The rules for recommended actions."""
        return tuple(
            ActionRule(**row.asDict()) for row in self._settings("action_rules")
        )

    def _settings(self, name: str) -> list[Row]:
        max_rows = max(
            get_byte_limit(self.spark, BROADCAST_BYTES) // _SETTING_BYTES, _SHORT_LIST
        )
        rows = self.table(name).take(max_rows + 1)
        if len(rows) > max_rows:
            raise ValueError(
                f"Settings table {name} has over {max_rows} rows; raise {BROADCAST_BYTES}"
            )
        return rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive per-row work uses every core.

    A large input already has enough partitions and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
