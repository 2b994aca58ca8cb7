"""The star schema, stored as Parquet tables in the session catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from careratio import schemas
from careratio.sources import files
from careratio.sources.batches import SnapshotTable

FACT_TABLE = "fact_readmissions"

KPI_VIEW = "v_hospital_kpis"
RECOMMENDATION_VIEW = "v_hospital_recommendations"
NATIONAL_VIEW = "v_national_summary"
SCORECARD_VIEW = "v_state_scorecard"
HIGH_RISK_VIEW = "v_high_risk_hospitals"
PROFILE_VIEW = "v_hospital_profile"

# Names of the fact table and views exposed to SQL users, in dependency order.
PUBLISHED_RELATIONS = (
    FACT_TABLE,
    KPI_VIEW,
    RECOMMENDATION_VIEW,
    NATIONAL_VIEW,
    SCORECARD_VIEW,
    HIGH_RISK_VIEW,
    PROFILE_VIEW,
)

TABLE_SCHEMAS = {
    "dim_hospital": schemas.DIM_HOSPITAL,
    "dim_condition": schemas.DIM_CONDITION,
    FACT_TABLE: schemas.FACT,
}


class Warehouse:
    """A database with the fact table and its two dimensions, stored under `location`.

    If `database` is omitted, the name is derived from the location to avoid collisions.

    Each load writes a new snapshot alongside the current one. Each catalog table has a single
    partition, which is then pointed at the new snapshot, and readers use a view that hides the
    partition column. They never see a partial write, and dependent views pick up the new snapshot.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"careratio_{digest[:12]}"

    def path(self, table: str) -> str:
        """Return a table's storage path."""
        return f"{self.location}/{table}"

    def create_tables(self) -> "Warehouse":
        """Create any tables missing from the catalog, preserving data from earlier sessions."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            args={"name": self.database, "path": self.location},
        )
        for table, schema in TABLE_SCHEMAS.items():
            files.make_folder(self.spark, self.path(table))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._store(table)} ({schemas.to_ddl(schema)}) "
                "USING parquet PARTITIONED BY (in_force int) LOCATION :path",
                args={"path": self.path(table)},
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._name(table)} "
                f"AS SELECT {', '.join(schema)} FROM {self._store(table)}"
            )
            self._point_at_newest(table)
        return self

    def read(self, table: str) -> DataFrame:
        """Read a table's current snapshot."""
        return self.spark.table(self._name(table))

    def replace(
        self, table: str, df: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Replace a table's rows, leaving it unchanged if the write or row count check fails."""
        self._versions(table).replace(df.to(self.read(table).schema), expected_rows)
        self._point_at_newest(table)

    def _point_at_newest(self, table: str) -> None:
        snapshots = self._versions(table)
        partition_spec = "PARTITION (in_force = 1)"
        for snapshot_id in snapshots.finished()[-1:]:
            for alter_clause in (
                f"ADD IF NOT EXISTS {partition_spec}",
                f"{partition_spec} SET",
            ):
                statement = (
                    f"ALTER TABLE {self._store(table)} {alter_clause} LOCATION :path"
                )
                self.spark.sql(statement, args={"path": snapshots.folder(snapshot_id)})

    def _versions(self, table: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path(table), schemas.to_ddl(TABLE_SCHEMAS[table])
        )

    def _name(self, table: str) -> str:
        return f"`{self.database.replace('`', '``')}`.{table}"

    def _store(self, table: str) -> str:
        return self._name(f"{table}_store")
