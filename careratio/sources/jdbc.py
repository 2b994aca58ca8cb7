"""JDBC access to tables and views in an external relational database."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careratio.sources.batches import verify_row_count
from careratio.sources.scratch import checkpoint

# Spark config key for the JDBC URL used by the CLI and the named queries.
JDBC_URL = "spark.careratio.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` are Spark's JDBC options, such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 500
    max_connections: int = 32

    def read(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        """Read a table or view. Pass Spark's `partitionColumn` options to read it in parallel."""
        reader = spark.read.format("jdbc").options(**{**self.options, **options})
        return reader.load(url=self.url, dbtable=table)

    def publish(self, spark: SparkSession, *tables: str) -> None:
        """Register tables or views as temp views for Spark SQL, including parameterized queries."""
        for table in tables:
            self.read(spark, table).createOrReplaceTempView(table)

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Count a table's rows in the database, without fetching them."""
        return int(
            self.read(spark, f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
        )

    def replace(self, table: str, df: DataFrame, attempts: int = 3) -> int:
        """Replace a table's contents, then verify and return its row count.

        Rows are loaded into a staging table first. Each task inserts in one transaction, but if
        its executor is lost just after the commit, the retried task inserts duplicates. A row
        count mismatch therefore restarts the load. The target table is updated in a single
        transaction, so a failed load leaves it and its views intact.
        """
        spark = df.sparkSession
        staging_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
        df = checkpoint(df)
        expected_count = df.count()
        for name in (table, staging_table):
            self._writer(df.limit(0)).save(dbtable=name, mode="ignore")
        try:
            for _ in range(attempts):
                self._overwrite(staging_table, df)
                staged_count = self.row_count(spark, staging_table)
                if staged_count == expected_count:
                    break
            verify_row_count(staging_table, expected_count, staged_count)
            dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            columns = ", ".join(map(dialect.quoteIdentifier, df.columns))
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self._transact(spark, f"DELETE FROM {table}", insert_sql)
        finally:
            self._transact(spark, f"DROP TABLE {staging_table}")
        verify_row_count(table, expected_count, self.row_count(spark, table))
        return expected_count

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        limits = {"batchsize": self.batch_size, "numPartitions": self.max_connections}
        return df.write.format("jdbc").options(
            **{**self.options, **limits, "url": self.url}
        )

    def _overwrite(self, table: str, df: DataFrame) -> None:
        self._writer(df).save(dbtable=table, mode="overwrite")

    def _transact(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().executeUpdate(statement)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
