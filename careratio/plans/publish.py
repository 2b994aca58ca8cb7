"""Register the fact table and its six serving views as temporary views for SQL users."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.operators import profiles, views
from careratio.operators.kpis import with_actions
from careratio.sources.warehouse import (
    FACT_TABLE,
    HIGH_RISK_VIEW,
    KPI_VIEW,
    NATIONAL_VIEW,
    PROFILE_VIEW,
    PUBLISHED_RELATIONS,
    RECOMMENDATION_VIEW,
    SCORECARD_VIEW,
    Warehouse,
)


def publish_views(warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Create or replace the session's temporary views in dependency order.

    The views are not materialized, so they reflect every reload of the warehouse's fact table.
    """

    def register_view(name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(name)
        return warehouse.spark.table(name)

    fact_df = register_view(FACT_TABLE, warehouse.read(FACT_TABLE))
    kpis_df = register_view(KPI_VIEW, views.hospital_kpis(fact_df, settings))
    register_view(
        RECOMMENDATION_VIEW, views.hospital_recommendations(kpis_df, settings)
    )
    register_view(
        NATIONAL_VIEW,
        views.national_summary(fact_df).orderBy(F.desc("national_avg_ratio")),
    )
    register_view(SCORECARD_VIEW, views.state_scorecard(fact_df))
    register_view(HIGH_RISK_VIEW, views.high_risk_hospitals(fact_df))
    register_view(
        PROFILE_VIEW, profiles.profile_view(with_actions(kpis_df, settings.rules))
    )


def count_objects(
    spark: SparkSession, names: Iterable[str] = PUBLISHED_RELATIONS
) -> DataFrame:
    """Query each table or view by name, and return its row and column counts."""

    def count_rows_and_columns(name: str) -> DataFrame:
        df = spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})
        return df.agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )

    return reduce(DataFrame.union, map(count_rows_and_columns, names))
