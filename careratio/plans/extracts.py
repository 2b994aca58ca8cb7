"""CSV extracts of four views, for BI tools and as the dashboard's fallback."""

from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio import schemas
from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.functions import exact
from careratio.operators import views
from careratio.plans.together import run_concurrently
from careratio.sources import warehouse
from careratio.sources.csv_files import read_csv, read_text_csv, write_csv


class Extract(NamedTuple):
    """An extract's source view, schema, and the penalty column summed for its control total.

    A `bulk` extract has one record per fact row.
    """

    view: str
    schema: schemas.Schema
    penalty: str
    bulk: bool = False


EXTRACTS = {
    "hospital_kpis": Extract(
        warehouse.KPI_VIEW, schemas.KPIS, "penalty_cost", bulk=True
    ),
    "hospital_recommendations": Extract(
        warehouse.RECOMMENDATION_VIEW,
        schemas.RECOMMENDATIONS,
        "penalty_cost",
        bulk=True,
    ),
    "national_summary": Extract(
        warehouse.NATIONAL_VIEW, schemas.NATIONAL_SUMMARY, "total_penalty_usd"
    ),
    "state_scorecard": Extract(
        warehouse.SCORECARD_VIEW, schemas.STATE_SCORECARD, "total_penalty_usd"
    ),
}


def export_extracts(
    fact_df: DataFrame, extracts_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Overwrite the four extracts in `extracts_dir` with views of a materialized fact table."""
    kpis_df = views.hospital_kpis(fact_df, settings)
    extract_dfs = {
        "hospital_kpis": kpis_df,
        "hospital_recommendations": views.hospital_recommendations(kpis_df, settings),
        "national_summary": views.national_summary(fact_df),
        "state_scorecard": views.state_scorecard(fact_df),
    }
    write_tasks = (
        partial(write_csv, df, f"{extracts_dir}/{name}", EXTRACTS[name].bulk)
        for name, df in extract_dfs.items()
    )
    run_concurrently(fact_df.sparkSession, *write_tasks)


def read_extract(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    """Read an extract using its declared schema."""
    return read_csv(
        spark, f"{extracts_dir}/{name}", schemas.to_ddl(EXTRACTS[name].schema)
    )


def reconcile_extracts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Read back each extract's files and return its header and control totals."""

    def compute_control_totals(name: str) -> DataFrame:
        df = read_extract(spark, extracts_dir, name)
        header = ",".join(read_text_csv(spark, f"{extracts_dir}/{name}").columns)
        null_count = reduce(
            add, (F.count_if(F.isnull(col_name)) for col_name in df.columns)
        )
        return df.agg(
            F.lit(name).alias("extract_name"),
            F.lit(header).alias("header"),
            F.count("*").alias("row_count"),
            exact.sum_amounts(EXTRACTS[name].penalty).alias("penalty_total"),
            null_count.alias("null_cells"),
        )

    return reduce(DataFrame.union, map(compute_control_totals, EXTRACTS))
