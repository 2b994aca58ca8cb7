"""Dashboard serving layer: publish the KPI cube and load the views, with a CSV fallback."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.functions import exact
from careratio.operators.dashboard import kpi_cube
from careratio.plans.extracts import EXTRACTS, read_extract
from careratio.sources.batches import replace_table
from careratio.sources.scratch import checkpoint

# Ordered smallest first to fail fast on a broken source before copying the largest dataset.
DATASETS = ("national_summary", "state_scorecard", "hospital_recommendations")

KPI_CUBE = "kpi_cube"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServingData:
    """The three serving datasets and their common source, either `views` or `csv`."""

    source: str
    datasets: Mapping[str, DataFrame]

    def control_totals(self) -> DataFrame:
        """Return the source, row count and total penalty of each dataset."""
        totals = (
            df.agg(
                F.lit(name).alias("dataset"),
                F.lit(self.source).alias("source"),
                F.count("*").alias("row_count"),
                exact.sum_amounts(EXTRACTS[name].penalty).alias("penalty_total"),
            )
            for name, df in self.datasets.items()
        )
        return reduce(DataFrame.union, totals)


def load_serving(
    spark: SparkSession, read_view: Callable[[str], DataFrame] | None, extracts_dir: str
) -> ServingData:
    """Load all datasets from the views, or all from `extracts_dir` if any view is unavailable.

    `read_view` is `spark.table` for session views, a database reader, or None to skip the views.
    Data is checkpointed eagerly to shared storage so that read errors surface here rather than
    during a user request. If the extracts are also unreadable, that error is raised.
    """
    if read_view is not None:
        try:
            datasets = {
                name: checkpoint(read_view(EXTRACTS[name].view)) for name in DATASETS
            }
            return ServingData("views", datasets)
        except Exception as error:
            _log.warning(
                "The views are unreadable (%s); using the extracts",
                type(error).__name__,
            )
    datasets = {
        name: checkpoint(read_extract(spark, extracts_dir, name)) for name in DATASETS
    }
    return ServingData("csv", datasets)


def publish_kpi_cube(kpis_df: DataFrame, target: str) -> DataFrame:
    """Overwrite and return the table of KPI cards per filter selection under `target`."""
    return replace_table(kpi_cube(kpis_df), f"{target}/{KPI_CUBE}")
