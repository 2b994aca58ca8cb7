"""End-to-end pipeline from a source file to reports, tables, views, extracts and commentary."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.commentary.models import Model
from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.plans import audits, etl, extracts, insights, publish
from careratio.sources import files
from careratio.sources.csv_files import read_text_csv
from careratio.sources.release_csv import read_release
from careratio.sources.scratch import staging_dir, write_intermediate_table
from careratio.sources.warehouse import FACT_TABLE, Warehouse

# Output directories under the target, alongside the ETL outputs.
PROFILE = "eda_report"
QUALITY = "quality_report"
EXTRACTS = "extracts"
COMMENTARY = "commentary"

_INSIGHTS = f"{COMMENTARY}/{insights.INSIGHTS_CSV}"

_log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage and its output directories, relative to the target."""

    name: str
    run: Callable[[], object]
    outputs: tuple[str, ...]


@dataclass
class Refresh:
    """A pipeline run from the CSV `source` into `target`. Rerun with the same `run_id` to resume.

    A completed stage writes a marker file named after the run ID to each of its output directories.
    Overwriting a directory removes the marker first, so partial output is never treated as
    complete. A new `run_id` reruns every stage.
    """

    spark: SparkSession
    source: str
    target: str
    run_id: str
    model: Model | None = None
    settings: Settings = DEFAULT_SETTINGS

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the unfinished stages, up to `stop_after` if given, and return their names."""
        with staging_dir(self.spark) as staging_path:

            @cache
            def get_raw_df() -> DataFrame:
                """Parse and stage the source once for the three stages that scan it."""
                parsed_df = read_release(self.spark, self.source, staging_path)
                return write_intermediate_table(parsed_df, f"{staging_path}/raw")

            stages = self._stages(get_raw_df)
            if stop_after is not None:
                stages = stages[
                    : [stage.name for stage in stages].index(stop_after) + 1
                ]
            return [stage.name for stage in stages if self._run_unless_finished(stage)]

    def output_counts(self) -> DataFrame:
        """Read every saved output back and count its rows."""
        csv_dirs = {
            PROFILE: PROFILE,
            etl.CLEAN_CSV: etl.CLEAN_CSV,
            etl.FEATURES_CSV: etl.FEATURES_CSV,
            **{name: f"{EXTRACTS}/{name}" for name in extracts.EXTRACTS},
        }
        if self.model is not None:
            csv_dirs["batch_insights"] = _INSIGHTS
        output_dfs = {
            name: read_text_csv(self.spark, f"{self.target}/{csv_dir}")
            for name, csv_dir in csv_dirs.items()
        }
        output_dfs[QUALITY] = self.spark.read.json(
            f"{self.target}/{QUALITY}", "verdict string"
        )
        output_dfs["etl_fact_load"] = self._warehouse.read(FACT_TABLE)
        count_dfs = (
            df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
            for name, df in output_dfs.items()
        )
        return reduce(DataFrame.union, count_dfs)

    def _stages(self, get_raw_df: Callable[[], DataFrame]) -> list[Stage]:
        """Build the stages in order. Views are session-scoped, so `publish` is never skipped."""
        target, settings = self.target, self.settings

        def profile_source() -> None:
            audits.save_profile(get_raw_df(), f"{target}/{PROFILE}", settings)

        def check_quality() -> None:
            audits.save_quality_report(get_raw_df(), f"{target}/{QUALITY}", settings)

        def export_extracts() -> None:
            fact_df = self._warehouse.read(FACT_TABLE)
            extracts.export_extracts(fact_df, f"{target}/{EXTRACTS}", settings)

        def generate_commentary() -> None:
            insights.run_batch(self.spark, self.model, f"{target}/{COMMENTARY}")

        load_outputs = (
            etl.CLEAN_CSV,
            etl.FEATURES_CSV,
            f"{etl.WAREHOUSE}/{FACT_TABLE}",
        )
        stages = [
            Stage("profile", profile_source, (PROFILE,)),
            Stage("check", check_quality, (QUALITY,)),
            Stage(
                "load",
                lambda: etl.load_rows(get_raw_df(), target, settings),
                load_outputs,
            ),
            Stage(
                "publish", lambda: publish.publish_views(self._warehouse, settings), ()
            ),
            Stage(
                "export",
                export_extracts,
                tuple(f"{EXTRACTS}/{name}" for name in extracts.EXTRACTS),
            ),
        ]
        if self.model is None:
            _log.warning(
                "No language model is configured, so there will be no commentary"
            )
            return stages
        return [
            *stages,
            Stage(
                "comment",
                generate_commentary,
                (_INSIGHTS, f"{COMMENTARY}/{insights.CARDS}"),
            ),
        ]

    def _run_unless_finished(self, stage: Stage) -> bool:
        marker_paths = [
            f"{self.target}/{output_dir}/_RUN_{self.run_id}"
            for output_dir in stage.outputs
        ]
        if marker_paths and all(
            files.exists(self.spark, marker_path) for marker_path in marker_paths
        ):
            _log.info("Skipping the finished stage %s", stage.name)
            return False
        _log.info("Running the stage %s", stage.name)
        stage.run()
        for marker_path in marker_paths:
            files.touch(self.spark, marker_path)
        return True

    @cached_property
    def _warehouse(self) -> Warehouse:
        return etl.open_warehouse(self.spark, self.target)
