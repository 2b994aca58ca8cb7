"""Command-line interface: one subcommand per batch job, plus `query` for named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from careratio.commentary.models import (
    MODEL_NAME,
    MODEL_URL,
    Model,
    RecordedModel,
    configured_model,
)
from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.operators.cleaning import clean
from careratio.plans import (
    audits,
    etl,
    extracts,
    ingest,
    insights,
    publish,
    refresh,
    serving,
)
from careratio.plans.backfill import backfill_releases
from careratio.plans.consolidate import consolidate
from careratio.plans.merge import CorrectedRelease, record_ratio_versions
from careratio.queries.catalog import named_queries
from careratio.session import build_session
from careratio.sources import landed
from careratio.sources.folder import DataFolder
from careratio.sources.jdbc import JDBC_URL, Database
from careratio.sources.release_csv import read_release
from careratio.sources.warehouse import FACT_TABLE, KPI_VIEW, RECOMMENDATION_VIEW

_MAX_DISPLAY_ROWS = 60


class Commands:
    """Subcommand handlers. Each may return a DataFrame to display or save."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = DEFAULT_SETTINGS
        if options.settings:
            folder = DataFolder(spark, options.settings)
            self.settings = Settings(folder.states, folder.conditions, folder.rules)

    def inspect(self) -> DataFrame:
        """Show the size, record count and header of each CSV file in SOURCE."""
        return landed.inspect_files(
            landed.read_landing_folder(self.spark, self.options.source)
        )

    def ingest(self) -> None:
        """Ingest new CSV files from SOURCE into one raw table, regardless of column order."""
        files = landed.read_landing_folder(self.spark, self.options.source)
        ingest.ingest_files(files, self.options.target)

    def screen(self) -> DataFrame:
        """Split SOURCE into a raw table and records rejected for having too many fields."""
        screened_df = audits.screen_source(
            self.spark, self.options.source, self.options.target
        )
        return screened_df.groupBy("status", "field_count").count()

    def profile(self) -> DataFrame:
        """Save a data profile of the release in SOURCE."""
        return audits.save_profile(
            self._raw(), self._path(refresh.PROFILE), self.settings
        )

    def check(self) -> DataFrame:
        """Run the seven quality checks on SOURCE and save the report."""
        return audits.save_quality_report(
            self._raw(), self._path(refresh.QUALITY), self.settings
        )

    def quarantine(self) -> DataFrame:
        """Split SOURCE into accepted and quarantined rows."""
        return audits.quarantine(self._raw(), self.options.target, self.settings)

    def load(self) -> None:
        """Clean SOURCE, add features and load the warehouse and any configured JDBC database."""
        warehouse = etl.load_rows(self._raw(), self.options.target, self.settings)
        if url := self.spark.conf.get(JDBC_URL, None):
            Database(url).replace(FACT_TABLE, warehouse.read(FACT_TABLE))

    def sql(self) -> DataFrame:
        """Run STATEMENT against the fact table and views of a loaded TARGET."""
        self._publish()
        return self.spark.sql(self.options.statement)

    def export(self) -> DataFrame:
        """Export CSV extracts from a loaded TARGET."""
        fact_df = etl.open_warehouse(self.spark, self.options.target).read(FACT_TABLE)
        extracts.export_extracts(fact_df, self._path(refresh.EXTRACTS), self.settings)
        return extracts.reconcile_extracts(self.spark, self._path(refresh.EXTRACTS))

    def comment(self) -> DataFrame:
        """Generate LLM commentary for the highest-risk rows of a loaded TARGET."""
        self._publish()
        return insights.run_batch(
            self.spark, self._model(), self._path(refresh.COMMENTARY)
        ).summary

    def annotate(self) -> DataFrame:
        """Generate LLM commentary for all HIGH rows of a loaded TARGET. Reuse RUN_ID to resume."""
        self._publish()
        recommendations_df = self.spark.table(RECOMMENDATION_VIEW)
        output_dir = self._path(f"{refresh.COMMENTARY}/run-{self.options.run_id}")
        return insights.comment_on_high_risk(
            recommendations_df, self._model(), output_dir
        )

    def audit(self) -> DataFrame:
        """Validate replies logged in DATA_DIR against a loaded TARGET and queue invalid ones."""
        self._publish()
        log_df = DataFolder(self.spark, self.options.data_dir).replies
        recorded_model = RecordedModel.of_batch_calls(log_df)
        output_dir = self._path(refresh.COMMENTARY)
        return insights.queue_faulty_commentary(self.spark, recorded_model, output_dir)

    def cube(self) -> DataFrame:
        """Rebuild the dashboard KPI cube for a loaded TARGET."""
        self._publish()
        return serving.publish_kpi_cube(self.spark.table(KPI_VIEW), self.options.target)

    def refresh(self) -> DataFrame:
        """Profile, check, load, publish, export and generate commentary. Reuse RUN_ID to resume."""
        pipeline = refresh.Refresh(
            self.spark,
            self.options.source,
            self.options.target,
            self.options.run_id,
            configured_model(self.spark),
            self.settings,
        )
        pipeline.run()
        return pipeline.output_counts()

    def merge(self) -> DataFrame:
        """Merge the correction feed in DATA_DIR into TARGET, loading the release if needed."""
        data = DataFolder(self.spark, self.options.data_dir)
        table = CorrectedRelease(self.spark, self.options.target)
        if not table.releases.finished():
            table.load(clean(data.raw, self.settings.conditions))
        return table.merge(data.corrections, self.settings.conditions).read()

    def consolidate(self) -> DataFrame:
        """Combine the release, landed files and corrections in DATA_DIR into one fact table."""
        data = DataFolder(self.spark, self.options.data_dir)
        target = self.options.target
        return consolidate(
            data.raw, data.landed_files, data.corrections, target, self.settings
        )

    def history(self) -> DataFrame:
        """Add the correction feed in DATA_DIR to the ratio version history in TARGET."""
        corrections_df = DataFolder(self.spark, self.options.data_dir).corrections
        return record_ratio_versions(corrections_df, self.options.target)

    def archive(self) -> None:
        """Backfill the multi-year table TARGET with missing releases archived in DATA_DIR."""
        history_df = DataFolder(self.spark, self.options.data_dir).history
        backfill_releases(history_df, self.options.target, self.settings)

    def query(self) -> DataFrame:
        """Run the query NAME over the input tables in DATA_DIR."""
        return named_queries()[self.options.name](self.spark, self.options.data_dir)

    def _raw(self) -> DataFrame:
        return read_release(self.spark, self.options.source)

    def _model(self) -> Model:
        model = configured_model(self.spark)
        if model is None:
            raise SystemExit(
                f"No language model is configured; set {MODEL_URL} and {MODEL_NAME}"
            )
        return model

    def _path(self, subdir: str) -> str:
        return f"{self.options.target}/{subdir}"

    def _publish(self) -> None:
        publish.publish_views(
            etl.open_warehouse(self.spark, self.options.target), self.settings
        )


_COMMAND_ARGUMENTS: dict[Callable[[Commands], DataFrame | None], tuple[str, ...]] = {
    Commands.inspect: ("source",),
    Commands.ingest: ("source", "target"),
    Commands.screen: ("source", "target"),
    Commands.profile: ("source", "target"),
    Commands.check: ("source", "target"),
    Commands.quarantine: ("source", "target"),
    Commands.load: ("source", "target"),
    Commands.sql: ("target", "statement"),
    Commands.export: ("target",),
    Commands.comment: ("target",),
    Commands.annotate: ("target", "run_id"),
    Commands.audit: ("data_dir", "target"),
    Commands.cube: ("target",),
    Commands.refresh: ("source", "target", "run_id"),
    Commands.merge: ("data_dir", "target"),
    Commands.consolidate: ("data_dir", "target"),
    Commands.history: ("data_dir", "target"),
    Commands.archive: ("data_dir", "target"),
    Commands.query: ("name", "data_dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", help="folder with the three settings tables"
    )
    common_parser.add_argument(
        "--output", help="save the result as a new Parquet table"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(
        "careratio", description="Hospital readmission analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMAND_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, parents=[common_parser]
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            choices = named_queries() if argument == "name" else None
            subparser.add_argument(argument, metavar=argument.upper(), choices=choices)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careratio").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in options.conf))
    result_df = options.command(Commands(spark, options))
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
