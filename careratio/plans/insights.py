"""Commentary jobs. Prompts and responses are written once, so reads never call the model."""

import logging
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careratio.commentary import prompts, replies
from careratio.commentary.audit import audit_commentary
from careratio.commentary.models import Model, RecordedModel
from careratio.config import HIGH
from careratio.operators.cleaning import select_existing_columns
from careratio.schemas import to_ddl
from careratio.sources import files
from careratio.sources.batches import AppendTable, replace_table
from careratio.sources.csv_files import write_and_read_csv
from careratio.sources.scratch import checkpoint, overwrite_table
from careratio.sources.warehouse import RECOMMENDATION_VIEW

RESPONSES = "responses"
INSIGHTS_CSV = "insights"
CARDS = "cards"
RECALL_QUEUE = "recall_queue"

_COMMENTARY_SCHEMA = {"ai_insight": "string", "ai_recommendation": "string"}
_INSIGHT_SCHEMA = prompts.CANDIDATE_COLUMNS | _COMMENTARY_SCHEMA

_BACKFILL_SCHEMA = """
    facility_id bigint, measure_name string, state string, risk_score double,
    status string, ai_insight string, ai_recommendation string
"""

_log = logging.getLogger(__name__)


class InsightRun(NamedTuple):
    """Outputs of a batch run: rows with commentary, example cards and a single-row summary."""

    insights: DataFrame
    cards: DataFrame
    summary: DataFrame


def save_responses(prompts_df: DataFrame, model: Model, target: str) -> DataFrame:
    """Call the model for every prompt, then save and return the responses."""
    return overwrite_table(
        model.answer(prompts_df.drop("facts")), f"{target}/{RESPONSES}"
    )


def run_batch(
    spark: SparkSession,
    model: Model | None,
    target: str,
    limit: int = 50,
    view: str = RECOMMENDATION_VIEW,
) -> InsightRun:
    """Generate commentary for the highest-risk rows in `view`, overwriting previous outputs."""
    if model is None:
        raise ValueError("No language model is configured")
    if not spark.catalog.tableExists(view):
        raise ValueError(f"There is no view {view}; publish the views first")

    candidates_df = prompts.query_candidates(spark, HIGH, limit, view)
    responses_df = save_responses(
        prompts.with_batch_prompt(candidates_df), model, target
    )
    commentary_df = replies.with_commentary(responses_df)
    insights_df = write_and_read_csv(
        select_existing_columns(commentary_df, _INSIGHT_SCHEMA),
        f"{target}/{INSIGHTS_CSV}",
    )
    cards_df = replies.build_insight_cards(commentary_df)
    cards_df.select("card").write.mode("overwrite").text(f"{target}/{CARDS}")
    summary_df = replies.summarize_run(commentary_df)
    _log.info("Commentary finished: %s", summary_df.first().asDict())
    return InsightRun(insights_df, cards_df, summary_df)


def comment_on_high_risk(
    recommendations_df: DataFrame,
    model: Model | None,
    target: str,
    rows_per_chunk: int = 200,
) -> DataFrame:
    """Generate commentary for every HIGH risk row, or placeholder text if `model` is None.

    Results are committed per chunk, so a rerun with the same `target` resumes after the last one.
    """
    if model is None:
        return replies.with_placeholder_commentary(
            prompts.build_high_risk_prompts(recommendations_df)
        ).select(*_INSIGHT_SCHEMA)
    backfill = InsightBackfill(
        recommendations_df.sparkSession, target, to_ddl(_INSIGHT_SCHEMA)
    )
    return backfill.plan(recommendations_df, rows_per_chunk).run(model)


def queue_faulty_commentary(
    spark: SparkSession,
    recorded_model: RecordedModel,
    target: str,
    view: str = RECOMMENDATION_VIEW,
) -> DataFrame:
    """Audit the recorded response for every HIGH risk row, and replace the retry queue."""
    audited_df = audit_commentary(
        prompts.query_candidates(spark, HIGH, None, view), recorded_model
    )
    replace_table(
        audited_df.filter(F.col("queue_place").isNotNull()), f"{target}/{RECALL_QUEUE}"
    )
    return audited_df


def answer_requests(
    recommendations_df: DataFrame,
    request_log_df: DataFrame,
    model: Model | None,
    target: str,
) -> DataFrame:
    """Generate commentary for dashboard user requests, or placeholder text if `model` is None."""
    output_cols = ("request_id", "facility_id", "condition_name", "risk_score")
    prompts_df = select_existing_columns(
        prompts.build_request_prompts(recommendations_df, request_log_df),
        (*output_cols, "recommended_action", "prompt"),
    )
    if model is None:
        return replies.with_placeholder_commentary(prompts_df).select(
            *output_cols, *_COMMENTARY_SCHEMA
        )
    responses_df = save_responses(prompts_df, model, target)
    return replies.with_commentary(responses_df, show_errors=True).select(
        *output_cols, *_COMMENTARY_SCHEMA
    )


class InsightBackfill:
    """Resumable backfill that generates commentary for every HIGH risk row.

    `plan` materializes the prompts and partitions them into chunks; `run` commits one chunk at a
    time and skips completed ones. Rows whose model call failed are also saved and are not retried.
    After a crash, only the calls for the in-progress chunk may be repeated.
    """

    def __init__(
        self, spark: SparkSession, target: str, schema: str = _BACKFILL_SCHEMA
    ):
        self.spark = spark
        self.queue = f"{target}/queue"
        self.table = AppendTable(spark, f"{target}/commentary", schema)

    def plan(
        self,
        recommendations_df: DataFrame,
        rows_per_chunk: int = 1000,
        min_chunks: int = 3,
    ) -> "InsightBackfill":
        """Queue prompts for the HIGH risk rows, unless this backfill has already been planned."""
        marker_path = f"{self.queue}/_PLANNED"
        if not files.exists(self.spark, marker_path):
            prompts_df = checkpoint(
                prompts.build_high_risk_prompts(recommendations_df).drop("facts")
            )
            num_chunks = max(min_chunks, ceil(prompts_df.count() / rows_per_chunk))
            chunked_df = prompts_df.withColumn(
                "chunk", F.floor(F.rand(seed=0) * num_chunks)
            )
            writer = chunked_df.hint("rebalance", "chunk").write.mode("overwrite")
            writer.partitionBy("chunk").parquet(self.queue)
            files.touch(self.spark, marker_path)
        return self

    def pending(self) -> list[int]:
        """Return the IDs of chunks that have not been committed yet."""
        chunk_dirs = files.glob(self.spark, f"{self.queue}/chunk=*")
        queued_ids = {int(chunk_dir.rpartition("=")[2]) for chunk_dir in chunk_dirs}
        return sorted(queued_ids.difference(self.table.finished()))

    def run(self, model: Model, max_chunks: int | None = None) -> DataFrame:
        """Process pending chunks, up to `max_chunks` if given, and return all committed rows."""
        for chunk_id in self.pending()[:max_chunks]:
            prompts_df = self.spark.read.parquet(f"{self.queue}/chunk={chunk_id}")
            self.table.write(
                replies.with_commentary(model.answer(prompts_df)), chunk_id
            )
        return self.table.read()
