"""LLM commentary queries. Replies are replayed from the service log, except in the live query."""

from pyspark.sql import DataFrame, SparkSession

from careratio.commentary import prompts, replies
from careratio.commentary.models import RecordedModel, configured_model
from careratio.plans import insights
from careratio.queries.release import Release
from careratio.schemas import KEY_COLUMNS
from careratio.sources.folder import DataFolder
from careratio.sources.scratch import make_unique_path
from careratio.sources.warehouse import KPI_VIEW, RECOMMENDATION_VIEW


def _batch_run(
    spark: SparkSession, data_dir: str, view: str = RECOMMENDATION_VIEW
) -> insights.InsightRun:
    release = Release(spark, data_dir)
    (
        release.kpis if view == KPI_VIEW else release.recommendations
    ).createOrReplaceTempView(view)
    model = RecordedModel.of_batch_calls(release.replies)
    return insights.run_batch(
        spark, model, make_unique_path(spark, "insights"), view=view
    )


def insight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 50 riskiest HIGH rows from the recommendation view using parameterized SQL."""
    Release(spark, data_dir).recommendations.createOrReplaceTempView(
        RECOMMENDATION_VIEW
    )
    return prompts.query_candidates(spark).select(*prompts.CANDIDATE_COLUMNS)


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model prompt for each HIGH-tier row."""
    return prompts.build_high_risk_prompts(Release(spark, data_dir).kpis).select(
        *KEY_COLUMNS, "facts", "prompt"
    )


def request_prompt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics included in the prompt for each dashboard commentary request."""
    release = Release(spark, data_dir)
    prompts_df = prompts.build_request_prompts(release.kpis, release.requests)
    return prompts_df.select("request_id", *KEY_COLUMNS, "facts")


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into an insight and a recommendation."""
    return replies.parse_log(DataFolder(spark, data_dir).replies)


def batch_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate insights for the 50 riskiest rows and save them with three example cards."""
    return _batch_run(spark, data_dir).insights


def insight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three example cards saved by a commentary run."""
    return _batch_run(spark, data_dir).cards


def insight_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success count, error count and coverage of a commentary run.

    These metrics do not depend on the recommended actions, so the KPI view is sufficient.
    """
    return _batch_run(spark, data_dir, KPI_VIEW).summary


def commentary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded reply for each HIGH-tier row and queue the rows that need a retry."""
    release = Release(spark, data_dir)
    release.recommendations.createOrReplaceTempView(RECOMMENDATION_VIEW)
    model = RecordedModel.of_batch_calls(release.replies)
    return insights.queue_faulty_commentary(
        spark, model, make_unique_path(spark, "audit")
    )


def on_demand_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a response for each dashboard commentary request."""
    release = Release(spark, data_dir)
    model = RecordedModel.of_requests(release.replies)
    target = make_unique_path(spark, "on-demand")
    return insights.answer_requests(
        release.recommendations, release.requests, model, target
    )


def insight_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill insights for all HIGH-tier rows in two runs: stop after one chunk, then resume."""
    release = Release(spark, data_dir)
    target = make_unique_path(spark, "backfill")
    model = RecordedModel.of_batch_calls(release.replies)
    # Recorded replies are free to replay, so chunks can be much larger than for a live model.
    initial_run = insights.InsightBackfill(spark, target)
    initial_run.plan(release.recommendations, rows_per_chunk=10**8).run(
        model, max_chunks=1
    )
    return insights.InsightBackfill(spark, target).run(model)


def live_model_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate insights for all HIGH-tier rows using the model at `spark.careratio.model.url`.

    If the URL is unset, no calls are made and each row gets a notice and its rule-based action.
    """
    recommendations_df = Release(spark, data_dir).recommendations
    target = make_unique_path(spark, "live-insights")
    return insights.comment_on_high_risk(
        recommendations_df, configured_model(spark), target
    )
