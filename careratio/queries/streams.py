"""Replay each streaming job over its archived feed, stopping and restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careratio.config import Settings
from careratio.queries.release import Release
from careratio.sources.folder import DataFolder
from careratio.sources.scratch import make_unique_path
from careratio.streaming import corrections, landed, monitors, requests, scorecard
from careratio.streaming.job import replay


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV files as they land, loading each delivery once."""
    data = DataFolder(spark, data_dir)
    target = make_unique_path(spark, "landed")
    job = partial(landed.clean_landed_files, target=target, conditions=data.conditions)
    return replay(job, data.landed_files)


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest correction for each facility and measure."""
    job = partial(
        corrections.latest_corrections, target=make_unique_path(spark, "latest")
    )
    return replay(job, DataFolder(spark, data_dir).corrections)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of late and invalid corrections."""
    data = DataFolder(spark, data_dir)
    target = make_unique_path(spark, "feed-quality")
    settings = Settings(states=data.states, conditions=data.conditions)
    job = partial(monitors.feed_quality, target=target, settings=settings)
    return replay(job, data.corrections)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a correction moves a facility and measure into the HIGH tier."""
    release = Release(spark, data_dir)
    job = partial(
        corrections.high_risk_alerts,
        clean=release.scored,
        target=make_unique_path(spark, "alerts"),
        settings=Settings(conditions=release.conditions, rules=release.rules),
    )
    return replay(job, release.corrections)


def stream_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each state's mean ratio, tier counts and rank as corrections arrive."""
    release = Release(spark, data_dir)
    target = make_unique_path(spark, "scorecard")
    job = partial(scorecard.live_scorecard, clean=release.scored, target=target)
    return replay(job, release.corrections)


def stream_model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute counts of model calls, failures and rate limit violations."""
    job = partial(monitors.model_usage, target=make_unique_path(spark, "model-usage"))
    return replay(job, DataFolder(spark, data_dir).replies)


def stream_request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which commentary requests received a reply within five minutes."""
    data = DataFolder(spark, data_dir)
    job = partial(requests.request_outcomes, target=make_unique_path(spark, "outcomes"))
    return replay(job, data.requests, data.replies)
