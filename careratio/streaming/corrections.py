"""Streaming jobs that track the latest correction per key and alert on new HIGH ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import (
    DEFAULT_POLICY,
    DEFAULT_SETTINGS,
    HIGH,
    RiskPolicy,
    Settings,
)
from careratio.functions import risk
from careratio.operators import corrections
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.schemas import KEY_COLUMNS, RATIO
from careratio.sources.batches import UpsertTable
from careratio.streaming.job import StreamJob, create_batch_writer, create_upsert_job
from careratio.streaming.release import PinnedRelease

_ALERT_SCHEMA = """
    facility_id bigint, measure_name string, correction_id bigint, received_at timestamp,
    new_ratio double, release_ratio double, recommended_action string
"""


def latest_corrections(
    feed_df: DataFrame, target: str, policy: RiskPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Build a job that maintains the latest correction for each key.

    Deletes are kept as tombstones so that an older upsert cannot restore the key.
    """
    valid_df = corrections.parse_valid_corrections(feed_df).select(
        *KEY_COLUMNS, "correction_id", "issued_at", "change_type", "state", RATIO
    )
    tier = risk.risk_tier(F.col(RATIO), policy)
    return create_upsert_job(
        corrections.get_latest_corrections(valid_df).withColumn("risk_tier", tier),
        KEY_COLUMNS,
        target,
    )


def high_risk_alerts(
    feed_df: DataFrame,
    clean: DataFrame,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamJob:
    """Build a job that alerts once per key corrected to HIGH that was not HIGH in release `clean`.

    Each alert records the first such correction received and is never retracted.
    """
    release = PinnedRelease(clean, target)
    alerts_table = UpsertTable(
        clean.sparkSession, f"{target}/table", _ALERT_SCHEMA, KEY_COLUMNS
    )
    high_threshold = settings.policy.high_ratio
    condition = risk.translate(F.col("measure_name"), settings.conditions)
    action = risk.first_matching_rule(F.lit(HIGH), condition, settings.rules)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = checkpoint_and_measure(batch_df)
        max_ratios_df = (
            release.rows_of(candidates)
            .groupBy(*KEY_COLUMNS)
            .agg(F.max(RATIO).alias("release_ratio"))
        )
        new_alerts_df = join_lookup(
            candidates.frame, candidates.bounding(max_ratios_df), KEY_COLUMNS
        ).filter(F.isnull("release_ratio") | (F.col("release_ratio") <= high_threshold))
        alerts_table.write(
            new_alerts_df.withColumn("recommended_action", action), batch_id
        )

    first_correction = F.min(
        F.struct("correction_id", "received_at", F.col(RATIO).alias("new_ratio"))
    )
    first_high_df = (
        corrections.parse_valid_corrections(feed_df)
        .filter(F.col(RATIO) > high_threshold)
        .groupBy(*KEY_COLUMNS)
        .agg(first_correction.alias("first"))
        .select(*KEY_COLUMNS, "first.*")
    )
    return StreamJob(
        create_batch_writer(first_high_df, target, write_batch), alerts_table.read
    )
