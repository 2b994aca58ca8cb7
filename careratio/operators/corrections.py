"""Validate, deduplicate and merge corrections to a release, and report their impact.

A correction replaces (`upsert`) or removes (`delete`) all rows for one facility and measure. The
latest `issued_at` wins, with ties going to the larger id, so the result is unaffected by arrival
order or redelivery.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, MEASURE_CONDITIONS, RiskPolicy
from careratio.functions import cells, exact
from careratio.operators.cleaning import parse_cells
from careratio.operators.features import with_penalty
from careratio.operators.joins import join_lookup
from careratio.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.schemas import CLEAN, KEY_COLUMNS, PENALTY, RATIO, RAW

UPSERT, DELETE = "upsert", "delete"

# A corrected table retains each key's latest correction, as a tombstone if it left no scored row,
# so that a late-arriving older correction cannot overwrite it.
CORRECTED_SCHEMA = {**CLEAN, "correction_id": "bigint", "issued_at": "timestamp"}


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("issued_at"), "no issue time")
        .when(cells.parse_identifier("facility_id").isNull(), "no facility id")
        .when(cells.is_missing("measure_name"), "no measure")
        .when(~cells.is_in("change_type", (UPSERT, DELETE)), "unknown change type")
    )


def get_invalid_corrections(feed: DataFrame) -> DataFrame:
    """Return the distinct feed rows that fail validation, with the rejection `reason`."""
    return (
        feed.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def parse_valid_corrections(
    feed: DataFrame, conditions: Mapping[str, str] = MEASURE_CONDITIONS
) -> DataFrame:
    """Parse valid feed rows to the clean types. Deletes get nulls in their non-key data columns."""
    metadata_cols = ("correction_id", "issued_at", "received_at", "change_type")
    is_upsert = F.col("change_type") == UPSERT
    masked_cols = {
        name: F.when(is_upsert, F.col(name)) for name in RAW if name not in KEY_COLUMNS
    }
    return parse_cells(
        feed.filter(_rejection_reason().isNull()).withColumns(masked_cols),
        conditions,
        metadata_cols,
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per key. Uses an aggregation, so it also works on streams."""
    value_cols = [name for name in corrections.columns if name not in KEY_COLUMNS]
    latest = F.max_by(F.struct(*value_cols), F.struct("issued_at", "correction_id"))
    return (
        corrections.groupBy(*KEY_COLUMNS)
        .agg(latest.alias("winner"))
        .select(*KEY_COLUMNS, "winner.*")
    )


def init_corrected_table(clean: DataFrame) -> DataFrame:
    """Create a corrected table from clean rows by adding null correction metadata columns."""
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in CORRECTED_SCHEMA.items()
        if name not in CLEAN
    }
    return clean.withColumns(null_cols)


def merge(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge valid corrections into a corrected table, or a projection of one.

    Columns that exist only in `target` are null in rows written by corrections.
    """
    is_uncorrected = F.isnull("correction_id")
    candidates = target.filter(~is_uncorrected).unionByName(
        corrections, allowMissingColumns=True
    )
    return upsert_corrections(
        target.filter(is_uncorrected),
        checkpoint_and_measure(
            get_latest_corrections(candidates.select(*target.columns))
        ),
    )


def upsert_corrections(target: DataFrame, latest_corrections: Measured) -> DataFrame:
    """Upsert each key's latest correction, replacing all existing rows with that key."""
    corrected_keys = latest_corrections.bounding(
        latest_corrections.frame.select(*KEY_COLUMNS)
    )
    unmatched = join_lookup(target, corrected_keys, KEY_COLUMNS, "left_anti")
    return unmatched.unionByName(latest_corrections.frame).select(*target.columns)


def get_active_rows(table: DataFrame) -> DataFrame:
    """Return the reader-facing view of a corrected table, without tombstones or `issued_at`."""
    return table.filter(F.col(RATIO).isNotNull()).drop("issued_at")


def correction_impact(
    clean: DataFrame, corrections: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each state's row count, HIGH count and penalties before and after valid corrections.

    Penalties are recomputed for each side, so they can change even in a state with no corrections.
    """
    baseline = init_corrected_table(clean).select(
        *KEY_COLUMNS, "state", RATIO, "correction_id", "issued_at"
    )
    corrected = get_active_rows(merge(baseline, corrections)).select(
        "state", RATIO, F.lit("after")
    )
    combined = baseline.select("state", RATIO, F.lit("before").alias("side")).union(
        corrected
    )
    ratio_counts = checkpoint_and_measure(combined.groupBy(*combined.columns).count())

    def weighted_sum(side: str, value: Column | int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("count") * value).otherwise(0))

    is_high = (F.col(RATIO) > policy.high_ratio).cast("int")
    cents = exact.to_cents(PENALTY)
    penalties = with_penalty(
        ratio_counts.frame, policy, per=["side"], census=ratio_counts
    )
    return penalties.groupBy("state").agg(
        weighted_sum("before", 1).alias("rows_before"),
        weighted_sum("after", 1).alias("rows_after"),
        weighted_sum("before", is_high).alias("high_before"),
        weighted_sum("after", is_high).alias("high_after"),
        (weighted_sum("before", cents) / 100).alias("penalty_before"),
        (weighted_sum("after", cents) / 100).alias("penalty_after"),
        ((weighted_sum("after", cents) - weighted_sum("before", cents)) / 100).alias(
            "penalty_change"
        ),
    )


def ratio_versions(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's corrected ratio from valid corrections.

    A correction that repeats the previous ratio creates no new version. Deletes have a null ratio.
    """
    issued_at = F.col("issued_at")
    deduped = corrections.groupBy(*KEY_COLUMNS, issued_at).agg(
        F.max("correction_id").alias("correction_id"),
        F.max_by(RATIO, "correction_id").alias(RATIO),
    )
    with_prior = with_running_aggregates(
        checkpoint_and_measure(deduped, KEY_COLUMNS),
        issued_at,
        prior=max_before(F.struct(issued_at, RATIO)),
    )
    is_changed = F.isnull("prior") | ~F.col(RATIO).eqNullSafe(F.col(f"prior.{RATIO}"))
    changes = checkpoint_and_measure(
        with_prior.filter(is_changed).drop("prior"), KEY_COLUMNS
    )
    versions = with_running_aggregates(
        changes, issued_at, earlier=count_before(), valid_to=min_after(issued_at)
    )
    return versions.select(
        *KEY_COLUMNS,
        (F.col("earlier") + 1).alias("version_no"),
        "correction_id",
        RATIO,
        issued_at.alias("valid_from"),
        "valid_to",
    )
