"""Incrementally update the state scorecard from corrections without re-aggregating the release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, TIERS, RiskPolicy
from careratio.functions import risk, totals
from careratio.operators import corrections
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.operators.views import with_state_rank
from careratio.schemas import KEY_COLUMNS, RATIO, to_ddl
from careratio.sources.batches import SnapshotTable, UpsertTable
from careratio.sources.scratch import checkpoint
from careratio.streaming.job import StreamJob, create_batch_writer
from careratio.streaming.release import PinnedRelease

_TIER_COUNT_COLUMNS = {tier: f"{tier.lower()}_risk_count" for tier in TIERS}

# Running totals per state. Ratios are summed as integers, so retractions leave no rounding error.
# The sum of large values (`outsized`) can drift, so it is reset when the last one is retracted.
_TOTALS_SCHEMA = {
    "total_records": "bigint",
    **dict.fromkeys(_TIER_COUNT_COLUMNS.values(), "bigint"),
    **totals.PARTIAL_SUM_COLUMNS,
    "outsized_rows": "bigint",
}

_OUTPUT_COLUMNS = (
    "state",
    "total_records",
    "avg_ratio",
    *_TIER_COUNT_COLUMNS.values(),
    "state_rank",
)


def live_scorecard(
    feed: DataFrame, clean: DataFrame, target: str, policy: RiskPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Maintain each state's mean ratio, tier counts and rank as the release `clean` is corrected.

    For each affected key, a batch retracts the previous correction, or the release's rows if there
    is none, and adds the latest correction.
    """
    spark = clean.sparkSession
    valid_corrections = corrections.parse_valid_corrections(feed).select(
        *KEY_COLUMNS, "correction_id", "issued_at", "state", RATIO
    )
    release = PinnedRelease(clean, target)
    latest_table = UpsertTable(
        spark, f"{target}/winners", to_ddl(dict(valid_corrections.dtypes)), KEY_COLUMNS
    )
    schema = (
        f"state string, {to_ddl(_TOTALS_SCHEMA)}, avg_ratio double, state_rank bigint"
    )
    scorecard = SnapshotTable(spark, f"{target}/table", schema)
    # Version 0 is the uncorrected release, and micro-batch n writes version n + 1.
    baseline = release.all_rows().withColumn("sign", F.lit(1))
    scorecard.write(_rank_states(_compute_deltas(baseline, policy)), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint_and_measure(corrections.get_latest_corrections(batch_df))
        previous = checkpoint(latest_table.rows_of(updates, before=batch_id))
        corrected_keys = updates.bounding(previous.select(*KEY_COLUMNS))
        release_rows = join_lookup(
            release.rows_of(updates), corrected_keys, KEY_COLUMNS, "left_anti"
        )
        current = corrections.get_latest_corrections(
            previous.unionByName(updates.frame)
        )
        latest_table.write(current, batch_id)

        retractions = release_rows.unionByName(previous.select(*release_rows.columns))
        changes = retractions.withColumn("sign", F.lit(-1)).unionByName(
            current.select(*release_rows.columns, F.lit(1).alias("sign"))
        )
        previous_totals = scorecard.read(before=batch_id + 1).select(
            "state", *_TOTALS_SCHEMA
        )
        scorecard.write(
            _rank_states(previous_totals.unionByName(_compute_deltas(changes, policy))),
            batch_id + 1,
        )

    return StreamJob(
        create_batch_writer(valid_corrections, target, process_batch),
        lambda: scorecard.read().select(*_OUTPUT_COLUMNS),
    )


def _compute_deltas(changes: DataFrame, policy: RiskPolicy) -> DataFrame:
    """Compute each scored row's delta to the totals. A `sign` of -1 marks a retraction."""
    sign = F.col("sign")
    tier = risk.risk_tier(F.col(RATIO), policy)
    return changes.filter(F.col(RATIO).isNotNull()).select(
        "state",
        sign.alias("total_records"),
        *(
            F.when(tier == name, sign).alias(column)
            for name, column in _TIER_COUNT_COLUMNS.items()
        ),
        *(
            term.alias(name)
            for name, term in totals.partial_sum_terms(RATIO, sign).items()
        ),
        F.when(F.abs(RATIO) >= totals.LARGE_VALUE_THRESHOLD, sign).alias(
            "outsized_rows"
        ),
    )


def _rank_states(partial_totals: DataFrame) -> DataFrame:
    state_totals = (
        partial_totals.groupBy("state")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).cast(dtype).alias(name)
                for name, dtype in _TOTALS_SCHEMA.items()
            )
        )
        .filter(F.col("total_records") > 0)
        .withColumn("outsized", F.expr("if(outsized_rows > 0, outsized, 0)"))
    )
    mean = totals.Mean.of_parts(F.col("total_records"))
    return with_state_rank(
        state_totals.withColumn("avg_ratio", mean.half_up(4)), mean.sort_key()
    )
