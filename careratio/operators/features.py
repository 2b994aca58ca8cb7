"""The seven feature columns derived for each cleaned row.

Penalties and peer comparisons depend on the whole release, so filter after these steps, not before.
`per` lists the columns, such as fiscal year, that partition a table into independent releases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, RiskPolicy
from careratio.functions import exact, risk, totals
from careratio.operators.joins import join_lookup
from careratio.operators.running import count_before, with_running_aggregates
from careratio.operators.sizing import Measured, checkpoint_and_measure
from careratio.schemas import FEATURES, PENALTY, RATIO, STATE_RANK


def compute_ratio_counts(clean: DataFrame, per: Sequence[str] = ()) -> Measured:
    """Count rows by state, measure and ratio.

    Every release-wide statistic can be derived from these counts, so a job that needs several can
    pass them as `census` and scan the release for them only once.
    """
    peer_keys = [*per, "state", "measure_name"]
    return checkpoint_and_measure(clean.groupBy(*peer_keys, RATIO).count(), peer_keys)


def get_weighted_rows(df: DataFrame, census: Measured | None) -> DataFrame:
    """Return the pre-aggregated `census` counts if given, otherwise `df` with a `count` of 1."""
    return df.withColumn("count", F.lit(1)) if census is None else census.frame


def with_risk(clean: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the risk tier, benchmark deviation and penalty flag, all derived from the ratio alone."""
    return clean.withColumns(
        {
            "risk_tier": risk.risk_tier(F.col(RATIO), policy),
            "deviation_from_national": exact.difference(
                RATIO, policy.benchmark
            ).half_even(4),
            "penalty_flag": F.col(RATIO) > policy.benchmark,
        }
    )


def with_penalty(
    clean: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    per: Sequence[str] = (),
    census: Measured | None = None,
) -> DataFrame:
    """Add the estimated penalty, which decreases as more rows in the release share the pool."""
    flagged_counts = (
        get_weighted_rows(clean, census)
        .filter(F.col(RATIO) > policy.benchmark)
        .groupBy(*per)
        .agg(F.sum("count").alias("_flagged"))
    )
    if per:
        enriched_df = join_lookup(clean, checkpoint_and_measure(flagged_counts), per)
    else:
        enriched_df = clean.withColumn("_flagged", flagged_counts.scalar())
    penalty = risk.penalty(F.col(RATIO), F.col("_flagged"), policy)
    return enriched_df.select(*clean.columns, penalty.alias(PENALTY))


def with_peer_comparison(clean: DataFrame, census: Measured) -> DataFrame:
    """Add the mean ratio per state and measure, and each row's deviation from it and dense rank.

    Rank 1 is the worst. All three are null if the state or measure is null. Means and ranks are
    computed on `census` and joined back, so a large state is never processed by a single task.
    """
    peer_keys = list(census.by)
    means = census.frame.groupBy(*peer_keys).agg(
        totals.mean(RATIO, weight="count").half_even(4).alias("state_avg_ratio")
    )
    ranks = with_running_aggregates(
        census, -F.col(RATIO), higher=count_before()
    ).select(*peer_keys, RATIO, (F.col("higher") + 1).alias(STATE_RANK))
    deviation = exact.difference(RATIO, "state_avg_ratio").half_even(4)
    with_means_df = join_lookup(
        clean, census.bounding_summary(means), peer_keys, counts=census.frame
    )
    ranked_df = join_lookup(
        with_means_df, census.bounding(ranks), [RATIO, *peer_keys], counts=census.frame
    )
    return ranked_df.withColumn("deviation_from_state_avg", deviation)


def features(
    clean: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    per: Sequence[str] = (),
    census: Measured | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each cleaned row with all seven features, then the `carry` pass-through columns."""
    census = census or compute_ratio_counts(clean, per)
    with_penalty_df = with_penalty(with_risk(clean, policy), policy, per, census)
    return with_peer_comparison(with_penalty_df, census).select(*per, *FEATURES, *carry)
