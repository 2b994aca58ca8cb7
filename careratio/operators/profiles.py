"""Hospital profile view: fact rows joined to their KPIs and actions on facility and measure.

`hospital_profile` is the reference implementation. The other functions produce the same rows more
cheaply from *enriched* rows: fact rows that have been through `with_kpis` and `with_actions`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.functions import exact
from careratio.operators.joins import (
    assign_salt,
    explode_salts,
    join_lookup,
    get_fanout_partition_count,
)
from careratio.operators.sizing import checkpoint_and_measure
from careratio.operators.top import asc_nulls_last, top_n_per_group
from careratio.operators.views import excess_ratio
from careratio.schemas import (
    EXPECTED,
    KEY_COLUMNS,
    PENALTY,
    PREDICTED,
    STATE_RANK,
    SUBJECT_FIELDS,
)
from careratio.sources.scratch import checkpoint

_KPIS = ("readmission_rate", "risk_score", "improvement_rate")
_ACTION = "recommended_action"


def hospital_profile(fact: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each fact row to the KPIs and recommended action for its facility and measure.

    A key with n rows produces n cubed output rows, so quarantine duplicate keys before loading a
    release that has many.
    """
    metrics = fact.select(*_profile_columns())
    _, kpis, actions = _split_profile_inputs(recommendations)
    # Rows with null keys bypass the join: they never match and would skew it.
    joined = _join_profile(metrics.filter(_has_key()), kpis, actions)
    return joined.unionByName(metrics.filter(~_has_key()), allowMissingColumns=True)


def unique_key_profile(enriched: DataFrame) -> DataFrame:
    """Build the profile without a join, for input whose keys are known to be unique."""
    recommendation_cols = (
        F.when(_has_key(), F.col(name)).alias(name) for name in (*_KPIS, _ACTION)
    )
    return enriched.select(*_profile_columns(), *recommendation_cols)


def profile_view(enriched: DataFrame) -> DataFrame:
    """Build the full profile as a lazy plan, self-joining only the rows with duplicate keys."""
    base = unique_key_profile(enriched)
    duplicate_keys = _find_duplicate_keys(base)
    keyed = base.filter(_has_key())
    unique_rows = keyed.join(
        duplicate_keys, list(KEY_COLUMNS), "left_anti"
    ).unionByName(base.filter(~_has_key()))
    return unique_rows.unionByName(
        _expand_duplicate_keys(keyed.join(duplicate_keys, list(KEY_COLUMNS)))
    ).select(*base.columns)


def full_profile(enriched: DataFrame) -> DataFrame:
    """Build the full profile with checkpoints, for input that is expensive to recompute."""
    base = checkpoint(unique_key_profile(enriched))
    duplicate_keys = checkpoint_and_measure(_find_duplicate_keys(base))
    unique_rows = join_lookup(base, duplicate_keys, KEY_COLUMNS, "left_anti")
    duplicates = checkpoint(join_lookup(base, duplicate_keys, KEY_COLUMNS, "inner"))
    return unique_rows.unionByName(_expand_duplicate_keys(duplicates)).select(
        *base.columns
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    return (
        df.filter(_has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("part"))
        .filter("part > 1")
    )


def _expand_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Expand each key's n rows to n cubed rows using n salt buckets. `part` must hold n."""
    salted_key = [*KEY_COLUMNS, "part"]
    product = assign_salt(duplicates.drop(*_KPIS, _ACTION), "part").repartition(
        get_fanout_partition_count(duplicates), *salted_key
    )
    for columns in (_KPIS, [_ACTION]):
        replicated = duplicates.select(
            *KEY_COLUMNS, explode_salts("part").alias("part"), *columns
        )
        # Broadcasting the salted side would confine the fan-out to the replicated side's few tasks.
        product = product.join(replicated.hint("merge"), salted_key)
    return product.drop("part")


def facility_profiles(
    enriched: DataFrame, facilities: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each given facility's first profile rows, ordered by measure, then all other columns.

    The top rows of a sorted Cartesian product come from the top rows of its inputs, so each input
    is capped at `limit` rows per key before the join and duplicate keys are never fully expanded.
    """
    facility_key = ("facility_id",)
    facility_ids = checkpoint_and_measure(facilities.select(*facility_key).distinct())
    base = checkpoint(
        join_lookup(
            unique_key_profile(enriched), facility_ids, facility_key, "left_semi"
        )
    )
    metrics, kpis, actions = _split_profile_inputs(base)

    def take_top_n(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
        non_key_cols = (name for name in df.columns if name not in KEY_COLUMNS)
        return top_n_per_group(
            df, by, asc_nulls_last("measure_name", *non_key_cols), limit
        ).drop("place")

    profile = _join_profile(
        take_top_n(metrics, KEY_COLUMNS),
        take_top_n(kpis, KEY_COLUMNS),
        take_top_n(actions, KEY_COLUMNS),
    )
    return take_top_n(profile, facility_key)


def _has_key() -> Column:
    return F.col("facility_id").isNotNull() & F.col("measure_name").isNotNull()


def _profile_columns() -> list[Column | str]:
    return [
        *SUBJECT_FIELDS,
        excess_ratio(),
        exact.to_exact_decimal(PREDICTED).half_up(2).alias("predicted_rate"),
        exact.to_exact_decimal(EXPECTED).half_up(2).alias("expected_rate"),
        "deviation_from_national",
        "state_avg_ratio",
        STATE_RANK,
        exact.to_whole_dollars(PENALTY).alias("penalty_usd"),
    ]


def _split_profile_inputs(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `df` into the three inputs of the profile join: metrics, KPIs and actions."""
    return (
        df.drop(*_KPIS, _ACTION),
        df.select(*KEY_COLUMNS, *_KPIS),
        df.select(*KEY_COLUMNS, _ACTION),
    )


def _join_profile(metrics: DataFrame, kpis: DataFrame, actions: DataFrame) -> DataFrame:
    joined = metrics.join(kpis, list(KEY_COLUMNS), "left").join(
        actions, list(KEY_COLUMNS), "left"
    )
    return joined.select(*metrics.columns, *_KPIS, _ACTION)
