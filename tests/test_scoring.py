"""Hand-checked test cases for features, KPIs, recommendations, reports and dashboard panels."""

import pytest
from pyspark.sql import functions as F

from careratio.config import (
    DEFAULT_SETTINGS,
    RECONCILED_ACTION_RULES,
    RiskPolicy,
    Settings,
)
from careratio.functions import exact, risk
from careratio.operators import dashboard, exposure, profiles, profiling, reports, views
from careratio.operators.cleaning import clean
from careratio.operators.features import features
from careratio.operators.kpis import with_actions, with_kpis
from careratio.schemas import PENALTY, RATIO, STATE_RANK
from careratio.sources.scratch import checkpoint
from tests.support import (
    HEART_ATTACK,
    PNEUMONIA,
    assert_same_rows,
    make_input_df,
    make_raw_row,
    to_tuples,
)


def make_fact_df(spark, rows, **options):
    return checkpoint(features(clean(make_input_df(spark, rows)), **options))


def make_rows_with_ratios(*ratios, **overrides):
    return [make_raw_row(str(i), ratio, **overrides) for i, ratio in enumerate(ratios)]


def column(df, name, order_by="facility_id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def advised(fact_df):
    return with_actions(with_kpis(fact_df))


def build_recommendations(fact_df, settings=DEFAULT_SETTINGS):
    return views.hospital_recommendations(
        views.hospital_kpis(fact_df, settings), settings
    )


def test_risk_tier_upper_bounds_are_inclusive(spark):
    fact_df = make_fact_df(
        spark, make_rows_with_ratios("0", "1.0", "1.0001", "1.2", "1.2001")
    )
    assert column(fact_df, "risk_tier") == [None, "LOW", "MEDIUM", "MEDIUM", "HIGH"]
    assert column(build_recommendations(fact_df), "priority_level") == [4, 3, 2, 2, 1]


@pytest.mark.parametrize(
    ("ratio", "score", "dollars"),
    [
        (1.6297, 100.0, 62_937),
        (1.5827, 98.6, 58_239),
        (1.5658, 97.2, 56_550),
        (0.3, 0.0, 0),
    ],
)
def test_risk_score_and_penalty_with_5643_flagged_rows(spark, ratio, score, dollars):
    penalty = exact.to_whole_dollars(risk.penalty(F.lit(ratio), F.lit(5643)))
    assert spark.range(1).select(risk.risk_score(F.lit(ratio)), penalty).first() == (
        score,
        dollars,
    )


def test_release_without_flagged_rows_has_no_penalties(spark):
    assert column(make_fact_df(spark, make_rows_with_ratios("0.9", "1")), PENALTY) == [
        0.0,
        0.0,
    ]


def test_custom_risk_policy_changes_tiers_and_penalties(spark):
    policy = RiskPolicy(benchmark=0.9, high_ratio=1.0, penalty_pool=1000)
    fact_df = make_fact_df(
        spark, make_rows_with_ratios("0.9", "1.0", "1.1"), policy=policy
    )
    assert column(fact_df, "risk_tier") == ["LOW", "MEDIUM", "HIGH"]
    assert column(fact_df, PENALTY) == [0.0, 50.0, 100.0]


def test_state_ranks_are_dense_and_national_ranks_leave_gaps(spark):
    fact_df = make_fact_df(spark, make_rows_with_ratios("1.3", "1.30", "1.1"))
    assert column(fact_df, STATE_RANK) == [1, 1, 2]
    assert column(reports.worst_nationally(fact_df), "national_rank") == [1, 1, 3]


def test_worst_nationally_includes_all_ties_at_cutoff(spark):
    fact_df = make_fact_df(spark, make_rows_with_ratios("2", *["1.5"] * 30, "1.4"))
    assert column(reports.worst_nationally(fact_df), "national_rank") == [1] + [2] * 30


def test_equal_means_tie_without_floating_point_error(spark):
    rows = make_rows_with_ratios("0.1", "0.2") + make_rows_with_ratios(
        "0.15", measure=PNEUMONIA
    )
    assert reports.worst_condition_per_state(make_fact_df(spark, rows)).count() == 2
    rows = make_rows_with_ratios("0.1", "0.2") + make_rows_with_ratios(
        "0.15", state="TX"
    )
    rows += make_rows_with_ratios("0.1", state=None)
    assert column(
        views.state_scorecard(make_fact_df(spark, rows)), "state_rank", "state"
    ) == [3, 1, 1]


def test_heart_attack_rule_matches_only_with_reconciled_rules(spark):
    fact_df = make_fact_df(spark, make_rows_with_ratios("1.3", measure=HEART_ATTACK))
    assert (
        build_recommendations(fact_df)
        .first()
        .recommended_action.startswith("Unassigned")
    )
    reconciled_df = build_recommendations(
        fact_df, Settings(rules=RECONCILED_ACTION_RULES)
    )
    assert reconciled_df.first().recommended_action.startswith("Act now")


def test_empty_rules_produce_no_recommended_action(spark):
    fact_df = make_fact_df(spark, make_rows_with_ratios("1.3"))
    assert (
        build_recommendations(fact_df, Settings(rules=())).first().recommended_action
        is None
    )
    assert exposure.rule_coverage(fact_df, ()).count() == 0


def test_duplicate_keys_fan_out_cubically_in_profile(spark):
    fact_df = make_fact_df(
        spark,
        [
            make_raw_row(ratio="1.1"),
            make_raw_row(ratio="1.3"),
            make_raw_row("x"),
            make_raw_row("x"),
        ],
    )
    assert (
        profiles.hospital_profile(fact_df, build_recommendations(fact_df)).count()
        == 2**3 + 2
    )


def test_unique_key_profile_matches_joined_profile(spark):
    fact_df = make_fact_df(
        spark,
        [
            *make_rows_with_ratios("0.9", "1.3"),
            make_raw_row("x"),
            make_raw_row(measure=None),
        ],
    )
    joined_df = profiles.hospital_profile(fact_df, build_recommendations(fact_df))
    assert_same_rows(
        to_tuples(profiles.unique_key_profile(advised(fact_df))), to_tuples(joined_df)
    )


def test_facility_lookup_avoids_hot_key_fanout(spark):
    fact_df = make_fact_df(
        spark, [make_raw_row("7", f"1.{i:04d}") for i in range(5000)]
    )
    facility_ids_df = spark.range(7, 8).toDF("facility_id")
    profiles_df = profiles.facility_profiles(advised(fact_df), facility_ids_df)
    # Rows are sorted by tier before ratio, and HIGH sorts first alphabetically.
    assert column(profiles_df, "excess_ratio") == [1.2001] * 5


def test_dashboard_panels_reflect_selected_filters(spark):
    rows = [
        *make_rows_with_ratios("1.3", "1.6", "0.7"),
        make_raw_row("0", "1.5", PNEUMONIA),
        make_raw_row(state="TX"),
    ]
    recommendations_df = checkpoint(build_recommendations(make_fact_df(spark, rows)))
    filtered_df = dashboard.apply_filters(
        recommendations_df, state="AL", condition="All Conditions", tier="HIGH"
    )

    cards = dashboard.kpi_cards(filtered_df).first()
    assert (cards.row_count, cards.hospital_count, cards.total_penalty) == (
        3,
        2,
        263_200_000.0,
    )
    assert column(
        dashboard.condition_breakdown(filtered_df), "avg_ratio", "avg_ratio"
    ) == [1.45, 1.5]
    assert column(
        dashboard.high_risk_table(filtered_df, limit=2), "risk_score", "place"
    ) == [100, 91.7]
    tier_counts_df = profiling.value_counts(
        filtered_df, "risk_tier", domain=["HIGH", "LOW"]
    )
    assert dict(tier_counts_df.collect()) == {"HIGH": 3, "LOW": 0}
    assert column(dashboard.get_facility_rows(filtered_df, 0), RATIO, RATIO) == [
        1.3,
        1.5,
    ]

    no_match_cards_df = dashboard.kpi_cards(
        dashboard.apply_filters(recommendations_df, state="al")
    )
    assert no_match_cards_df.first() == (0, 0, 0.0, None, None)
