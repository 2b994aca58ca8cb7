"""Tests for scalability, skew handling and query plans, using small inputs."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from careratio.operators import corrections, profiles, quality, running, trends
from careratio.operators.cleaning import clean
from careratio.operators.components import find_connected_components
from careratio.operators.dashboard import condition_breakdown_per_selection, kpi_cube
from careratio.operators.features import features
from careratio.operators.joins import join_lookup, join_many_to_many
from careratio.operators.kpis import with_actions, with_kpis
from careratio.operators.sizing import (
    BROADCAST_BYTES,
    TASK_BYTES,
    checkpoint_and_measure,
)
from careratio.queries import dashboard, reports, views
from careratio.queries.release import Release
from careratio.schemas import RATIO
from careratio.sources.literals import create_local_dataframe
from tests.support import (
    LARGE_SCALE_CONF,
    configured,
    make_input_df,
    get_physical_plan,
    make_raw_row,
    to_tuples,
)


def test_running_aggregates_across_ranges_match_python_reference(spark, at_scale):
    rng = random.Random(5)
    group_sizes = {"hot": 900, "small": 3, None: 120}
    weights = {
        name: [rng.randrange(100) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    rows = [
        (name, index, weight)
        for name in group_sizes
        for index, weight in enumerate(weights[name])
    ]
    rng.shuffle(rows)
    df = create_local_dataframe(
        spark, rows, {"name": "string", "at": "bigint", "weight": "bigint"}
    )

    result_df = running.with_running_aggregates(
        checkpoint_and_measure(df, ["name"]),
        F.col("at"),
        earlier=running.count_before(),
        total=running.sum_before("weight"),
        highest=running.max_before("weight"),
        lowest=running.min_after("weight"),
    )
    actual = result_df.collect()
    assert len(actual) == len(rows) and "_range" in get_physical_plan(result_df)
    for name, index, _, *aggregates in actual:
        preceding = weights[name][:index]
        following = weights[name][index + 1 :]
        assert aggregates == [
            index,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ]


@pytest.mark.parametrize(
    ("settings", "join"),
    [
        ({}, "BroadcastHashJoin"),
        ({BROADCAST_BYTES: "15999"}, "ShuffledHashJoin"),
        ({BROADCAST_BYTES: "15999", TASK_BYTES: "1999"}, "SortMergeJoin"),
    ],
)
def test_lookup_join_strategy_depends_on_size_thresholds(spark, settings, join):
    with configured(spark, settings):
        joined_df = join_lookup(
            spark.range(9), checkpoint_and_measure(spark.range(1000)), ["id"]
        )
        assert join in get_physical_plan(joined_df)


def make_skewed_df(spark, hot_key, row_count=24_000):
    """Build a DataFrame where even rows share `hot_key` and odd rows use their ID as the key."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, row_count, 1, 48).select(key.alias("key"), "id")


def max_partition_fraction(df):
    partition_sizes = dict(
        df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def shuffled_joins(spark):
    """Lower the broadcast threshold to fit only the hot key list, and disable partition coalescing."""
    settings = {
        BROADCAST_BYTES: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, LARGE_SCALE_CONF | {TASK_BYTES: "8000"} | settings):
        yield


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("left", 0), ("left", None), ("left_semi", 0), ("left_anti", 2)],
)
def test_lookup_join_mitigates_skew_and_matches_plain_join(
    spark, shuffled_joins, how, hot_key
):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(0, 24_000, 3).select(
        F.col("id").alias("key"), F.lit("x").alias("note")
    )
    joined_df = join_lookup(skewed_df, checkpoint_and_measure(lookup_df), ["key"], how)
    baseline_df = skewed_df.join(lookup_df, "key", how)
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < 0.5
        < max_partition_fraction(baseline_df)
    )
    assert Counter(joined_df.collect()) == Counter(baseline_df.collect())


def test_many_to_many_join_handles_skew_on_both_sides(spark, shuffled_joins):
    shared_hot_key_df = spark.range(0, 300, 1, 4).select(F.lit(-1), "id")
    left_df = make_skewed_df(spark, 1).union(shared_hot_key_df)
    right_df = (
        make_skewed_df(spark, 3)
        .union(shared_hot_key_df)
        .withColumnRenamed("id", "other")
    )
    joined_df = join_many_to_many(left_df, checkpoint_and_measure(right_df), ["key"])
    assert max_partition_fraction(joined_df.filter("key > 0")) < 0.25
    assert Counter(to_tuples(joined_df)) == Counter(
        to_tuples(left_df.join(right_df, "key"))
    )


def test_lookup_join_redistributes_hot_key_from_single_partition(spark, shuffled_joins):
    skewed_df = spark.range(0, 24_000, 1, 2).selectExpr("if(id < 12000, 0, id) AS key")
    joined_df = join_lookup(
        skewed_df,
        checkpoint_and_measure(spark.range(24_000).toDF("key")),
        ["key"],
        "inner",
    )
    assert max_partition_fraction(joined_df) < 0.25 and joined_df.count() == 24_000


def test_join_fanout_from_colocated_duplicates_is_distributed_at_default_thresholds(
    spark,
):
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr("if(id < 1000, 0, id) AS key")
    joined_df = join_many_to_many(skewed_df, checkpoint_and_measure(skewed_df), ["key"])
    assert (
        max_partition_fraction(joined_df) < 0.25 and joined_df.count() == 1000**2 + 7000
    )


@pytest.mark.parametrize("profile", [profiles.profile_view, profiles.full_profile])
def test_hot_key_profile_is_distributed_across_partitions(spark, profile):
    rows = [make_raw_row("1")] * 50 + [make_raw_row(str(i)) for i in range(2, 400)]
    actions_df = with_actions(
        with_kpis(features(clean(make_input_df(spark, rows))))
    ).checkpoint()
    profile_df = profile(actions_df).select("facility_id")
    assert (
        max_partition_fraction(profile_df) < 0.25 and profile_df.count() == 50**3 + 398
    )


@pytest.mark.parametrize("panel", [kpi_cube, condition_breakdown_per_selection])
def test_panels_aggregate_before_exploding_selections(spark, sample_dir, panel):
    rated_df = Release(spark, sample_dir).rated.checkpoint()
    plan_nodes = re.findall(
        r"Generate|HashAggregate|Scan ExistingRDD", get_physical_plan(panel(rated_df))
    )
    assert "Generate" in plan_nodes and plan_nodes[-2:] == [
        "HashAggregate",
        "Scan ExistingRDD",
    ]


def test_features_mitigate_skew_from_duplicate_rows(spark, shuffled_joins):
    literal_columns = {name: F.lit(value) for name, value in make_raw_row().items()}
    raw_df = make_skewed_df(spark, 0).withColumns(
        literal_columns | {RATIO: (F.col("key") % 999).cast("string")}
    )
    assert max_partition_fraction(features(clean(raw_df))) < 0.25


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(-5000, 5000), 1500)
    offsets = [0, *accumulate([700, 500, 290, 2, 1])]
    chain, star, random_graph, pair, singleton = (
        nodes[start:end] for start, end in zip(offsets, offsets[1:])
    )
    edges = [
        *zip(chain, chain[1:]),
        *((node, max(star)) for node in star),
        pair,
        singleton * 2,
    ]
    edges += [
        (node, rng.choice(random_graph[: index + 1]))
        for index, node in enumerate(random_graph[1:] * 2)
    ]

    result_df = find_connected_components(
        create_local_dataframe(spark, edges, {"node": "bigint", "other": "bigint"})
    )
    groups = (chain, star, random_graph, pair)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(("years", "shuffles"), [(6, 1), (40, 2)])
def test_trends_shuffle_once_unless_year_count_is_large(spark, years, shuffles):
    rows = [
        make_raw_row(ratio=ratio, fiscal_year=year)
        for year in range(years)
        for ratio in "132"
    ]
    yearly_df = trends.yearly_ratios(make_input_df(spark, rows, "readmissions_history"))
    streaks_df = trends.penalty_streaks(yearly_df)
    assert get_physical_plan(streaks_df).count("Exchange") == shuffles
    assert to_tuples(streaks_df.select("year_count", "worst_ratio")) == [(years, 3.0)]


def test_cleaning_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(clean(make_input_df(spark, [make_raw_row()])))
    assert "Exchange" not in plan and "Python" not in plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.tier_distribution(spark, sample_dir))
    assert f"ReadSchema: struct<{RATIO}:string>" in plan
    assert f"PushedFilters: [IsNotNull({RATIO}), LessThan({RATIO},:)]" in plan


def test_features_avoid_shuffling_input_when_aggregates_are_small(spark, sample_dir):
    plan_above_scan = get_physical_plan(Release(spark, sample_dir).kpis).partition(
        "FileScan"
    )[0]
    assert "hashpartitioning" not in plan_above_scan


def test_queries_scan_once_after_materializing_counts(spark, sample_dir):
    findings_df = quality.compute_findings(Release(spark, sample_dir).raw)
    for df in (findings_df, reports.worst_hospitals_nationally(spark, sample_dir)):
        assert get_physical_plan(df).count("FileScan") == 1


def kpi_cube_of(spark, data_dir):
    return kpi_cube(Release(spark, data_dir).rated)


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (reports.priority_queue, "TakeOrderedAndProject"),
        (reports.worst_hospitals_nationally, "TakeOrderedAndProject"),
        (dashboard.dashboard_high_risk_table, "WindowGroupLimit"),
        (dashboard.facility_profile_lookup, "WindowGroupLimit"),
        (kpi_cube_of, "partial_bit_or"),
        (views.state_scorecard, "Subquery"),
    ],
)
def test_plans_reduce_early_and_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, query, operator
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert operator in plan
    assert not any(keyword in plan for keyword in ("Cartesian", "NestedLoop", "Python"))


@pytest.mark.parametrize(
    "widest",
    [
        lambda release: features(release.clean),
        lambda release: release.recommendations,
        lambda release: corrections.parse_valid_corrections(release.corrections),
        lambda release: quality.with_failure_reasons(release.raw).filter(
            "reasons <> ''"
        ),
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, capsys, widest):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        widest(Release(spark, sample_dir)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
