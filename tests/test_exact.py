"""Test rounding and the HRRP formulas against exact rational arithmetic."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careratio.functions import exact, risk, totals
from careratio.operators.kpis import with_kpis
from careratio.schemas import EXPECTED, PENALTY, PREDICTED, RATIO
from careratio.sources.literals import create_local_dataframe


def half_even(value, digits):
    return float(round(value, digits))


def half_up(value, digits):
    return math.copysign(
        math.floor(abs(value) * 10**digits + Fraction(1, 2)) / 10**digits, value
    )


def test_formulas_are_exact_for_five_decimal_ratios(spark):
    ratio = F.col("id") / 100_000
    flagged_count = 9024
    result_df = spark.range(-2_000, 170_000, 5).select(
        "id",
        exact.to_exact_decimal(ratio).half_up(4),
        exact.difference(ratio, 1.0).half_even(4),
        risk.risk_score(ratio),
        risk.penalty(ratio, F.lit(flagged_count)),
        risk.improvement_rate(ratio, F.lit(0.8)),
    )
    for numerator, *actual in result_df.collect():
        value = Fraction(numerator, 100_000)
        score = min(max((value - Fraction("0.4")) / Fraction("1.2") * 100, 0), 100)
        assert actual == [
            half_up(value, 4),
            half_even(value - 1, 4),
            half_up(score, 1),
            half_even(max(value - 1, 0) * Fraction(564_000_000, flagged_count), 2),
            half_up((value / Fraction("0.8") - 1) * 100, 2),
        ]


DECIMALS = st.one_of(
    st.integers(9_990, 10_010).map(lambda numerator: Fraction(numerator, 10**4)),
    st.integers(-(10**10), 10**11).map(lambda numerator: Fraction(numerator, 10**9)),
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(DECIMALS, min_size=1, max_size=6), min_size=20, max_size=40))
def test_means_match_exact_fractions(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    df = create_local_dataframe(
        spark, rows, {"number": "bigint", "value": "double"}
    ).repartition(3)
    mean = totals.mean("value")
    means_df = df.groupBy("number").agg(
        mean.half_even(4), mean.half_up(4), mean.unrounded()
    )
    for group_id, *actual in means_df.collect():
        true_mean = sum(groups[group_id]) / len(groups[group_id])
        assert actual == [
            half_even(true_mean, 4),
            half_up(true_mean, 4),
            float(true_mean),
        ]


def test_midpoint_rounding_is_partition_independent_on_twenty_million_rows(spark):
    value = F.when(F.col("id") % 2 == 0, 1.1).otherwise(0.9001)
    mean = totals.mean(value)
    for num_partitions in (3, 16):
        df = spark.range(0, 20_000_000, 1, num_partitions)
        assert df.agg(mean.half_even(4), mean.half_up(4)).first() == (1.0, 1.0001)


# Row counts near the thresholds where doubles would lose precision, and up to a trillion.
SIZES = [
    500,
    230_573,
    144_149_117,
    144_149_123,
    10**10 + 7,
    333_333_333_331,
    10**12 - 11,
]


def make_weighted_df(spark, groups):
    rows = [
        (group_id, float(value), count)
        for group_id, group in enumerate(groups)
        for value, count in group
    ]
    return create_local_dataframe(
        spark, rows, {"number": "bigint", "value": "double", "count": "bigint"}
    )


def exact_mean(group):
    return sum(Fraction(value) * count for value, count in group) / sum(
        count for _, count in group
    )


def test_mean_rounding_and_ranking_are_exact_up_to_a_trillion_rows(spark):
    pairs = [
        ("1.1", "0.9001"),
        ("1.0002", "1.0001"),
        ("-1.1", "-0.9001"),
        ("2.0001", "0"),
    ]
    groups = [
        [(a, n), (b, n + offset)]
        for a, b in pairs
        for n in SIZES
        for offset in (-1, 0, 1)
    ]
    mean = totals.mean("value", "count")
    actual = make_weighted_df(spark, groups).groupBy("number")
    actual = sorted(
        actual.agg(mean.half_even(4), mean.half_up(4), mean.sort_key()).collect()
    )
    means = list(map(exact_mean, groups))
    assert [row[1:3] for row in actual] == [
        (half_even(m, 4), half_up(m, 4)) for m in means
    ]
    sort_keys = [row[3] for row in actual]
    assert list(map(sorted(sort_keys).index, sort_keys)) == list(
        map(sorted(means).index, means)
    )


def test_rates_and_percentages_are_exact_up_to_a_trillion_rows(spark):
    pairs = [("1.00005", "0.99995"), ("-1.23445", "-0.76555"), ("3.00015", "-1.00015")]
    groups = [
        [(a, n), (b, n + offset)]
        for a, b in pairs
        for n in SIZES
        for offset in (-1, 0, 1)
    ]
    df = make_weighted_df(spark, groups)
    means_df = df.groupBy("number").agg(
        totals.mean("value", "count").as_benchmark().alias("mean")
    )
    multiplier = F.expr("count DIV 20000")
    rates_df = df.join(means_df, "number").select(
        *df.columns,
        totals.percent_of(F.col("value"), F.col("mean"), 2),
        totals.count_percentage(
            multiplier * 19_999 + F.col("number") % 3 - 1, multiplier * 20_000
        ).half_even(2),
    )
    for group_id, value, count, rate, percentage in rates_df.collect():
        assert rate == half_up(
            100 * Fraction(str(value)) / exact_mean(groups[group_id]), 2
        )
        numerator = count // 20_000 * 19_999 + group_id % 3 - 1
        denominator = count // 20_000 * 20_000
        assert percentage == (
            half_even(Fraction(100 * numerator, denominator), 2)
            if denominator
            else None
        )


@pytest.mark.parametrize("rows", [1000, 461_146])
def test_readmission_rate_is_independent_of_row_count(spark, rows):
    fact_df = spark.range(rows).selectExpr(
        "'COPD' AS condition_name",
        f"if(id % 2 = 0, 1.00005D, 0.99995D) AS {RATIO}",
        *(f"1.0D AS {name}" for name in (PENALTY, PREDICTED, EXPECTED)),
    )
    rates_df = with_kpis(fact_df).select(RATIO, "readmission_rate").distinct()
    assert dict(rates_df.collect()) == {1.00005: 100.01, 0.99995: 100.0}


def test_extreme_values_retain_floating_point_accuracy(spark):
    df = create_local_dataframe(
        spark, zip([1e200, 3e200, 1e-200, 0.1234567890123]), {"value": "double"}
    )
    assert math.isclose(df.agg(totals.mean("value").half_up(4)).first()[0], 1e200)
    for value, round_tripped in df.select(
        "value", exact.to_exact_decimal("value").unrounded()
    ).collect():
        assert math.isclose(round_tripped, value, rel_tol=1e-15)


def test_rounding_avoids_negative_zero_and_division_by_zero_is_null(spark):
    rounded, percentage = (
        spark.range(1)
        .select(
            exact.to_exact_decimal(F.lit(-0.00001)).half_even(4),
            exact.percent("id", "id").half_up(1),
        )
        .first()
    )
    assert (str(rounded), percentage) == ("0.0", None)
