"""Test approximate queries against exact results, and ML models against held-out data."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from careratio.config import MEASURE_CONDITIONS
from careratio.learning import peers, withheld
from careratio.operators import outliers
from careratio.operators.cleaning import clean
from careratio.queries import estimates, sql
from careratio.queries.release import Release
from careratio.schemas import KEY_COLUMNS, RATIO
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_raw_row,
    run_sql,
    to_tuples,
    write_data_dir,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def patterned_dir(tmp_path_factory):
    """Write edge-case rows plus facilities with a stable mean ratio across measures and years."""
    rng = random.Random(2)
    tables = awkward.generate_tables()
    facility_means = {
        str(facility): rng.gauss(1, 0.15) for facility in range(20_000, 20_500)
    }
    for facility, measure, year in product(
        facility_means, MEASURE_CONDITIONS, range(2023, 2027)
    ):
        ratio = (
            f"{rng.gauss(facility_means[facility], 0.08):.4f}"
            if rng.random() < 0.8
            else "N/A"
        )
        table_name = "readmissions_raw" if year == 2026 else "readmissions_history"
        tables[table_name].append(
            make_raw_row(facility, ratio, measure, fiscal_year=year)
        )
    return write_data_dir(tmp_path_factory.mktemp("patterned"), **tables)


@pytest.fixture(params=["larger_sample_dir", "patterned_dir"])
def learnable_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_sql(query, data_dir):
    return run_sql(sql.inline_dependencies(query), data_dir)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    cells = run_exact_sql(
        "SELECT text_measure_name, COLUMNS('^number_') FROM raw_cells", data_dir
    )
    by_measure = cells.to_pandas().groupby("text_measure_name")
    actual = estimates.approx_rate_quantiles(spark, data_dir).collect()
    groups = defaultdict(list)
    for measure, column, percentile, count, quantile in sorted(actual):
        values = by_measure.get_group(measure)[f"number_{column}"].dropna()
        assert count == len(values) and values.min() <= quantile <= values.max()
        assert (values < quantile).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= quantile).sum() >= (percentile / 100 - 0.005) * count - 1
        groups[measure, column].append(quantile)
    assert all(
        len(quantiles) == 5 and quantiles == sorted(quantiles)
        for quantiles in groups.values()
    )
    assert (
        len(groups)
        == (by_measure.count().filter(regex="_ratio$|_rate$") > 0).sum().sum()
    )


def test_approx_facility_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT state, fiscal_year, facility_id FROM scored_releases
        WHERE penalty_flag AND state IS NOT NULL AND facility_id IS NOT NULL
    """
    ids_by_group = defaultdict(list)
    for state, year, facility in to_tuples(run_exact_sql(query, data_dir)):
        for group_key in product((state, None), (year, None)):
            ids_by_group[group_key].append(facility)
    actual = estimates.approx_facility_counts(spark, data_dir).collect()
    assert len(actual) == len(ids_by_group)
    for state, year, row_count, approx_count in actual:
        exact_count = len(set(ids_by_group[state, year]))
        assert row_count == len(ids_by_group[state, year])
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentiles_are_within_one_point_and_monotonic(spark, data_dir):
    actual = estimates.approx_national_percentile(spark, data_dir).toPandas()
    query = "SELECT 1 FROM clean_readmissions WHERE condition_name IS NOT NULL"
    assert len(actual) == run_exact_sql(query, data_dir).num_rows
    for _, group in actual.sort_values(RATIO).groupby("condition_name"):
        lower_bound = 100 * (group[RATIO].rank(method="min") - 1) / len(group)
        upper_bound = 100 * group[RATIO].rank(method="max") / len(group)
        assert group.national_percentile.between(lower_bound - 1, upper_bound + 1).all()
        assert group.national_percentile.is_monotonic_increasing
        assert (group.groupby(RATIO).national_percentile.nunique() == 1).all()


def reference_sigma_clip(ratios):
    """Apply iterative 3-sigma clipping with exact fractions and return summary statistics."""
    values = remaining = [Fraction(str(ratio)) for ratio in ratios]
    for num_passes in range(len(values)):
        mean = sum(remaining) / len(remaining)
        threshold = 9 * sum((value - mean) ** 2 for value in remaining)
        inliers = [
            value
            for value in remaining
            if (value - mean) ** 2 * (len(remaining) - 1) <= threshold
        ]
        if len(inliers) == len(remaining):
            initial_stats = (len(values), float(sum(values) / len(values)))
            return (
                *initial_stats,
                len(remaining),
                float(mean),
                float(min(remaining)),
                float(max(remaining)),
                num_passes,
            )
        remaining = inliers


def test_robust_benchmarks_match_reference_implementation(spark, data_dir):
    groups = defaultdict(list)
    query = f"SELECT state, measure_name, {RATIO} FROM clean_readmissions"
    for *group_key, ratio in to_tuples(run_exact_sql(query, data_dir)):
        groups[tuple(group_key)].append(ratio)
    expected = [
        (*key, *reference_sigma_clip(ratios))
        for key, ratios in groups.items()
        if None not in key
    ]
    assert_same_rows(
        to_tuples(estimates.robust_state_benchmarks(spark, data_dir)), expected
    )


def test_sigma_clipping_handles_boundary_values_and_extreme_outliers(spark):
    groups = {
        "on the limit": [1.1] * 17 + [1.0, 1.2],
        "all equal": [0.1] * 30,
        "single": [4.0],
        "cascade": [1.0, 1.0001] * 20 + [1.01, 10.0, 1e4, 1e9, 1e15],
    }
    rows = [
        make_raw_row("1", str(ratio), "M", name)
        for name in groups
        for ratio in groups[name]
    ]
    actual = outliers.robust_benchmarks(clean(make_input_df(spark, rows)))
    assert_same_rows(
        to_tuples(actual),
        [(name, "M", *reference_sigma_clip(groups[name])) for name in groups],
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_outperforms_prior_year_and_base_rate_baselines(spark, learnable_dir):
    forecast = estimates.penalty_forecast(spark, learnable_dir).toArrow()
    query = """
        SELECT facility_id, measure_name, last.ratio, outcome.ratio > 1
        FROM (FROM yearly_ratios WHERE fiscal_year = 2025) AS last
        LEFT JOIN (FROM yearly_ratios WHERE fiscal_year = 2026) AS outcome
          USING (facility_id, measure_name)
    """
    actual = to_tuples(forecast.drop_columns("penalty_probability"))
    assert_same_rows(actual, to_tuples(run_exact_sql(query, learnable_dir)))

    assert forecast.to_pandas().penalty_probability.between(0, 1).all()
    labelled_pdf = forecast.drop_null().to_pandas()
    probabilities = labelled_pdf.penalty_probability
    labels = labelled_pdf.was_penalized
    assert area_under_curve(probabilities, labels) > area_under_curve(
        labelled_pdf.last_ratio, labels
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_peer_clustering_converges_to_compact_clusters(spark, learnable_dir):
    query = f"""
        SELECT facility_id, measure_name, avg({RATIO}) AS ratio FROM clean_readmissions
        WHERE facility_id IS NOT NULL AND condition_name IS NOT NULL AND {RATIO} BETWEEN 0.4 AND 1.6
        GROUP BY ALL
    """
    means = (
        run_exact_sql(query, learnable_dir)
        .to_pandas()
        .set_index(list(KEY_COLUMNS))
        .ratio.unstack()
    )
    means = means[means.count(axis=1) >= 3]
    actual = estimates.facility_peer_groups(spark, learnable_dir).toPandas()
    actual = actual.set_index("facility_id").sort_index()
    assert actual.measure_count.to_dict() == means.count(axis=1).to_dict()

    features = means.fillna(1.0)
    centroids = features.groupby(actual.peer_group).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.peer_group - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(actual.distance, assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (features - features.mean()) ** 2
    ).sum().sum()


def test_peer_clustering_raises_if_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        peers.cluster_peer_groups(
            Release(spark, sample_dir).clean, list(MEASURE_CONDITIONS), max_passes=2
        )


def test_withheld_estimates_outperform_measure_mean_baseline(spark, learnable_dir):
    query = """
        SELECT id, text_measure_name AS measure, count(ratio) = 0 AS withheld,
          avg(ratio) FILTER (ratio BETWEEN 0.4 AND 1.6) AS known,
          count(known) OVER (PARTITION BY id) > (known IS NOT NULL)::INT AS has_others
        FROM raw_cells
        WHERE id IS NOT NULL AND text_measure_name IN (SELECT measure_name FROM measure_codes)
        GROUP BY 1, 2
    """
    facility_measures = run_exact_sql(query, learnable_dir)
    expected = [
        (facility, measure, "withheld" if is_withheld else "test", known_ratio)
        for facility, measure, is_withheld, known_ratio, has_other_ratios in to_tuples(
            facility_measures
        )
        if has_other_ratios
        and (is_withheld or (known_ratio is not None and facility % 5 == 0))
    ]
    actual = estimates.suppressed_ratio_estimates(spark, learnable_dir).toArrow()
    assert_same_rows(to_tuples(actual.drop_columns("estimated_ratio")), expected)

    assert actual.to_pandas().estimated_ratio.between(0.4, 1.6).all()
    test_pdf = actual.drop_null().to_pandas()
    train_means = (
        facility_measures.to_pandas()
        .query("id % 5 != 0")
        .groupby("measure")
        .known.mean()
    )
    error = math.dist(test_pdf.known_ratio, test_pdf.estimated_ratio)
    assert error <= 0.97 * math.dist(
        test_pdf.known_ratio, test_pdf.measure_name.map(train_means)
    )


def test_withheld_estimates_have_no_target_leakage(spark, sample_dir):
    release = Release(spark, sample_dir)
    measure = min(release.conditions)
    is_held_out = (F.col("measure_name") == measure) & F.col("facility_id").rlike(
        r"^\d*[05]$"
    )
    is_plausible = F.col(RATIO).rlike(r"^(0\.9|1\.0)\d*$")
    perturbed_ratio = F.when(is_held_out & is_plausible, "1.55").otherwise(F.col(RATIO))

    def collect_estimates(raw_df):
        estimates_df = withheld.estimate_withheld(raw_df, list(release.conditions))
        return to_tuples(
            estimates_df.where(F.col("measure_name") == measure).drop("known_ratio")
        )

    assert_same_rows(
        collect_estimates(release.raw.withColumn(RATIO, perturbed_ratio)),
        collect_estimates(release.raw),
    )
