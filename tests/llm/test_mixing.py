"""Tests for raking, checked against hand-computed and NumPy results, and for sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from careratio.llm import mixing, queries
from careratio.llm.mixing import Target
from careratio.operators.sizing import TASK_BYTES
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, configured, get_physical_plan

ROW_SCHEMA = {"doc_id": "bigint", "source": "string", "n_tokens": "bigint"}

TARGETS = {
    "source": Target({0: 2, 1: 1, 2: 1}),
    "lang": Target(exponent=0),
    "topic": Target({0: 0.3}, default=0.35),
}
EXPECTED_SHARES = ([0.5, 0.25, 0.25], [0.5, 0.5], [0.3, 0.35, 0.35])


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed toward one source, with language and topic dependent on source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "int(greatest(id % 7 - 4, 0)) AS source",
        "int(pmod(hash(id, 1), 10) < 3 + source) AS lang",
        "int(pmod(hash(id, 2), 7 + source) % 3) AS topic",
        "50L + pmod(hash(id, 3), 100) AS n_tokens",
    )


@pytest.mark.filterwarnings("error:The mixture")
def test_probabilities_match_reference_raking_and_sample_meets_targets(skewed):
    mixed_df = mixing.mix(skewed, TARGETS, token_share=0.2)
    sampled_sum = F.sum(F.col("n_tokens") * F.col("sampled").cast("int"))
    tokens, probabilities, sampled_tokens = np.zeros((3, 3, 2, 3))
    cells_df = mixed_df.groupBy(*TARGETS).agg(
        F.sum("n_tokens"), F.max("probability"), sampled_sum
    )
    for row in cells_df.collect():
        tokens[row[:3]], probabilities[row[:3]], sampled_tokens[row[:3]] = row[3:]

    raked = tokens.copy()
    for axis in [0, 1, 2] * 100:
        view = np.moveaxis(raked, axis, -1)
        view *= (
            0.2 * tokens.sum() * np.array(EXPECTED_SHARES[axis]) / view.sum(axis=(0, 1))
        )
    assert np.allclose(probabilities, raked / tokens, atol=1e-4)
    for axis, shares in enumerate(EXPECTED_SHARES):
        actual_shares = np.moveaxis(sampled_tokens, axis, -1).sum(axis=(0, 1)) / (
            0.2 * tokens.sum()
        )
        assert np.allclose(actual_shares, shares, atol=0.02)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF | {TASK_BYTES: "64"}], ids=["small", "large"]
)
def test_handles_underrepresented_null_and_empty_sources(spark, settings):
    rows = [
        (1, "big", 900),
        (2, "big", None),
        (3, "scarce", 20),
        (4, None, 80),
        (5, "hollow", 0),
    ]
    target = Target({"big": 1, "scarce": 1, "hollow": 1, "absent": 5})
    with configured(spark, settings), pytest.warns(
        UserWarning, match="source target by 46%"
    ):
        actual = mixing.mix(
            create_local_dataframe(spark, rows, ROW_SCHEMA), {"source": target}, 0.45
        ).collect()
    assert {row.doc_id: row.probability for row in actual} == {
        1: 0.25,
        2: 0.25,
        3: 1,
        4: 0,
        5: 0,
    }
    assert {row.doc_id for row in actual if row.sampled} - {1, 2} == {3}


def test_sampling_is_deterministic_by_id_and_seed_and_preserves_columns(spark):
    rows = [(i % 90, "ab"[i % 90 < 20], 10) for i in range(100)] + [(None, "a", 10)]
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, ROW_SCHEMA))
    targets = {"source": Target()}
    baseline, repartitioned, reseeded = (
        Counter(mixing.filter_sampled(df, targets, 0.5, seed).collect())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    assert baseline.items() < Counter(docs.collect()).items()


def test_warns_when_raking_does_not_converge(skewed):
    with pytest.warns(UserWarning, match="not settled"):
        mixing.calibrate(
            skewed, TARGETS, token_share=0.55, tolerance=1e-12, max_sweeps=4
        )


def test_query_returns_every_row_without_python_udfs(spark, run_query):
    rows = [*enumerate(map(prose, range(200))), *make_edge_case_rows()]
    result_df = run_query(queries.source_mixture, documents=documents(spark, rows))
    actual = result_df.collect()
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == expected
    assert all(0 <= row.probability <= 1 for row in actual)
    assert {row.topic for row in actual} == {None, *range(queries.NUM_TOPICS)}
    for df in (
        result_df,
        queries.with_mixture_columns(documents(spark, rows).repartition(2)),
    ):
        assert not any(
            keyword in get_physical_plan(df)
            for keyword in ("Python", "Arrow", "Pandas")
        )
