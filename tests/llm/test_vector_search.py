"""Test top-k vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa

from careratio.llm import queries, vector_search
from tests.llm.corpus import make_vectors_df
from tests.support import get_physical_plan, to_tuples


def brute_force_top_k(query_rows, rows, k):
    def quantise(vector_rows):
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    result, rows = [], quantise(rows)
    for query_id, query in quantise(query_rows):
        scores = [
            (sum(a * b for a, b in zip(query, row)), i)
            for i, row in rows
            if i != query_id
        ]
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )[:k]
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(result)


def random_vector_rows(num_rows, num_dims, seed=0):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(num_rows, num_dims)) * rng.lognormal(
        0, 0.5, (num_rows, 1)
    )
    return list(enumerate(matrix.astype(np.float32).tolist()))


def test_nearest_vectors_is_exact_with_ties_and_edge_cases(spark, run_query):
    rows = random_vector_rows(1500, 19)
    rows[::3] = [(vec_id, rows[0][1]) for vec_id, _ in rows[::3]]
    edge_cases = [
        None,
        [],
        [0.0] * 19,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-2.0, 1.0],
        [0.5] * 30,
    ]
    rows += [
        *zip(range(2000, 3000, 50), edge_cases),
        (None, [9.0] * 19),
        (-50, rows[1][1]),
        rows[7],
    ]
    actual = run_query(queries.nearest_vectors, embeddings=make_vectors_df(spark, rows))
    query_rows = [row for row in rows if row[0] is not None and row[0] % 50 == 0]
    assert sorted(to_tuples(actual)) == brute_force_top_k(query_rows, rows, 5)


def test_tiled_search_matches_brute_force_without_broadcast(spark):
    rows = random_vector_rows(400, 8, seed=1)
    vectors_df = make_vectors_df(spark, rows)
    actual = vector_search.top_inner_products(
        vectors_df.union(vectors_df), vectors_df, k=3, block_rows=70
    )
    assert sorted(to_tuples(actual)) == brute_force_top_k(rows, rows, 3)
    assert not any(
        operator in get_physical_plan(actual) for operator in ("Broadcast", "Cartesian")
    )


def test_top_k_is_exact_beyond_double_precision_with_fewer_than_k_rows(spark):
    rows = [
        (1, [3e6 + 0.01, 1.0]),
        (2, [3e6 + 0.03, 0.004]),
        (3, [3e6 + 0.03, 0.0]),
        (4, [-1e30]),
    ]
    vectors_df = make_vectors_df(spark, rows, pa.float64())
    actual = vector_search.top_inner_products(vectors_df, vectors_df, k=5)
    assert sorted(to_tuples(actual)) == brute_force_top_k(rows, rows, 5)


def test_pruned_pairs_skip_last_block():
    ids, vectors = zip(*random_vector_rows(900, 64))
    corpus = vector_search.Columns.of(pa.table({"id": ids, "vector": vectors}), 64, 256)
    scores = np.einsum("bdq,bdn->qn", corpus.blocks[:, :, :9], corpus.blocks)
    thresholds = np.sort(scores)[:, -5]
    assert (
        len(vector_search.prune_candidates(corpus[:9], corpus, thresholds)[0]) == 9 * 5
    )
    # Any pair that reads the last block now scores NaN, which no bound can prune.
    corpus.blocks[-1] = np.nan
    with np.errstate(invalid="ignore"):
        assert (
            len(vector_search.prune_candidates(corpus[:9], corpus, thresholds)[0])
            < 0.2 * scores.size
        )


def test_sorting_dimensions_by_magnitude_improves_first_block_pruning():
    matrix = np.random.default_rng(0).normal(size=(900, 64)) / np.arange(64, 0, -1)
    corpus = vector_search.Columns.of(
        pa.table({"id": range(900), "vector": list(matrix)}), 64, 256
    )
    reordered = corpus.reordered(np.argsort(-corpus.mass()))
    thresholds = np.sort(
        np.einsum("bdq,bdn->qn", corpus.blocks[:, :, :9], corpus.blocks)
    )[:, -5]
    expected, actual = (
        vector_search.prune_candidates(vectors[:9], vectors, thresholds)
        for vectors in (corpus, reordered)
    )
    assert np.array_equal(expected, actual)

    def count_pairs_after_first_block(vectors):
        vectors.blocks[1:] = np.nan
        with np.errstate(invalid="ignore"):
            return len(
                vector_search.prune_candidates(vectors[:9], vectors, thresholds)[0]
            )

    assert count_pairs_after_first_block(
        reordered
    ) < 0.2 * count_pairs_after_first_block(corpus)


def test_nearest_vectors_matches_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert (
        sorted(to_tuples(queries.nearest_vectors(spark, sample_dir)))
        == sorted(expected)
        != []
    )
