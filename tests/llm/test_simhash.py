"""Tests for SimHash fingerprints, Hamming search and grouping against a brute-force reference."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from careratio.llm import hamming, queries, simhash
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in product(codes, codes)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_boundary_fingerprints(distance):
    """Generate random walks flipping `distance` or `distance + 1` bits per step, plus a dense cluster."""
    rng, codes = Random(distance), set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(15):
            codes.add(code)
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    codes.update(
        sum(1 << bit for bit in rng.sample(range(40, 64), 4)) for _ in range(400)
    )
    return [code - (code >> 63 << 64) for code in codes]


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, hamming.TILE_ROWS), (4, 64), (7, 2**12)]
)
def test_search_matches_brute_force_connected_components(spark, distance, tile_rows):
    codes = generate_boundary_fingerprints(distance)
    codes_df = create_local_dataframe(spark, zip(codes), {"code": "bigint"})
    edges = hamming.find_spanning_edges(
        codes_df, distance, sample_rows=300, tile_rows=tile_rows
    ).collect()
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_near_pairs(codes, distance)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(2048).toDF("code")
    assert 2047 <= hamming.find_spanning_edges(cluster_df, 4).count() < 20 * 2048


def test_thresholds_minimize_cost_with_full_recall():
    rng = Random(1)
    for _ in range(50):
        costs = [sorted(rng.lognormvariate(0, 3) for _ in range(5)) for _ in range(3)]
        optimum = min(
            (sum(cost[t] for cost, t in zip(costs, thresholds) if t >= 0), thresholds)
            for thresholds in product(range(-1, 5), repeat=3)
            if sum(thresholds) == 4 - 3 + 1
        )
        assert hamming.allocate_thresholds(costs, 4)[1] == optimum[1]


def test_correlated_bits_share_a_partition_that_is_not_searched():
    correlated_bits = set(range(0, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    sample = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    sample = np.where(sample & 1, sample | mask, sample & ~mask)
    plan = hamming.plan_search(sample, 100_000, 4, hamming.TILE_ROWS)
    assert sorted(bit for partition in plan for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold + 1 for partition in plan) == 5
    assert [
        partition.threshold
        for partition in plan
        if correlated_bits <= set(partition.bits)
    ] == [-1]


def test_constant_bits_are_excluded_from_bucket_keys():
    sample = np.random.default_rng(0).integers(0, 2**56, 500)
    assert all(max(group[:8]) < 56 for group in hamming.group_bits(sample, 2))


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, group) rows, including incremental edits of one text."""
    words = prose("edited", 500).split()
    revisions = []
    for step in range(40):
        words[step * 12] = f"edit{step}"
        revisions.append(" ".join(words))
    texts = [
        *revisions,
        *[prose("copied")] * 40,
        prose("copied").replace(" ", "\t "),
        *map(prose, range(30)),
    ]
    rows = [
        *zip(Random(0).sample(range(500), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    codes = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(codes, find_near_pairs(set(codes), 4))
    return [(*row, code, min(components[code])) for row, code in zip(rows, codes)]


def min_id_in_group(corpus, group):
    return min(
        (row[0] for row in corpus if row[3] == group and row[0] is not None),
        default=None,
    )


def test_query_matches_brute_force_comparison(spark, run_query, corpus):
    docs = documents(spark, [row[:2] for row in corpus])
    actual = run_query(queries.near_duplicates, documents=docs).collect()
    expected = [
        (doc_id, f"{code:016x}", min_id_in_group(corpus, group))
        for doc_id, _, code, group in corpus
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert any(
        a[3] == b[3] and (a[2] ^ b[2]).bit_count() > 4
        for a, b in product(corpus, corpus)
    )


def test_deduplication_keeps_one_row_per_group(spark, at_scale, corpus):
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in corpus]))
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert Counter(deduplicated) <= Counter(docs.collect())
    group_by_text = {text: group for _, text, _, group in corpus}
    expected = [
        (group, min_id_in_group(corpus, group)) for group in set(group_by_text.values())
    ]
    assert Counter(
        (group_by_text[row.text], row.doc_id) for row in deduplicated
    ) == Counter(expected)
