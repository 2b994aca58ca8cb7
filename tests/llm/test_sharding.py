"""Tests for Karmarkar-Karp differencing, load balancing across blocks and shard file round trips."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from careratio.llm import queries, sharding
from careratio.sources.literals import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose


def compute_shard_loads(sizes, initial_loads):
    return (
        np.bincount(
            sharding.difference(sizes, initial_loads), sizes, len(initial_loads)
        )
        + initial_loads
    )


def test_differencing_balances_better_than_greedy_largest_first():
    # Greedy assignment to the least-loaded shard would give loads of 17 and 13.
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert list(compute_shard_loads([3, 3, 2, 1], [6, 0, 3])) == [6, 6, 6]
    assert sorted(compute_shard_loads([5], [0, 0, 0])) == [0, 0, 5]


def test_balances_shards_with_groups_larger_than_a_block(spark):
    rng = Random(0)
    sizes = [16 + int(rng.lognormvariate(6, 1)) for _ in range(6000)]
    sizes += [sum(sizes) // 9, sum(sizes) // 14, sum(sizes) // 30]
    groups_df = create_local_dataframe(
        spark, enumerate(sizes), {"group": "bigint", "size": "bigint"}
    )
    assignments = sharding.balance_shards(groups_df, 8, block_groups=300).collect()
    assert sorted(row[:2] for row in assignments) == list(enumerate(sizes))
    loads = np.bincount(
        [row.shard for row in assignments], [row.size for row in assignments], 8
    )
    assert np.ptp(loads) < 0.002 * loads.mean()
    assert set(assignments) == set(
        sharding.balance_shards(groups_df.repartition(3), 8, block_groups=300).collect()
    )


def test_query_colocates_duplicate_texts_and_balances_remaining_shards(
    spark, run_query
):
    rows = [(i, prose(i, 5 + i % 90)) for i in range(1600)]
    rows += [(2000 + i, prose("hot")) for i in range(800)] + make_edge_case_rows()
    actual = run_query(
        queries.balanced_shards, documents=documents(spark, rows)
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 16, crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {data for _, data in encoded}
    )

    shards = defaultdict(list)
    for row in actual:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(40)) and {
        row.grown_shard for row in actual
    } == {None}
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    multi_text_shards = [
        shard for shard in shards.values() if len({row.text_crc32 for row in shard}) > 1
    ]
    loads = [sum(row.size for row in shard) for shard in multi_text_shards]
    assert len(multi_text_shards) == 37 and np.ptp(loads) < 0.01 * np.mean(loads)


def test_shard_files_contain_every_document_in_slot_order(spark, tmp_path):
    rows = [*enumerate(map(prose, range(40))), (None, None)]
    sharded_df = sharding.assign_shards(
        sharding.compute_document_sizes(documents(spark, rows)), 3
    )
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    restored = []
    for shard in range(3):
        table = pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pydict()
        assert table["slot"] == list(range(len(table["slot"])))
        restored += zip(table["doc_id"], table["text"])
    assert Counter(restored) == Counter(rows)
