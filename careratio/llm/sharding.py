"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

A *partial partition* distributes a subset of the groups across all shards. Differencing starts with
one per group and repeatedly merges the two with the largest spread, pairing the largest part of one
with the smallest part of the other, until a single partition remains.

A whole corpus is too large for one task, so large groups are assigned first, recursively. The rest
are hash-partitioned into blocks. Each block's differencing includes a partial partition for its
share of the large groups' load, so that together the blocks offset the imbalance.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.llm.frames import skew_left_join, with_group_index, materialize_parquet
from careratio.llm.texts import to_utf8
from careratio.sources.scratch import checkpoint

ROW_OVERHEAD_BYTES = 16
BLOCK_GROUPS = 2**14

# A group is large if it exceeds N times the mean size, so at most 1 in N groups is large.
_LARGE_GROUP_FACTOR = 8


def difference(sizes: Sequence[int], initial_loads: Sequence[float]) -> np.ndarray:
    """Return the shard index for each size, given the shards' `initial_loads`."""
    num_shards = len(initial_loads)
    # Nodes are numbered shards first, then sizes. A part is (total size, smallest node), and a
    # partial partition lists its non-empty parts in ascending order of size.
    parent = np.arange(num_shards + len(sizes))

    def make_heap_entry(parts: list[tuple[float, int]]) -> tuple:
        spread = parts[-1][0] - (parts[0][0] if len(parts) == num_shards else 0)
        return -spread, parts[-1][1], parts

    heap = [
        make_heap_entry([(size, node)]) for node, size in enumerate(sizes, num_shards)
    ]
    heap.append(make_heap_entry(sorted(zip(initial_loads, range(num_shards)))))
    heapq.heapify(heap)
    while len(heap) > 1:
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        # The largest parts of each side pair with empty parts of the other, so they are unchanged.
        overlap = max(len(first) + len(second) - num_shards, 0)
        parts = first[overlap:] + second[overlap:]
        for (total, node), (other_total, other_node) in zip(
            first[:overlap], reversed(second[:overlap])
        ):
            parent[max(node, other_node)] = min(node, other_node)
            parts.append((total + other_total, min(node, other_node)))
        heapq.heappush(heap, make_heap_entry(sorted(parts)))
    while (parent >= num_shards).any():
        parent = parent[parent]
    return parent[num_shards:]


def balance_shards(
    groups: DataFrame, num_shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Add `shard` to materialized (`group`, `size`) rows, about `block_groups` rows per task."""
    num_groups, total_bytes = groups.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    if num_groups <= block_groups:
        return _assign_groups_by_block(groups, 1, [0.0] * num_shards)
    is_large = F.col("size") > _LARGE_GROUP_FACTOR * total_bytes / num_groups
    large_groups = balance_shards(
        checkpoint(groups.filter(is_large)), num_shards, block_groups
    )
    loads = dict(large_groups.groupBy("shard").sum("size").collect())
    remaining_bytes = max(total_bytes - sum(loads.values()), 1)
    load_per_byte = [
        loads.get(shard, 0) / remaining_bytes for shard in range(num_shards)
    ]
    return large_groups.union(
        _assign_groups_by_block(
            groups.filter(~is_large), ceil(num_groups / block_groups), load_per_byte
        )
    )


def _assign_groups_by_block(
    groups: DataFrame, num_blocks: int, load_per_byte: Sequence[float]
) -> DataFrame:
    """Assign groups to shards per block, with initial loads proportional to the block's size."""

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        sizes = block["size"].to_pylist()
        loads = (sum(sizes) * np.array(load_per_byte)).tolist()
        return block.append_column(
            "shard", pa.array(difference(sizes, loads), pa.int32())
        )

    blocks = groups.withColumn(
        "block", F.pmod(F.xxhash64("group"), F.lit(num_blocks))
    ).groupBy("block")
    return checkpoint(
        blocks.applyInArrow(assign_block, "group long, size long, shard int")
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `size` (bytes, including row overhead) and `group` (text hash).

    A null text gets the same size and group as an empty one.
    """
    size = F.octet_length(to_utf8("text")).cast("long") + ROW_OVERHEAD_BYTES
    group = F.xxhash64(to_utf8("text"))
    return docs.select("doc_id", "text", size.alias("size"), group.alias("group"))


def assign_shards(
    docs: DataFrame, num_shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Set `shard` and `slot`, a contiguous index within the shard, on each row.

    Expects the columns of `compute_document_sizes` and passes any others through. Groups are never
    split, so one that exceeds the mean shard size gets its own shard. Duplicate rows and rows with
    a null id each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = materialize_parquet(docs.drop("shard", "slot"), "sized")
    groups = checkpoint(docs.groupBy("group").agg(F.sum("size").alias("size")))
    sharded_docs = skew_left_join(
        docs, balance_shards(groups, num_shards, block_groups).drop("size"), "group"
    )
    return with_group_index(
        sharded_docs, "shard", ["doc_id", "group"], "slot", docs.count()
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. `path` must not already exist."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
