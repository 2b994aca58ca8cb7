"""Hamming-distance similarity join on 64-bit codes, using the generalised pigeonhole principle.

See Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: Similarity Search in Hamming Space" (2018). The
bits are split into m partitions, with thresholds of at least -1 that sum to `max_distance - m + 1`.
Two codes within `max_distance` are then within the threshold of at least one partition. This holds
for any such plan, so the sample used for planning affects the cost but not the result.

A partition's leading bits identify a *cell*. Each code is indexed in its own cell and also probes
the lower-numbered cells within the threshold. The partition's remaining bits are probed inside the
task, which keeps most probes out of the shuffle. Each task returns a spanning forest rather than
all matching pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb, inf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure

CODE_BITS = 64
SAMPLE_ROWS = 2048
TILE_ROWS = 2**16

_PARTITION_COUNTS = (2, 3, 4)
_MIN_CELL_BITS = 6
_PAIR_BATCH_SIZE = 2**20

# Costs of shuffling a row and of looking up a probe, relative to verifying one candidate.
_VISIT_COST, _PROBE_COST = 100, 4


@dataclass(frozen=True)
class BitPartition:
    """Bit positions and their Hamming threshold. The first `cell_bits` positions identify a cell."""

    bits: tuple[int, ...]
    cell_bits: int
    threshold: int


def _bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _popcount(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64))


def _bit_flip_combinations(
    bits: Sequence[int], max_flips: int
) -> list[tuple[int, ...]]:
    return [
        flipped
        for count in range(max_flips + 1)
        for flipped in combinations(bits, count)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, count) for count in range(radius + 1))


def group_bits(sample: np.ndarray, num_groups: int) -> list[tuple[int, ...]]:
    """Split the bits into similar-sized groups, greedily adding the most correlated unassigned bit.

    Each group lists its most balanced and independent bits first, as these minimise cell skew.
    """
    bit_matrix = (sample[:, None] >> np.arange(CODE_BITS) & 1).astype(float)
    bias = np.abs(2 * bit_matrix.mean(axis=0) - 1)
    bit_matrix -= bit_matrix.mean(axis=0)
    bit_matrix /= np.maximum(np.linalg.norm(bit_matrix, axis=0), 1e-9)
    abs_corr = np.abs(bit_matrix.T @ bit_matrix) * (1 - np.eye(CODE_BITS))
    unassigned, groups = list(range(CODE_BITS)), []
    for remaining in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            max_corr = abs_corr[np.ix_(unassigned, group or unassigned)].max(axis=1)
            group.append(unassigned.pop(int(max_corr.argmax())))
        groups.append(
            tuple(sorted(group, key=lambda bit: bias[bit] + abs_corr[bit, group].max()))
        )
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return (cost, thresholds) for the cheapest allocation that guarantees full recall.

    Costs are indexed as `costs[partition][threshold]`. A partition with threshold t uses t + 1 of
    the `max_distance + 1` budget units. A partition with threshold -1 is not searched.
    """
    best = [(0.0, ())] + [(inf, ())] * (max_distance + 1)
    for partition_costs in costs:
        cost_by_units = [0.0, *partition_costs]
        best = [
            min(
                (
                    best[total - units][0] + cost_by_units[units],
                    (*best[total - units][1], units - 1),
                )
                for units in range(total + 1)
            )
            for total in range(max_distance + 2)
        ]
    return best[-1]


def plan_search(
    sample: np.ndarray, num_codes: int, max_distance: int, tile_rows: int
) -> list[BitPartition]:
    """Choose the cheapest partitions and thresholds for `num_codes` codes, based on `sample`."""
    left, right = np.triu_indices(len(sample), 1)
    pair_xors = sample[left] ^ sample[right]
    # An average cell, including probes from other cells, should fill only a fraction of a tile.
    cell_bits = max(_MIN_CELL_BITS, ceil(log2(64 * num_codes / tile_rows)))

    def estimate_costs(bits: Sequence[int]) -> list[float]:
        cumulative_pairs = np.bincount(
            _popcount(pair_xors & _bitmask(bits)), minlength=max_distance + 1
        ).cumsum()
        expected_candidates = num_codes * cumulative_pairs / len(pair_xors)
        return [
            expected_candidates[threshold]
            + _PROBE_COST * _hamming_ball_size(len(bits), threshold)
            + _VISIT_COST
            * (1 + _hamming_ball_size(min(cell_bits, len(bits)), threshold))
            for threshold in range(max_distance + 1)
        ]

    groupings = [group_bits(sample, num_groups) for num_groups in _PARTITION_COUNTS]
    (_, thresholds), grouping = min(
        (
            allocate_thresholds(
                [estimate_costs(bits) for bits in grouping], max_distance
            ),
            grouping,
        )
        for grouping in groupings
    )
    return [
        BitPartition(bits, cell_bits, threshold)
        for bits, threshold in zip(grouping, thresholds)
    ]


def find_spanning_edges(
    codes_df: DataFrame,
    max_distance: int,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (node, other) edges that span the graph of code pairs within `max_distance` bits.

    The edges have the same connected components as the full graph. `codes_df` must be materialized,
    with a unique long `code` per row. The search plan is fitted on `sample_rows` of the codes.
    """
    sample = (
        codes_df.orderBy(F.xxhash64("code"), "code")
        .limit(max(sample_rows, 2))
        .collect()
    )
    if len(sample) < 2:
        return codes_df.selectExpr("code AS node", "code AS other").limit(0)
    plan = plan_search(
        np.array([row.code for row in sample]),
        codes_df.count(),
        max_distance,
        tile_rows,
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        codes, is_indexed, is_probe = (
            tile[name].to_numpy() for name in ("code", "indexed", "probing")
        )
        partition = plan[tile["partition"][0].as_py()]
        nodes = np.unique(codes)
        roots = np.arange(len(nodes))
        for probes, candidates in _iter_candidate_pairs(
            codes[is_probe], codes[is_indexed], partition
        ):
            is_match = _popcount(probes ^ candidates) <= max_distance
            roots = _merge_components(
                roots,
                nodes.searchsorted(probes[is_match]),
                nodes.searchsorted(candidates[is_match]),
            )
        is_non_root = nodes != nodes[roots]
        return pa.table(
            {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
        )

    tiles = _tile_skewed_cells(_explode_probe_cells(codes_df, plan), tile_rows).groupBy(
        "partition", "cell", "row", "column"
    )
    return tiles.applyInArrow(find_tile_edges, "node long, other long")


def _explode_probe_cells(
    codes_df: DataFrame, plan: Sequence[BitPartition]
) -> DataFrame:
    """Explode each code into its own cell (`home`) and the lower cells within the threshold."""
    probe_structs = [
        f"named_struct('partition', {index}, 'mask', {_bitmask(prefix_bits)}L, 'flip', {_bitmask(flipped)}L)"
        for index, partition in enumerate(plan)
        for prefix_bits in [partition.bits[: partition.cell_bits]]
        for flipped in _bit_flip_combinations(prefix_bits, partition.threshold)
    ]
    return (
        codes_df.selectExpr("code", f"inline(array({', '.join(probe_structs)}))")
        .filter("((code ^ flip) & mask) <= (code & mask)")
        .selectExpr(
            "partition", "(code ^ flip) & mask AS cell", "code", "flip = 0 AS home"
        )
    )


def _tile_skewed_cells(probes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed cell into a grid where every (probe, indexed code) pair shares one tile."""
    cell_cols = ["partition", "cell"]
    counts_df = probes_df.groupBy(*cell_cols).count().filter(F.col("count") > tile_rows)
    skewed_cells = checkpoint_and_measure(counts_df)
    grid_size = F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1)).cast("int")
    grid_df = join_lookup(
        probes_df, skewed_cells, cell_cols, counts=skewed_cells.frame
    ).withColumns({"side": grid_size, "own": F.pmod(F.hash("code"), grid_size)})
    # Steps below `side` replicate the code across its grid row as a probe; the remaining steps
    # replicate it down its grid column as an indexed code.
    replicated_df = grid_df.selectExpr(
        "*", "explode(sequence(0, if(home, 2 * side - 2, side - 1))) AS step"
    )
    return replicated_df.selectExpr(
        *cell_cols,
        "if(step < side, own, (own + step + 1) % side) AS row",
        "if(step < side, step, own) AS column",
        "code",
        "step < side AS probing",
        "home AND (step >= side OR step = own) AS indexed",
    )


def _iter_candidate_pairs(
    probes: np.ndarray, indexed: np.ndarray, partition: BitPartition
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one cell's candidate pairs within the partition's threshold, in bounded batches."""
    if len(indexed) == 0:
        return
    prefix_bits = partition.bits[: partition.cell_bits]
    suffix_bits = partition.bits[partition.cell_bits :]
    indexed = indexed[np.argsort(indexed & _bitmask(suffix_bits))]
    keys = indexed & _bitmask(suffix_bits)
    prefix_distances = _popcount((probes ^ indexed[0]) & _bitmask(prefix_bits))
    for flipped in _bit_flip_combinations(suffix_bits, partition.threshold):
        eligible = probes[prefix_distances + len(flipped) <= partition.threshold]
        probe_keys = (eligible ^ _bitmask(flipped)) & _bitmask(suffix_bits)
        starts = keys.searchsorted(probe_keys)
        counts = keys.searchsorted(probe_keys, "right") - starts
        splits = np.flatnonzero(np.diff(counts.cumsum() // _PAIR_BATCH_SIZE)) + 1
        for batch, start, count in zip(
            *(np.split(array, splits) for array in (eligible, starts, counts))
        ):
            indices = np.repeat(start - count.cumsum() + count, count) + np.arange(
                count.sum()
            )
            yield np.repeat(batch, count), indexed[indices]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find `roots`, mapping each node to its component's lowest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
