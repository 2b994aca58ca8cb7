"""Pack document chunks into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
Each sequence takes the longest remaining chunk, then the combination of remaining lengths that best
fills it. Chunks of equal length are interchangeable, so the plan is built from the length histogram
of the whole corpus, and each pattern is repeated while enough chunks remain. The sizes of the
histogram and the plan depend on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.llm.frames import (
    with_group_index,
    materialize_parquet,
    unique_column_name,
)
from careratio.llm.tokens import ID_BYTES, serialize_ids
from careratio.sources.literals import create_local_dataframe

# Chunks are split further if the padding fraction exceeds this threshold.
MAX_PADDING = 0.01

PackingPlan = list[tuple[Counter, int]]

# Each row is one part of a split chunk of the given `length`: `size` tokens from offset `skip`.
_SPLIT_SCHEMA = dict.fromkeys(("length", "skip", "size"), "long")

# Chunks of the given `length` with a rank in [`first`, `end`) are assigned to consecutive sequences
# beginning at `sequence`. Each sequence gets `uses` chunks, starting at `offset`.
_RUN_SCHEMA = dict.fromkeys(
    ("length", "first", "end", "uses", "sequence", "offset"), "long"
)


def solve_subset_sum(
    lengths: Iterable[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the chunk counts by length that best fill `capacity`. Ties favour earlier lengths.

    `reachable` is a bitset in which bit s is set if some subset sums to s. Each length is added in
    batches of 1, 2, 4, ... chunks (binary splitting), which can be combined into any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in lengths:
        available = min(counts[length], capacity // length)
        batch_size = 1
        while available:
            batch_size = min(batch_size, available)
            steps.append((length, batch_size, reachable))
            reachable |= reachable << length * batch_size & capacity_mask
            available = available - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, batch_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, sequence count) pairs that cover every chunk in the histogram.

    A pattern maps each length to the number of chunks of that length in one sequence.
    """
    counts = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining = capacity - longest
        counts[longest] -= 1
        pattern = solve_subset_sum(
            reversed(lengths[: bisect_right(lengths, remaining)]), counts, remaining
        )
        counts[longest] += 1
        pattern[longest] += 1
        repeats = min(counts[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            counts[length] -= count * repeats
            if not counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def plan_splits(
    histogram: Mapping[int, int], capacity: int
) -> tuple[dict[int, list[int]], PackingPlan]:
    """Return part sizes for the lengths to split (usually none) and the resulting packing plan.

    A histogram skewed towards one length can leave gaps that no chunk fills. While padding exceeds
    the limit, the longest chunk of each underfilled pattern is split at a power of two, since those
    lengths pack well.
    """
    parts_by_length = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, count in histogram.items():
            for part in parts_by_length[length]:
                counts[part] += count
        plan = list(plan_patterns(counts, capacity))
        total_capacity = capacity * sum(repeats for _, repeats in plan)
        padding = total_capacity - sum(
            length * count for length, count in counts.items()
        )
        underfilled = (
            pattern
            for pattern, _ in plan
            if sum(pattern.elements()) < (1 - MAX_PADDING) * capacity
        )
        lengths_to_split = {max(pattern) for pattern in underfilled} - {1}
        if padding <= MAX_PADDING * total_capacity + capacity or not lengths_to_split:
            return {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }, plan
        split_points = {
            length: 1 << (length - 1).bit_length() - 1 for length in lengths_to_split
        }
        split_sizes = {
            length: (split_at, length - split_at)
            for length, split_at in split_points.items()
        }
        for parts in parts_by_length.values():
            parts[:] = [
                size for part in parts for size in split_sizes.get(part, [part])
            ]


def _iter_runs(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def pack(
    chunks: DataFrame,
    capacity: int,
    slim: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each chunk from `tokens.chunk_documents`.

    Both start at 0 and leave no gaps. Duplicate chunks and chunks with a null `doc_id` are packed
    like any other. Extra columns are preserved. If only the layout is needed, `slim` can hash or
    drop `ids` before anything is materialized. In that case the chunks are recomputed if
    `plan_splits` requires further splits.
    """
    materialized = materialize_parquet(slim(chunks) if slim else chunks, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")
    splits, plan = plan_splits(histogram, capacity)
    if splits:
        rechunked = (
            slim(_split_chunks(chunks, splits))
            if slim
            else _split_chunks(materialized, splits)
        )
        materialized = materialize_parquet(rechunked, "pieces")

    rank_col = unique_column_name(materialized, "rank")
    run_col = unique_column_name(materialized, "run")
    runs = list(_iter_runs(plan))
    max_group_size = max((end for _, _, end, *_ in runs), default=0)
    ranked = with_group_index(
        materialized, "length", ["doc_id", "start"], rank_col, max_group_size
    )
    runs_df = create_local_dataframe(chunks.sparkSession, runs, _RUN_SCHEMA).select(
        F.struct(*_RUN_SCHEMA).alias(run_col)
    )
    join_condition = F.expr(
        f"length = {run_col}.length AND {rank_col} >= {run_col}.first AND {rank_col} < {run_col}.end"
    )
    position_sql = f"({rank_col} - {run_col}.first)"
    layout_cols = {
        "sequence_id": F.expr(
            f"{run_col}.sequence + {position_sql} DIV {run_col}.uses"
        ),
        "offset": F.expr(
            f"{run_col}.offset + {position_sql} % {run_col}.uses * length"
        ),
    }
    return (
        ranked.join(F.broadcast(runs_df), join_condition)
        .withColumns(layout_cols)
        .drop(rank_col, run_col)
    )


def _split_chunks(chunks: DataFrame, splits: Mapping[int, list[int]]) -> DataFrame:
    part_col = unique_column_name(chunks, "part")
    rows = [
        (length, skip, size)
        for length, sizes in splits.items()
        for skip, size in zip(accumulate(sizes, initial=0), sizes)
    ]
    splits_df = create_local_dataframe(chunks.sparkSession, rows, _SPLIT_SCHEMA)
    splits_df = F.broadcast(
        splits_df.select("length", F.struct("skip", "size").alias(part_col))
    )
    skip = F.zeroifnull(f"{part_col}.skip")
    size = F.coalesce(f"{part_col}.size", "length")
    ids = F.substring(
        "ids", (skip * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int")
    )
    updated_cols = {"start": F.col("start") + skip, "length": size, "ids": ids}
    return (
        chunks.join(splits_df, "length", "left")
        .withColumns(updated_cols)
        .drop(part_col)
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, chunk `offsets` and concatenated `ids`.

    The ids are padded to `capacity` unless the token count is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concat_sql = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    byte_length_sql = (
        f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    )
    padded_sql = f"rpad({concat_sql}, {byte_length_sql}, X'{serialize_ids([pad_id]).hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", padded_sql
    )
