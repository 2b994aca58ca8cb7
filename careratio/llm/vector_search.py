"""Exact top-k inner product search using columnar branch and bound.

See de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN Search on Vertically Decomposed Data"
(2002). Vectors are stored by dimension, and scores accumulate one block of dimensions at a time.
The contribution of the remaining dimensions is bounded by the product of the two remaining norms. A
pair is pruned once its upper bound cannot beat the query's current k-th best score. Dimensions with
the largest sums of squares come first, so that the remaining norms shrink as quickly as possible.

Queries and rows are both hash-partitioned into blocks of bounded size. Each pair of blocks is a
tile, which returns k rows per query, and the per-tile results are merged. Nothing is broadcast.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 2**15

_DIMENSION_BLOCKS = 8
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 128, 1024

# Compact the candidates once at most this fraction remains. Above it, a matrix product is cheaper.
_COMPACTION_THRESHOLD = 0.05

# Tolerance on the bounds, relative to the norms. It far exceeds any rounding error.
_EPSILON = 1e-9

_INT64_INFO = np.iinfo(np.int64)


class Columns:
    """Integer-valued vectors in columnar layout, with the remaining norms from each block on."""

    def __init__(
        self, ids: np.ndarray, blocks: np.ndarray, remaining_norms: np.ndarray
    ):
        self.ids = ids
        self.blocks = blocks
        self.remaining = remaining_norms

    @classmethod
    def of(cls, table: pa.Table, num_dims: int, scale: int) -> "Columns":
        """Build from a table, sorting by `id` and quantizing and zero-padding each `vector`."""
        table = table.sort_by("id")
        block_width = ceil(num_dims / _DIMENSION_BLOCKS)
        matrix = np.zeros((len(table), _DIMENSION_BLOCKS * block_width))
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        values = pc.list_flatten(table["vector"]).to_numpy().astype(float)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * values)
        blocks = np.ascontiguousarray(matrix.T).reshape(
            _DIMENSION_BLOCKS, block_width, len(table)
        )
        return cls._with_norms(table["id"].to_numpy(), blocks)

    @classmethod
    def _with_norms(cls, ids: np.ndarray, blocks: np.ndarray) -> "Columns":
        squared_norms = np.vstack(
            [np.einsum("bdn,bdn->bn", blocks, blocks), np.zeros(len(ids))]
        )
        return cls(ids, blocks, np.sqrt(squared_norms[::-1].cumsum(axis=0)[::-1]))

    def mass(self) -> np.ndarray:
        """Return the sum of squares of each dimension."""
        return np.einsum("bdn,bdn->bd", self.blocks, self.blocks).ravel()

    def reordered(self, dim_order: np.ndarray) -> "Columns":
        """Return the vectors with their dimensions permuted into `dim_order`."""
        by_dimension = self.blocks.reshape(len(dim_order), len(self))
        return self._with_norms(
            self.ids, by_dimension[dim_order].reshape(self.blocks.shape)
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice) -> "Columns":
        return Columns(
            self.ids[index], self.blocks[:, :, index], self.remaining[:, index]
        )


def prune_candidates(
    queries: Columns, rows: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact score of pairs that may reach `thresholds`."""
    thresholds = thresholds - _EPSILON * queries.remaining[0] * rows.remaining[0].max()
    scores = np.zeros((len(queries), len(rows)))
    for block in range(_DIMENSION_BLOCKS):
        scores += queries.blocks[block].T @ rows.blocks[block]
        remaining_bound = np.outer(
            queries.remaining[block + 1], rows.remaining[block + 1]
        )
        is_candidate = ~(scores + remaining_bound < thresholds[:, None])
        if np.count_nonzero(is_candidate) <= _COMPACTION_THRESHOLD * is_candidate.size:
            break
    query_idx, row_idx = np.nonzero(is_candidate)
    scores = scores[query_idx, row_idx]
    for block in range(block + 1, _DIMENSION_BLOCKS):
        scores += np.einsum(
            "dn,dn->n",
            queries.blocks[block][:, query_idx],
            rows.blocks[block][:, row_idx],
        )
        remaining_bound = (
            queries.remaining[block + 1, query_idx] * rows.remaining[block + 1, row_idx]
        )
        is_candidate = ~(scores + remaining_bound < thresholds[query_idx])
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        scores = scores[is_candidate]

    # Doubles represent integers exactly up to 2^53. Rescore pairs that could exceed that limit.
    is_exact = queries.remaining[0, query_idx] * rows.remaining[0, row_idx] < 2**52
    exact_scores = np.where(is_exact, scores, 0).astype(np.int64)
    for pair in np.flatnonzero(~is_exact):
        terms = zip(
            queries.blocks[:, :, query_idx[pair]].flat,
            rows.blocks[:, :, row_idx[pair]].flat,
        )
        exact_scores[pair] = min(
            max(sum(int(a) * int(b) for a, b in terms), _INT64_INFO.min),
            _INT64_INFO.max,
        )
    return query_idx, row_idx, exact_scores


def _top_k_rows(queries: Columns, rows: Columns, k: int) -> pa.Table:
    """Return each query's top k rows. Rows are in id order, so later ones must score strictly higher."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries), -np.inf)
    start = 0
    while start < len(rows):
        # Start with a small batch to set the initial thresholds, then grow the batch size.
        batch = rows[start : start + min(start + 8 * k, _ROWS_AT_ONCE)]
        query_idx, row_idx, scores = prune_candidates(queries, batch, thresholds)
        candidates = np.stack([query_idx, batch.ids[row_idx], scores])
        top_k = np.hstack(
            [top_k, candidates[:, queries.ids[query_idx] != batch.ids[row_idx]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1] + 1.0
        top_k = top_k[:, rank < k]
        start += len(batch)
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k matches as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(scale * x),
    and shorter vectors are zero-padded. Ties go to the smaller id, and a query never matches its
    own id. Rows are skipped if the id or vector is null, or a component is null or non-finite after
    scaling. Duplicate rows are ranked separately, while queries are deduplicated by id, keeping the
    lexicographically smallest vector. Scores are clamped to the int64 range.
    """
    queries = (
        _select_valid_vectors(queries, scale)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    rows = _select_valid_vectors(rows, scale)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(ceil(queries.count() / block_rows), 1)
    row_blocks = max(ceil(rows.count() / block_rows), ceil(parallelism / query_blocks))

    def search_tile(tile: pa.Table) -> pa.Table:
        num_dims = pc.max(pc.list_value_length(tile["vector"])).as_py()
        with np.errstate(over="ignore", invalid="ignore"):
            tile_queries = Columns.of(tile.filter(tile["asks"]), num_dims, scale)
            tile_rows = Columns.of(
                tile.filter(pc.invert(tile["asks"])), num_dims, scale
            )
            dim_order = np.argsort(-tile_queries.mass() * tile_rows.mass())
            tile_queries, tile_rows = tile_queries.reordered(
                dim_order
            ), tile_rows.reordered(dim_order)
            starts = range(0, max(len(tile_queries), 1), _QUERIES_AT_ONCE)
            return pa.concat_tables(
                _top_k_rows(
                    tile_queries[start : start + _QUERIES_AT_ONCE], tile_rows, k
                )
                for start in starts
            )

    def replicate_to_tiles(
        df: DataFrame,
        is_query: bool,
        num_blocks: int,
        num_replicas: int,
        tile_expr: str,
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(hash(id), {num_blocks}) AS own",
            f"explode(sequence(0, {num_replicas - 1})) AS other",
        )
        return replicated.select(
            "id",
            "vector",
            F.lit(is_query).alias("asks"),
            F.expr(tile_expr).alias("tile"),
        )

    tiles = replicate_to_tiles(
        queries, True, query_blocks, row_blocks, f"own * {row_blocks}L + other"
    ).union(
        replicate_to_tiles(
            rows, False, row_blocks, query_blocks, f"other * {row_blocks}L + own"
        )
    )
    # Tiles are small but compute-heavy, so the partition count must not be derived from data size.
    num_partitions = min(2 * query_blocks * row_blocks, 64 * parallelism)
    candidates = tiles.repartition(num_partitions, "tile").groupBy("tile")
    candidates = candidates.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < float("inf")
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
