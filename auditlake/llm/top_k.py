"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors is sorted along every dimension. A query scans those lists in descending order
of score contribution and scores each vector it visits. The values at the current depth give an
upper bound on the score of any unvisited vector, and the scan stops once that bound falls below the
k-th best score (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003).

The search terminates early when a few dimensions dominate or some vectors have much larger norms
than the rest. For dense vectors of equal norm it visits nearly all, costing O(queries * vectors).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.arrays import flat

# Each row is replicated once per block of the other side, so square blocks minimise shuffle size.
BLOCK_ROWS = 16_384

_INITIAL_DEPTH = 8
_LONG = np.iinfo(np.int64)


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`. Return null if any is null, NaN or infinite."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    quantised = F.transform(
        embedding, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(F.forall(embedding, is_finite), quantised)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_vectors: int = BLOCK_ROWS,
    block_queries: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `k` highest inner products per query as `query_id, rank, vec_id, score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, ranks start at 1, and ties go to the smaller id. Rows with a null id, vector
    or component are dropped. Shorter vectors are zero-padded, and scores are clamped to the bigint
    range. Duplicate vector rows are ranked separately; queries that share an id share one ranking.
    The result is empty if either input is empty.

    Each pair of blocks, about `block_queries` by `block_vectors` rows, is searched in one UDF call.
    This bounds memory per call regardless of how many rows share an id or a vector. Only each
    query's top `k` per block pair are shuffled for the final ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks, vector_blocks = grid_shape(
        queries.count(), vectors.count(), cores, block_queries, block_vectors
    )

    query_axis = ("query_block", query_blocks)
    vector_axis = ("vector_block", vector_blocks)
    blocked_queries = _assign_grid_blocks(queries, query_axis, vector_axis)
    blocked_vectors = _assign_grid_blocks(
        _limit_duplicates(vectors, k), vector_axis, query_axis
    )
    grid_keys = ("query_block", "vector_block")
    candidates = (
        blocked_queries.groupBy(*grid_keys)
        .cogroup(blocked_vectors.groupBy(*grid_keys))
        .applyInArrow(
            partial(_search, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def grid_shape(
    n_queries: int,
    n_vectors: int,
    cores: int,
    block_queries: int = BLOCK_ROWS,
    block_vectors: int = BLOCK_ROWS,
) -> tuple[int, int]:
    """Return the query and vector block counts, splitting queries further to use idle cores."""
    vector_blocks = max(1, math.ceil(n_vectors / block_vectors))
    min_query_blocks = min(cores // vector_blocks, n_queries)
    return max(1, math.ceil(n_queries / block_queries), min_query_blocks), vector_blocks


class SortedLists:
    """A block of vectors with an ascending sort index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.order = np.argsort(np.ascontiguousarray(vectors.T), axis=1)

    def best(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top `k` vectors, and the number of vectors scored."""
        nonneg_dims = np.flatnonzero(query >= 0)
        neg_dims = np.flatnonzero(query < 0)
        visited = self.ids == exclude_id
        ids = scores = np.empty(0, np.int64)
        depth = n_scored = 0
        while not visited.all():
            depth_range = slice(depth, max(_INITIAL_DEPTH, 2 * depth))
            highest = self.order[:, ::-1][nonneg_dims, depth_range]
            lowest = self.order[neg_dims, depth_range]
            prev_visited = visited.copy()
            visited[highest] = visited[lowest] = True
            new_indices = np.flatnonzero(visited & ~prev_visited)
            depth = depth_range.stop
            n_scored = n_scored + len(new_indices)

            ids = np.concatenate((ids, self.ids[new_indices]))
            scores = np.concatenate(
                (scores, _as_long(self.vectors[new_indices] @ query))
            )
            ids, scores = _select_top_k(ids, scores, k)

            frontier = np.empty((1, len(query)), query.dtype)
            frontier[0, nonneg_dims] = self.vectors[highest[:, -1], nonneg_dims]
            frontier[0, neg_dims] = self.vectors[lowest[:, -1], neg_dims]
            # Compare strictly: a vector that ties the k-th score could still win with a smaller id.
            if len(scores) == k and _as_long(frontier @ query)[0] < scores[-1]:
                break
        return ids, scores, n_scored


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row, since no more can appear in a top-k result."""
    counts_df = vectors.groupBy("vec_id", "vector").count()
    repeated_ids = F.array_repeat("vec_id", F.least("count", F.lit(k)).cast("int"))
    return counts_df.select(F.explode(repeated_ids).alias("vec_id"), "vector")


def _assign_grid_blocks(
    rows: DataFrame, axis: tuple[str, int], other: tuple[str, int]
) -> DataFrame:
    """Hash rows into blocks along `axis` and replicate them to every block of the `other` axis."""
    (axis_name, axis_blocks), (other_name, other_blocks) = axis, other
    return rows.select(
        "*",
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(axis_blocks))
        .cast("int")
        .alias(axis_name),
        F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other_name),
    )


def _search(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    query_matrix, vector_matrix = _to_matrices(queries["vector"], vectors["vector"])
    index = SortedLists(vectors["vec_id"].to_numpy(), vector_matrix)
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), query_matrix, strict=True
    ):
        ids, scores, _ = index.best(query, k, query_id)
        results.append(np.stack((np.full_like(ids, query_id), ids, scores)))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Pad two vector columns into equal-width matrices, using Python ints if scores may overflow."""
    ragged = [(values, np.diff(offsets)) for values, offsets in map(flat, columns)]
    width = max(int(lengths.max(initial=1)) for _, lengths in ragged)
    max_abs = [
        max(int(values.max(initial=0)), -int(values.min(initial=0)))
        for values, _ in ragged
    ]
    matrices = []
    for values, lengths in ragged:
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        matrices.append(
            matrix if width * math.prod(max_abs) <= _LONG.max else matrix.astype(object)
        )
    return matrices


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    top_indices = np.lexsort((ids, ~scores))[:k]
    return ids[top_indices], scores[top_indices]
