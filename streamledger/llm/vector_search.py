"""Exact top-k vector search that uses lower bounds to prune most distance computations.

For two vectors split into segments of ``n`` components, the squared distance is at least the sum of
``n * ((mean difference)^2 + (std difference)^2)`` over the segments, and the bound tightens
as the segments shrink (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear
Embedding", 2012). Given the norms, a lower bound on distance is an upper bound on inner product.

Spark pairs each query block with each candidate block, then merges the top-k results of all pairs.
"""

import math
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from streamledger.llm.corpus import group_by_balanced
from streamledger.plans.scratch import materialize

Metric = Literal["inner_product", "euclidean"]

# Compute bounds for this many queries and candidates at a time so they fit in the CPU cache.
VECTOR_BATCH_ROWS = 256
MAX_GATHER_VALUES = 1 << 17
# Pruning tolerance for floating-point error, relative to the squared norms.
SCORE_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` candidates of each query.

    Both inputs need an integer ``vec_id`` and a numeric array ``embedding``; other columns are
    ignored. The score is the inner product or the negative squared distance, in double precision.
    Ranks start at 1, with ties broken by the smaller id. A query with fewer than ``k`` candidates
    returns all of them, so empty input returns no rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically greatest vector. Shorter vectors are zero-padded. Each task holds two
    blocks of about ``block_values`` components.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    spark = queries.sparkSession
    queries = _usable(queries)
    candidates = _usable(candidates)
    query_blocks = _count_blocks(queries, block_values)
    candidate_blocks = max(
        _count_blocks(candidates, block_values),
        math.ceil(spark.sparkContext.defaultParallelism / query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        blocks: int,
        block_stride: int,
        replicas: int,
        replica_stride: int,
    ) -> GroupedData:
        """Replicate blocks and group by tile. Tile ids are row-major, one row per query block."""
        first_tile = pmod(xxhash64("vec_id"), lit(blocks)).cast("int") * block_stride
        tiles = sequence(
            first_tile,
            first_tile + (replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return group_by_balanced(
            df.withColumn("tile", explode(tiles)), "tile", blocks * replicas
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k, metric, skip_own_id)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_tile(queries, query_blocks, candidate_blocks, candidate_blocks, 1)
        .cogroup(
            group_by_tile(
                candidates, candidate_blocks, 1, query_blocks, candidate_blocks
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _usable(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return materialize(
        df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
        .filter(col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _count_blocks(df: DataFrame, block_values: int) -> int:
    count, dim = df.agg(F.count("*"), F.max(size("embedding"))).first()
    return max(1, math.ceil(count * (dim or 1) / block_values))


class VectorBatch:
    """A batch of vectors with precomputed segment statistics, ordered from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        dim = vectors.shape[1]
        segment_lengths = [length for length in (512, 128, 32, 8) if length < dim] + [2]
        self.levels = [
            _segment_statistics(vectors, length) for length in segment_lengths
        ]


def _segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound the vector distances."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def prune_candidate_pairs(
    queries: VectorBatch,
    candidates: VectorBatch,
    min_scores: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may reach the query's minimum score."""
    sq_norms = queries.squares[:, None] + candidates.squares
    max_sq_dist = (
        sq_norms - 2 * min_scores[:, None]
        if metric == "inner_product"
        else -min_scores[:, None]
    )
    max_sq_dist = max_sq_dist + SCORE_TOLERANCE * sq_norms
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    keep_mask = np.ones(sq_norms.shape, bool)
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        # The statistics preserve vector norms, so squared distances need only one matrix product.
        keep_mask &= (
            sq_norms - 2 * (query_level[rows] @ candidate_level[columns].T)
            <= max_sq_dist
        )
        row_mask = keep_mask.any(axis=1)
        column_mask = keep_mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            rows = rows[row_mask]
            columns = columns[column_mask]
            subset = np.ix_(row_mask, column_mask)
            keep_mask = keep_mask[subset]
            sq_norms = sq_norms[subset]
            max_sq_dist = max_sq_dist[subset]
    row_idx, column_idx = np.nonzero(keep_mask)
    return rows[row_idx], columns[column_idx]


def _compute_exact_scores(
    queries: VectorBatch,
    candidates: VectorBatch,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    scores = np.empty(len(rows))
    chunk_size = max(1, MAX_GATHER_VALUES // queries.vectors.shape[1])
    for start in range(0, len(rows), chunk_size):
        pairs = slice(start, start + chunk_size)
        left = queries.vectors[rows[pairs]]
        right = candidates.vectors[columns[pairs]]
        if metric == "euclidean":
            left, right = left - right, right - left
        scores[pairs] = np.einsum("ij,ij->i", left, right)
    return scores


class _TopKAccumulator:
    """Running top ``k`` candidates for each query. Empty slots have a score of ``-inf``."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in candidates. Ties keep the first seen, so ids must ascend per row and across calls."""
        is_better = scores > self.scores[rows, -1]
        if not is_better.any():
            return
        updated_rows, row_starts, rows = np.unique(
            rows[is_better], return_index=True, return_inverse=True
        )
        k = self.scores.shape[1]
        slots = k + np.arange(len(rows)) - row_starts[rows]
        padding = ((0, 0), (0, slots.max() + 1 - k))
        all_scores = np.pad(self.scores[updated_rows], padding, constant_values=-np.inf)
        all_ids = np.pad(self.ids[updated_rows], padding)
        all_scores[rows, slots], all_ids[rows, slots] = (
            scores[is_better],
            ids[is_better],
        )
        top_idx = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
        self.scores[updated_rows] = np.take_along_axis(all_scores, top_idx, axis=1)
        self.ids[updated_rows] = np.take_along_axis(all_ids, top_idx, axis=1)


def _split_vector_batches(table: pa.Table, dim: int) -> list[VectorBatch]:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    vectors = np.zeros((len(ids), dim))
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["embedding"]
    ).to_numpy()
    slices = (
        slice(start, start + VECTOR_BATCH_ROWS)
        for start in range(0, len(ids), VECTOR_BATCH_ROWS)
    )
    return [VectorBatch(ids[rows], vectors[rows]) for rows in slices]


def _search_tile(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    metric: Metric,
    skip_own_id: bool,
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(query_rows) or not len(candidate_rows):
        return schema.empty_table()
    embedding_columns = (query_rows["embedding"], candidate_rows["embedding"])
    dim = max(
        1,
        *(pc.max(pc.list_value_length(column)).as_py() for column in embedding_columns),
    )
    candidate_batches = _split_vector_batches(candidate_rows, dim)

    results = []
    for queries in _split_vector_batches(query_rows, dim):
        acc = _TopKAccumulator(len(queries.ids), min(k, len(candidate_rows)))
        for candidates in candidate_batches:
            rows, columns = prune_candidate_pairs(
                queries, candidates, acc.scores[:, -1], metric
            )
            if skip_own_id:
                not_self = queries.ids[rows] != candidates.ids[columns]
                rows, columns = rows[not_self], columns[not_self]
            scores = _compute_exact_scores(queries, candidates, rows, columns, metric)
            acc.offer(rows, candidates.ids[columns], scores)
        filled = np.nonzero(acc.scores > -np.inf)
        result_arrays = [queries.ids[filled[0]], acc.ids[filled], acc.scores[filled]]
        results.append(pa.table(result_arrays, schema=schema))
    return pa.concat_tables(results)
