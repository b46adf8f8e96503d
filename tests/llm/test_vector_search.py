"""Compare top-k vector search with a brute-force reference implementation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from streamledger.llm.queries import nearest_vectors
from streamledger.llm.vector_search import VectorBatch, prune_candidate_pairs, top_k
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(
    vectors: dict, query_ids, k: int, metric: str = "inner_product"
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        scores = {
            vec_id: (
                query @ vector
                if metric == "inner_product"
                else -np.sum((query - vector) ** 2)
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("block_values", [1500, 1 << 20])
def test_top_k_matches_brute_force_with_ties_and_duplicates(
    spark, metric, block_values
):
    matrix = np.random.default_rng(1).integers(-2, 3, (3000, 11)).astype(float)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix, -40))
    vectors_df = make_df(
        spark,
        [(vec_id, list(vector)) for vec_id, vector in vectors.items()],
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = top_k(
        queries_df, vectors_df, 7, metric=metric, block_values=block_values
    )
    assert rows(result_df) == brute_force_knn(vectors, range(-40, 2960, 20), 7, metric)


def test_nearest_vectors_scores_quantized_embeddings(spark, data_root):
    embedding_rows = pq.read_table(
        data_root / "sf0.01" / "embeddings.parquet"
    ).to_pylist()
    vectors = {
        row["vec_id"]: np.floor(64 * np.array(row["embedding"]))
        for row in embedding_rows
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    result_df = nearest_vectors(spark, str(data_root / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows(result_df) == expected


def test_bounds_prune_most_candidate_pairs_for_smooth_vectors():
    random_walks = np.random.default_rng(2).normal(size=(600, 128)).cumsum(axis=1)
    queries = VectorBatch(np.arange(100), random_walks[:100])
    candidates = VectorBatch(np.arange(500), random_walks[100:])
    scores = -((random_walks[:100, None] - random_walks[100:]) ** 2).sum(axis=2)
    tenth_best = np.sort(scores)[:, -10]
    retained_pairs = set(
        zip(*prune_candidate_pairs(queries, candidates, tenth_best, "euclidean"))
    )
    assert retained_pairs >= set(zip(*np.nonzero(scores >= tenth_best[:, None])))
    assert len(retained_pairs) < 0.05 * scores.size


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [0.0, 9.0]),
        (3, []),
    ]
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    df = add_conflicting_columns(
        make_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        "score",
        "rank",
        "query_block",
    )
    assert rows(top_k(df, df, 5)) == [
        *[(1, 1, 2, 3), (1, 2, 3, 0)],
        *[(2, 1, 1, 3), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]
    assert rows(top_k(df.limit(1), df, 1, skip_own_id=False)) == [(1, 1, 1, 5)]
    assert rows(top_k(df, df.limit(0), 5)) == rows(top_k(df.limit(0), df, 5)) == []
