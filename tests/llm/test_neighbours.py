from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import INVALID_VECTORS, make_embeddings_df
from tidecast.llm.neighbours import NeighbourIndex, exact_search, recall_at_k


def test_search_reaches_90_percent_recall_with_exact_scores(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[2000:] = matrix[1999]
    vectors_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = NeighbourIndex.build(vectors_df, degree=16).search(queries_df, 10)
    actual = result_df.toPandas().sort_values(["query_id", "rank"])

    scores = np.einsum("qd,nd->qn", matrix[::20], matrix)
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    recall = np.mean(
        [
            np.isin(*pair)
            for pair in zip(ground_truth, actual["vec_id"].to_numpy().reshape(150, 10))
        ]
    )
    assert recall >= 0.9
    exact_df = exact_search(vectors_df, queries_df, 10, block_rows=100).orderBy(
        "query_id", "rank"
    )
    assert [row.vec_id for row in exact_df.collect()] == list(ground_truth.ravel())
    assert recall_at_k(result_df, vectors_df, queries_df, 10) == pytest.approx(recall)
    np.testing.assert_allclose(
        actual["score"], scores[actual["query_id"] // 20, actual["vec_id"]], rtol=1e-12
    )
    assert actual.equals(
        actual.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )


@pytest.mark.parametrize(("kind", "jitter"), [("float", 1e-3), ("double", 1e-6)])
def test_search_distinguishes_thousands_of_near_duplicates(spark, kind, jitter):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=64) / 8 + jitter * rng.normal(size=(3000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    vectors_df = vectors_df.withColumn(
        "embedding", vectors_df["embedding"].cast(f"array<{kind}>")
    )
    queries_df = vectors_df.filter("vec_id % 60 = 0")
    assert (
        recall_at_k(
            NeighbourIndex.build(vectors_df).search(queries_df, 20),
            vectors_df,
            queries_df,
            20,
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_vectors(
    spark, hot_groups
):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0]),
        (3, [-2.0, 5.0]),
        (4, [1.0, 7.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_embeddings_df(spark, rows + list(enumerate(INVALID_VECTORS, 10)))
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id >= 10").union(
        make_embeddings_df(spark, [(-1, [0.0, 1.0, 8.0])])
    )
    assert sorted(
        NeighbourIndex.build(vectors_df).search(queries_df, 20).collect()
    ) == [
        *[(-1, 1, 4, 7.0), (-1, 2, 3, 5.0), (-1, 3, 1, 0.0), (-1, 4, 2, 0.0)],
        *[(1, 1, 2, 1.0), (1, 2, 4, 1.0), (1, 3, 3, -2.0)],
    ]


def test_empty_index(spark):
    assert (
        NeighbourIndex.build(make_embeddings_df(spark, []))
        .search(make_embeddings_df(spark, [(0, [1.0])]), 3)
        .isEmpty()
    )
