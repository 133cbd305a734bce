from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    INVALID_VECTORS,
    make_embeddings_df,
    reference_connected_components,
)
from tidecast.llm.embedding_dedup import TARGET_RECALL, PStableLSH, find_near_duplicates


def vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector for each row, with exactly the given cosine similarity to that row."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("count", [100, 10**5, 10**8])
def test_lsh_meets_target_recall_at_threshold_for_any_corpus_size(count):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.design(count, 64, 0.9, TARGET_RECALL, seed=0)
    vectors = rng.normal(size=(2000, 64))
    buckets = [
        lsh.buckets(side, slice(None))
        for side in (vectors, vectors_at_cosine(rng, vectors, 0.9))
    ]
    assert np.equal(*buckets).any(axis=0).mean() > TARGET_RECALL - 0.01


def test_links_and_components_match_brute_force(spark, hot_groups):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    neighbors = vectors_at_cosine(rng, base[:20], 0.93)
    dense_cluster = vectors_at_cosine(rng, base[[59] * 70], 0.999)
    parts = [
        base,
        3 * neighbors,
        vectors_at_cosine(rng, neighbors, 0.93),
        vectors_at_cosine(rng, base[20:40], 0.8999),
        dense_cluster,
        base[[0] * 30],
    ]
    matrix = np.vstack(parts)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )
    expected = {
        (id_, adjacency[id_].sum() - 1, root, id_ == root)
        for id_, root in roots.items()
    }

    matrix[1] *= 1e300
    matrix[2] *= 1e-300
    invalid_rows = [*enumerate(INVALID_VECTORS * 2, 1000), (None, base[0].tolist())]
    rows = [*enumerate(matrix.tolist()), (5, base[5].tolist()), *invalid_rows]
    actual = find_near_duplicates(
        make_embeddings_df(spark, rows), block_rows=16
    ).collect()
    assert len(actual) == len(rows) - 1
    assert set(actual) == expected | {(id_, 0, id_, True) for id_, _ in invalid_rows}


@pytest.mark.parametrize(("count", "most_copies"), [(50_000, 8), (10**8, 80)])
def test_hash_tables_in_a_group_share_one_shuffled_copy(count, most_copies):
    rng = np.random.default_rng(2)
    lsh = PStableLSH.design(count, 64, 0.9, TARGET_RECALL, seed=0)
    vectors = rng.normal(size=(200, 64))
    sides = (vectors, vectors_at_cosine(rng, vectors, 0.9))
    collides = np.equal(*[lsh.buckets(side, slice(None)) for side in sides]).reshape(
        lsh.groups, -1, 200
    )
    is_colocated = np.equal(*[lsh.destinations(side, slice(None)) for side in sides])
    assert lsh.groups <= most_copies and collides.shape[1] >= 5
    assert is_colocated[collides.any(axis=1)].all()


def test_counts_each_colliding_pair_once_in_dense_clusters(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 24))
    tight_cluster = vectors_at_cosine(rng, base[[0] * 2200], 0.99999)
    loose_cluster = vectors_at_cosine(rng, base[[1] * 700], 0.95)
    matrix = np.vstack(
        [base, vectors_at_cosine(rng, base, 0.905), tight_cluster, loose_cluster]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    collides = np.zeros((len(matrix),) * 2, bool)
    for buckets in PStableLSH.design(
        len(matrix), 24, 0.9, TARGET_RECALL, seed=0
    ).buckets(matrix, slice(None)):
        collides |= buckets[:, None] == buckets

    actual = find_near_duplicates(
        make_embeddings_df(spark, list(enumerate(matrix.tolist()))), block_rows=2048
    )
    actual = actual.toPandas().sort_values("vec_id")
    assert (
        actual["n_links"].tolist() == ((is_similar & collides).sum(axis=1) - 1).tolist()
    )
    assert (
        collides[is_similar].mean() >= TARGET_RECALL
        and (actual["component_id"][1200:3400] == 0).all()
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_embeddings_df(spark, [])).isEmpty()
