from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    make_documents_df,
    reference_connected_components,
    edge_case_documents,
    random_text,
    table,
    split_words,
)
from tidecast.llm import simhash
from tidecast.llm.components import connected_components


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(fingerprints):
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= 3
        ],
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    original = random_text(rng, 900, 5000)
    near_duplicates = [(i, f"{original} {random_text(rng, i % 4)}") for i in range(12)]
    return (
        near_duplicates
        + [(20 + i, random_text(rng, 50)) for i in range(9)]
        + edge_case_documents(rng)
        + [(3, "reused id")]
    )


def expected_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = classes(set(fingerprints))
    id_root_pairs = [
        (id_, roots[fingerprint])
        for (id_, _), fingerprint in zip(rows, fingerprints)
        if id_ is not None
    ]
    min_id_by_root = {root: id_ for id_, root in sorted(id_root_pairs, reverse=True)}
    return [
        (id_, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for (id_, _), fingerprint in zip(rows, fingerprints)
    ]


def test_fingerprints_and_components_match_brute_force(spark, rows):
    actual = simhash.near_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(
        (id_, fingerprint % 2**64, component) for id_, fingerprint, component in actual
    ) == Counter(expected_components(rows))


def test_keeps_exactly_one_row_per_component(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    representatives = {
        row
        for row, (id_, _, component) in zip(rows, expected_components(rows))
        if id_ == component
    }
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(representatives)


def test_clustering_matches_brute_force_with_skewed_buckets(spark, hot_groups):
    rng, fingerprints = random.Random(1), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(4):
            bits ^= sum(
                1 << pos
                for pos in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4]))
            )
            fingerprints.add(bits - 2**63)
    fingerprints |= {rng.getrandbits(16) for _ in range(60)}
    fingerprints_df = table(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    ).select("fingerprint")
    assert dict(
        simhash.cluster_fingerprints(fingerprints_df, block_rows=16).collect()
    ) == classes(fingerprints)


def test_path_and_star_graphs_form_two_components(spark):
    edges = [*pairwise(range(12)), *[(500, leaf) for leaf in range(100, 160)], (7, 7)]
    actual = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert actual == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )


def test_empty_input(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).isEmpty()
