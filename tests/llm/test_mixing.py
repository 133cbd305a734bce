from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tidecast.llm.mixing import mix_corpus, named_weights, plan_mix, round_robin_weights

WEIGHTS = round_robin_weights([3, 1, 2])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    doc_counts = {"Z": 10, "a": 300, "b": 120, "é": 200, None: 100}
    rows = [
        (source, random_text(rng, rng.randrange(1, 300)))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [(id_, text, source) for id_, (source, text) in enumerate(rows)] + [
        (9000, "the same four words", "a")
    ] * 300
    return (
        rows
        + [(*row, "odd") for row in edge_case_documents(rng)]
        + [(9001, None, "wordless")]
    )


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(make_documents_df(spark, rows), WEIGHTS, 1.5, 2).collect()


def test_targets_are_allocated_by_weight_and_capped_per_source(rows, plan):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[source]
        ]
        targets |= {
            source: min(weights.pop(source) * budget_per_weight, 2 * sizes[source])
            for source in capped_sources or list(weights)
        }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (id_, len(split_words(text))) for id_, text, _ in rows
    )


def test_exponentially_tilted_rates_meet_target_and_round_to_copy_counts(plan):
    for source in {row.source for row in plan}:
        size, rate, copies, target = np.array(
            [(r.size, r.rate, r.copies, r.target) for r in plan if r.source == source]
        ).T
        is_unclipped = (rate > 1e-300) & (rate < 2)
        tilts = np.log(rate[is_unclipped]) / size[is_unclipped]
        assert np.allclose(tilts, tilts[:1], rtol=1e-6, atol=0)
        assert size @ rate == pytest.approx(target[0], rel=1e-8)
        assert (np.abs(copies - rate) < 1).all() and copies.max() <= 2
        assert abs(size @ copies - target[0]) <= (
            size.max() / 2 if source == "odd" else 0.005 * target[0]
        )


def reference_rates(sizes, target, max_rate):
    """Compute the sampling rates of one source's documents by bisecting on the exponential tilt."""

    def compute_rates(tilt):
        return [
            math.exp(min(tilt * size, math.log(max_rate))) if size else 0.0
            for size in sizes
        ]

    low, high = -50.0, 50.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if math.sumprod(sizes, compute_rates(mid)) < target
            else (low, mid)
        )
    return compute_rates(high)


def test_rates_match_reference_solver(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        expected = reference_rates(
            [row.size for row in source_rows], source_rows[0].target, 2
        )
        assert [row.rate for row in source_rows] == pytest.approx(expected, rel=1e-6)


def test_mix_matches_planned_copies_regardless_of_partitioning(
    spark, rows, plan, hot_groups
):
    docs_df = make_documents_df(spark, rows[::-1]).repartition(3)
    mixed_df = mix_corpus(docs_df, WEIGHTS, 1.5, 2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_source_without_weight_is_excluded(spark):
    docs_df = make_documents_df(
        spark, [(id_, "a b", source) for id_, source in enumerate(["x", None] * 4)]
    )
    plan_df = plan_mix(docs_df, named_weights({None: 1}), 0.75, 2)
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {"x": 0, None: 6}


def test_empty_input(spark):
    assert plan_mix(make_documents_df(spark, []), WEIGHTS, 1.5, 2).isEmpty()
