from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tidecast.llm import parcels
from tidecast.llm.arrays import dense_rank_hashes
from tidecast.llm.katz import KatzModel, good_turing_discounts
from tidecast.llm.text import hash_words
from tidecast.workspace import ScratchTables

START, END, UNKNOWN = " start", " end", " unknown"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_katz(texts, order):
    """Build a Katz backoff model from its definition, summing over the full vocabulary for backoff weights."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        count_of_counts = Counter(counts.values())
        discounts[n] = dict(
            enumerate(
                good_turing_discounts(
                    [count_of_counts[count] for count in range(1, 7)]
                ),
                1,
            )
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
    vocabulary = [*counts_by_context[()], UNKNOWN]

    @cache
    def distribution(context):
        backoff_probs = (
            distribution(context[1:])
            if context
            else {word: float(word == UNKNOWN) for word in vocabulary}
        )
        counts = counts_by_context.get(context, {})
        discounted = {
            word: count * discounts[len(context) + 1].get(count, 1)
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        backoff_weight = (1 - sum(discounted.values()) / total) / sum(
            p for word, p in backoff_probs.items() if word not in discounted
        )
        probs = {
            word: discounted[word] / total if word in discounted else backoff_weight * p
            for word, p in backoff_probs.items()
        }
        assert math.isclose(sum(probs.values()), 1)
        return probs

    return (
        distribution,
        counts_by_context[()],
        math.ceil(len(counts_by_context[()]) / discounts[1][1]),
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(2)
    train_rows = (
        [(n, random_text(rng, 30, 120)) for n in range(60)]
        + [(None, "always together")] * 9
        + [(0, None), (1, "")]
    )
    eval_rows = (
        train_rows
        + [(n, random_text(rng, 30, 200)) for n in range(20)]
        + edge_case_documents(rng)
        + [(5, "always apart")]
    )
    KatzModel.fit(
        make_documents_df(spark, train_rows),
        order,
        str(tmp_path / "model"),
        block_bytes=2000,
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))
    actual = model.score(
        make_documents_df(spark, eval_rows), block_bytes=2000
    ).collect()

    distribution, counts, num_unknown_words = reference_katz(
        [text for _, text in train_rows], order
    )
    expected = []
    for id_, text in eval_rows:
        ngrams = extract_ngrams(text, order)
        unigram_score = sum(
            math.log10(
                (counts.get(g[-1], 0) + 1) / (model.levels[0].tokens + len(counts) + 1)
            )
            for g in ngrams
        )
        score = sum(
            math.log10(distribution(g[:-1])[g[-1] if g[-1] in counts else UNKNOWN])
            for g in ngrams
        )
        score -= math.log10(num_unknown_words) * sum(
            ngram[-1] not in counts for ngram in ngrams
        )
        expected.append(
            (
                id_,
                len(ngrams),
                sum(ngram[-1] in counts for ngram in ngrams),
                unigram_score,
                score,
            )
        )
    assert (
        model.levels[0].tokens == sum(counts.values()) and model.levels[-1].shards > 1
    )
    for actual_row, expected_row in zip(
        *[sorted(rows, key=lambda r: (str(r[0]), r[4])) for rows in (actual, expected)],
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = [1000, 300, 140, 80, 52, 36]
    discounts = good_turing_discounts(count_of_counts)
    assert len(discounts) == 5 and discounts[0] == pytest.approx(
        (0.6 - 0.216) / (1 - 0.216)
    )
    assert sum(
        count * count_of_counts[count - 1] * (1 - discount)
        for count, discount in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert len(good_turing_discounts([1000, 300, 140, 0, 0, 900])) == 2
    assert good_turing_discounts([0] * 6) == [0.5]


@pytest.mark.parametrize(
    "values",
    [
        [0, 0],
        [1, 300, 2**40],
        [-1, 5],
        [0.0, -1.5],
        np.array([3, 2**64 - 1], np.uint64),
        [],
    ],
)
def test_compressed_arrays_round_trip(values):
    np.testing.assert_array_equal(
        parcels.unpack(parcels.compress_array(np.asarray(values))), values, strict=True
    )


def test_hot_key_lookups_are_balanced_across_shard_replicas(spark, hot_groups):
    hot_key = 5
    rare_key = 2**63 + 5
    missing_key = 2**62
    entries = {
        "key": np.array([hot_key, rare_key], np.uint64),
        "count": np.array([70, 3]),
    }
    table = parcels.ShardedTable(
        spark.createDataFrame(parcels.partition_entries(entries, 4)), 4
    )
    keys_by_origin = {
        origin: [hot_key] if origin % 40 else [rare_key, missing_key, hot_key, rare_key]
        for origin in range(200)
    }
    rows = [
        (origin, parcels.compress_array(np.array(keys, np.uint64)))
        for origin, keys in keys_by_origin.items()
    ]

    def build_output(block, lookup_results):
        return pa.table(
            {"origin": [block["origin"]], "counts": [lookup_results[0]["count"]]}
        )

    with ScratchTables("lookups") as scratch:
        blocks_df = scratch.store(
            spark.createDataFrame(rows, "origin bigint, keys binary")
        )
        lookups = [parcels.LookupSpec(table, ["keys"], lambda keys: keys)]
        actual = parcels.map_with_lookups(
            scratch,
            blocks_df,
            lookups,
            build_output,
            "origin bigint, counts array<bigint>",
        ).collect()
        requests_df, replicas_df = table.replicated_for(
            scratch, blocks_df.selectExpr("0L AS shard", "origin")
        )
        requests_per_replica = dict(requests_df.groupBy("replica").count().collect())
        assert sorted(replicas_df.select("shard", "replica").collect()) == [
            (0, replica) for replica in range(4)
        ]
    assert dict(actual) == {
        origin: [70] if origin % 40 else [3, 0, 70, 3] for origin in keys_by_origin
    }
    assert (
        sorted(requests_per_replica) == [0, 1, 2, 3]
        and max(requests_per_replica.values()) < 75
    )


def test_word_hashes_are_equal_iff_words_are_equal():
    rng = random.Random(3)
    texts = [
        "",
        *[
            "".join(
                rng.choices("a\0é \x0b\x0e", [30, 2, 1, 2, 1, 1], k=rng.randrange(90))
            )
            for _ in range(3000)
        ],
    ]
    hashes, counts = hash_words(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert list(counts) == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
    assert list(hash_words(pa.array(["", " "]))[1]) == [0, 0]
    np.testing.assert_array_equal(
        dense_rank_hashes(hashes >> 48), np.unique(hashes >> 48, return_inverse=True)[1]
    )


def test_empty_training_and_scoring_input(spark):
    model = KatzModel.fit(make_documents_df(spark, []), 2)
    assert model.score(make_documents_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_documents_df(spark, [])).isEmpty()
