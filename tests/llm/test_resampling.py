from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.tables import assert_same_rows, run_sql
from tidecast.llm.cutoffs import rank_top_k
from tidecast.llm.queries import importance_resample
from tidecast.llm.resampling import HashedNgrams, ImportanceModel
from tidecast.llm.sql import IMPORTANCE_RESAMPLE


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(split_words(text)))


def buckets(text):
    tokens = words(text)
    ngrams = [
        " ".join(tokens[i : i + n])
        for n in (1, 2, 3)
        for i in range(len(tokens) - n + 1)
    ]
    return [zlib.crc32(ngram.encode()) % 512 for ngram in ngrams]


def test_weights_scores_and_ranks_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        *edge_case_documents(rng),
        (-9, "a_b[c]`d{e}@f/0:9\x7fÉ"),
        *[(n, random_text(rng, n)) for n in range(60)],
    ]
    target_rows = [(0, random_text(rng, 900, 40)), (0, None)]
    source_counts, target_counts = (
        Counter(b for _, text in corpus for b in buckets(text))
        for corpus in (rows, target_rows)
    )

    def compute_log_ratio(bucket):
        ratio = (
            (target_counts[bucket] + 1)
            * (source_counts.total() + 512)
            / ((source_counts[bucket] + 1) * (target_counts.total() + 512))
        )
        return math.floor(1000 * math.log(ratio))

    log_ratios = [compute_log_ratio(bucket) for bucket in range(512)]
    expected = []
    for id_, text in rows:
        uniform = (
            int(
                hashlib.sha256(b"5" if id_ is None else b"5:%d" % id_).hexdigest()[:8],
                16,
            )
            + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in buckets(text))
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        expected.append(
            [id_, len(words(text)), len(buckets(text)), weight, score, None]
        )
    eligible = sorted((row for row in expected if row[1] >= 5), key=lambda row: -row[4])
    for rank, row in enumerate(eligible[: 70 * len(eligible) // 100], 1):
        row[5] = rank
    docs_df = make_documents_df(spark, rows)
    result_df = ImportanceModel.fit(
        docs_df, make_documents_df(spark, target_rows), HashedNgrams(3, 512)
    ).resample(docs_df, 70, 5, seed=5)
    assert Counter(result_df.collect()) == Counter(map(tuple, expected))


@pytest.mark.parametrize("wanted", [0, 1, 40, 150, 304])
def test_top_k_cutoff_is_exact_with_many_ties_and_duplicates(spark, wanted):
    rows = (
        [(n, 7, True) for n in range(-50, 150)]
        + [(50, 7, True)] * 100
        + [(None, 7, True), (1, 99, False)]
    )
    rows += [(900, 8, True), (2, -(2**20), True), (3, 6, True)]
    scored_df = spark.createDataFrame(
        rows, "doc_id bigint, score bigint, eligible boolean"
    ).checkpoint()
    actual = rank_top_k(scored_df, col("eligible"), wanted).collect()
    expected_top_k = sorted(
        (row for row in rows if row[2]),
        key=lambda row: (-row[1], row[0] is None, row[0]),
    )[:wanted]
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert sorted((row.rank, row[:3]) for row in actual if row.rank) == list(
        enumerate(expected_top_k, 1)
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        importance_resample(spark, small_dir), run_sql(IMPORTANCE_RESAMPLE, small_dir)
    )


def test_empty_source_and_target(spark):
    empty_df = make_documents_df(spark, [])
    null_text_df = make_documents_df(spark, [(1, None)])
    model = ImportanceModel.fit(empty_df, empty_df)
    assert model.resample(empty_df, 10).isEmpty()
    assert model.resample(null_text_df, 100).drop("score").collect() == [
        (1, 0, 0, 0, 1)
    ]
