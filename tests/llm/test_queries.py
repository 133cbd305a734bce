"""Check each corpus query against a pure-Python reference on the smallest provided dataset."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpora import split_words
from tidecast.llm import queries
from tidecast.llm.chat import format_conversations
from tidecast.llm.sharding import build_balanced_tree
from tidecast.llm.simhash import cluster_fingerprints
from tidecast.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def docs(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return table.to_pandas().fillna({"text": ""}).set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def vectors(small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    return table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())


def to_indexed_pandas(df, index_col="doc_id"):
    return df.toPandas().set_index(index_col).sort_index()


def assign_folds(ids, num_folds):
    return np.array([zlib.crc32(b"%d" % id_) % num_folds for id_ in ids])


def test_embedding_duplicates_links_pairs_meeting_similarity_threshold(
    spark, vectors, tmp_path
):
    matrix = np.vstack([vectors[1], 2 * vectors[1][:40] + 0.2 * vectors[1][40:80]])
    table = pa.table({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    actual = to_indexed_pandas(
        queries.embedding_duplicates(spark, str(tmp_path)), "vec_id"
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    assert list(actual["n_links"]) == list(adjacency.sum(axis=1) - 1)
    assert list(actual["component_id"]) == list(adjacency.argmax(axis=1))
    assert list(actual["kept"]) == list(actual.index == actual["component_id"])


def test_language_model_counts_training_tokens_and_ranks_gibberish_last(
    spark, docs, tmp_path
):
    rng = random.Random(0)
    # Add a synthetic document of random letters with an ID in the held-out fold.
    gibberish_id = next(id_ for id_ in range(-99, 0) if assign_folds([id_], 7) == 2)
    texts = {
        gibberish_id: " ".join("".join(rng.choices("qwxzjkv", k=7)) for _ in range(200))
    } | docs["text"].to_dict()
    pq.write_table(
        pa.table({"doc_id": [*texts], "text": [*texts.values()]}),
        tmp_path / "documents.parquet",
    )
    actual = to_indexed_pandas(queries.language_model_scores(spark, str(tmp_path)))
    tokens = [[*split_words(text), " "] for text in texts.values()]
    counts = Counter(
        word
        for words, fold in zip(tokens, assign_folds(texts, 7))
        if fold != 2
        for word in words
    )
    total = counts.total()
    assert list(actual["held_out"]) == list(assign_folds(texts, 7) == 2) and set(
        actual["train_tokens"]
    ) == {total}
    assert list(actual["n_tokens"]) == [len(words) for words in tokens]
    assert list(actual["n_known"]) == [
        sum(word in counts for word in words) for words in tokens
    ]
    base_scores = [
        sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words
        )
        for words in tokens
    ]
    assert_allclose(actual["base_score"], base_scores)
    assert actual.eval("score / n_tokens").idxmin() == gibberish_id


def test_source_mix_meets_targets_with_at_most_two_copies(spark, small_dir, docs):
    actual = to_indexed_pandas(queries.source_mix(spark, small_dir))
    assert list(actual["size"]) == [len(split_words(text)) for text in docs["text"]]
    sources = actual.groupby("source", dropna=False).agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = np.resize([3, 1, 2], len(sources))
    low = 0.0
    high = 1e12
    for _ in range(100):
        targets = np.minimum(weights * (low + high) / 2, 2 * sources["size"])
        low, high = (
            ((low + high) / 2, high)
            if targets.sum() < 1.5 * actual["size"].sum()
            else (low, (low + high) / 2)
        )
    assert_allclose(sources["target"], targets)
    assert_allclose(sources["taken"], targets, rtol=0.05)
    assert (actual["taken"] <= 2 * actual["size"]).all()


def test_nearest_neighbours_returns_top_20_for_every_20th_vector(
    spark, small_dir, vectors
):
    ids, matrix = vectors
    scores = np.where(
        ids[ids % 20 == 0, None] == ids, -np.inf, matrix[ids % 20 == 0] @ matrix.T
    )
    actual = (
        queries.nearest_neighbours(spark, small_dir)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert list(actual["query_id"][::20]) == list(ids[ids % 20 == 0])
    assert_allclose(actual["score"], -np.sort(-scores)[:, :20].ravel())


def test_pieces_cover_every_token_once_and_fill_sequences_without_gaps(
    spark, small_dir, docs
):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    actual = queries.packed_pieces(spark, small_dir).toPandas()
    assert set(actual["doc_id"]) == set(docs.index)
    for id_, pieces in actual.sort_values("start").groupby("doc_id"):
        token_ids = np.array(
            [*tokenizer.encode(docs["text"][id_], add_special_tokens=False).ids, 0],
            "<u4",
        )
        chunks = np.split(token_ids, pieces["start"][1:])
        assert pieces[["length", "ids_crc32"]].values.tolist() == [
            [len(chunk), zlib.crc32(chunk)] for chunk in chunks
        ]
    for _, pieces in actual.sort_values("offset").groupby("sequence_id"):
        end_offsets = pieces["length"].cumsum()
        assert (
            list(pieces["offset"]) == list(end_offsets - pieces["length"])
            and end_offsets.max() <= 1024
        )


def test_fingerprints_match_hex_encoded_reference_simhash(spark, small_dir, docs):
    def compute_fingerprint(text):
        words = split_words(text)
        shingles = [
            " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
            ">u8",
        )
        return (
            np.packbits(
                2 * np.unpackbits(hashes.view("u1")).reshape(-1, 64).sum(0)
                > len(hashes)
            )
            .tobytes()
            .hex()
        )

    assert list(
        to_indexed_pandas(queries.simhash_duplicates(spark, small_dir))["fingerprint"]
    ) == [*map(compute_fingerprint, docs["text"])]


def test_shards_match_reference_and_rebalancing_moves_rows_only_to_new_shard(
    spark, small_dir, docs
):
    def assign_shard(id_, node, depth=0):
        def rendezvous_score(child):
            hash_value = 42
            for value, num_bytes in ((0, 4), (id_, 8), (depth, 4), (child.name, 8)):
                hash_value = xxhash.xxh64_intdigest(
                    value.to_bytes(num_bytes, "little"), hash_value
                )
            return -math.log(((hash_value >> 11) + 0.5) / 2**53) / child.weight

        return (
            assign_shard(id_, min(node.children, key=rendezvous_score), depth + 1)
            if node.children
            else node.name
        )

    actual = to_indexed_pandas(queries.shard_manifest(spark, small_dir))
    for column, tree in (
        ("shard", build_balanced_tree(24)),
        ("grown_shard", build_balanced_tree(25)),
    ):
        assert list(actual[column]) == [assign_shard(id_, tree) for id_ in docs.index]
    assert set(actual.query("shard != grown_shard")["grown_shard"]) == {24}


def test_toxicity_scores_flag_held_out_fold_and_apply_threshold(spark, small_dir, docs):
    actual = to_indexed_pandas(queries.toxicity_scores(spark, small_dir))
    assert list(actual["held_out"]) == list(assign_folds(docs.index, 5) == 0)
    assert actual["score"].between(0, 1).all() and list(actual["predicted"]) == list(
        actual["score"] >= 0.5
    )


def test_line_dedup_removes_exactly_the_reported_lines(spark, small_dir, docs):
    actual = sorted(queries.deduplicated_lines(spark, small_dir).collect())
    line_counts = Counter()
    for row, text in zip(actual, docs["text"], strict=True):
        removed_line_nos = {removal.line_no for removal in row.removed}
        assert (row.text or "") == "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_line_nos
        )
        assert row.n_removed == len(removed_line_nos)
        line_counts.update(
            line for line in (row.text or "").split("\n") if line.strip()
        )
    assert max(line_counts.values()) == 1


def test_input_columns_do_not_collide_with_internal_columns(spark):
    fingerprints_df = spark.range(2).select(
        col("id").alias("fingerprint"), lit("extra").alias("root")
    )
    assert sorted(cluster_fingerprints(fingerprints_df).collect()) == [(0, 0), (1, 0)]
    # The chat turn is synthetic test data.
    columns = {
        "position": lit(0),
        "record": lit('{"role": "user", "text": "q"}'),
        "long_texts": lit("extra"),
    }
    assert (
        format_conversations(spark.range(1).toDF("conv_id").withColumns(columns))
        .first()
        .unread_records
        == 0
    )
