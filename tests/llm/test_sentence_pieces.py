from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpora import make_documents_df, edge_case_documents, table
from tidecast.llm.backtracking import Segmenter, find_reachable_pieces, bpe_merge
from tidecast.llm.queries import PIECE_MODEL_FILE, piece_round_trips, read_table
from tidecast.llm.sentence_pieces import read_piece_model


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return read_piece_model(PIECE_MODEL_FILE)


def test_higher_scoring_overlapping_merge_overrides_longest_match():
    scores = {"ab": -2.0, "abc": -3.0, "cd": -1.0}
    assert [Segmenter(scores).split(text) for text in ("abc", "abcd", "")] == [
        ["abc"],
        ["ab", "cd"],
        [],
    ]


def test_backtracking_matches_bpe_merge_on_random_vocabularies_with_ties():
    rng = random.Random(0)
    for _ in range(300):
        scores = {
            "".join(rng.choices("abc", k=rng.randint(1, 5))): -rng.randrange(6)
            for _ in range(40)
        }
        segmenter = Segmenter(find_reachable_pieces(scores))
        for _ in range(20):
            text = "".join(rng.choices("aaabbc?", k=rng.randrange(30)))
            assert segmenter.split(text) == bpe_merge(text, scores)


def test_encode_matches_sentencepiece_on_edge_cases_and_random_pieces(
    spark, model, library
):
    rng, pieces = random.Random(1), list(model.ids)
    edge_cases = [
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        "\0",
        "<s>",
        "<0x41>",
        "�",
        "é",
        "🦩",
        "𐍈",
        "1",
    ]
    texts = [
        "".join(rng.choice(rng.choice([pieces, edge_cases])) for _ in range(60))
        for _ in range(800)
    ]
    texts += [" " * count + suffix for count in range(70) for suffix in ("", "a")] + [
        "ab" * 20_000,
        "=" * 9001,
    ]
    rows = [*edge_case_documents(rng), *enumerate([*texts, *pieces])]
    actual = model.encode(make_documents_df(spark, rows)).collect()
    expected = [
        (id_, tuple(library.encode(text or "", add_bos=True, add_eos=True)))
        for id_, text in rows
    ]
    assert Counter((id_, tuple(token_ids)) for id_, token_ids in actual) == Counter(
        expected
    )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(2)
    byte_fallback_ids = [
        model.byte_ids[byte] for byte in " é▁🎉".encode() + b"\xed\xa0"
    ]
    edge_case_ids = [0, 1, 2, model.ids[" "], model.ids["  "], *byte_fallback_ids]
    id_pools = [edge_case_ids, edge_case_ids, range(len(model.surfaces))]
    sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(9))]
        for _ in range(4000)
    ]
    encoded_df = table(
        spark,
        [*enumerate(sequences), (-1, None), (-2, [None])],
        "doc_id bigint, ids array<bigint>",
    )
    expected = {
        doc_id: library.decode(token_ids) if token_ids else ""
        for doc_id, token_ids in enumerate(sequences)
    }
    assert dict(model.decode(encoded_df).collect()) == expected | {-1: "", -2: ""}


def test_round_trip_query_digests_match_sentencepiece(spark, small_dir, library):
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        token_ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            library.decode(token_ids).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert sorted(piece_round_trips(spark, small_dir).collect()) == sorted(expected)


def test_empty_input_and_null_text(spark, model):
    assert model.round_trip(make_documents_df(spark, [])).isEmpty()
    assert model.round_trip(make_documents_df(spark, [(7, None)])).collect() == [
        (7, struct.pack("<2I", 1, 2), "")
    ]


def test_rejects_model_with_unsupported_normalization(library, tmp_path):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="white space"):
        read_piece_model("other.model", str(tmp_path))
