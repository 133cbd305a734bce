from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, edge_case_documents, random_text
from tidecast.llm.queries import build_sequence_packer
from tidecast.llm.tokens import Encoder, read_tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_tokenizer_ids(name):
    rng = random.Random(5)
    tokenizer_json = read_tokenizer(name)
    fragments = [
        *"   \n\n\t\r.,!?'s1é×灯🎉 ́\u0085\0",
        "the",
        "The",
        "'ll",
        "Жук",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (pa.array(texts)[:2000], pa.array(texts)[2000:], pa.array([""])):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch.to_pylist()
        ]
        token_ids, counts = encoder.encode(batch)
        assert [
            chunk.tolist() for chunk in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_sequences_contain_every_token_once_with_low_padding(spark):
    rng = random.Random(5)
    packer = build_sequence_packer()
    rows = [
        (id_, random_text(rng, rng.randrange(700))) for id_ in range(600)
    ] + edge_case_documents(rng)
    tokenizer = Tokenizer.from_str(packer.tokenizer)
    docs_df = make_documents_df(spark, rows)
    token_ids = {
        id_: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for id_, text in rows
    }
    sequences = {
        row.sequence_id: row
        for row in packer.sequences(docs_df.repartition(3)).collect()
    }

    coverage = {id_: np.zeros(len(token_ids[id_]), int) for id_ in token_ids}
    lengths_by_sequence = defaultdict(list)
    for piece in sorted(
        packer.layout(docs_df).collect(), key=lambda piece: piece.offset
    ):
        piece_tokens = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.doc_tokens == len(token_ids[piece.doc_id]) and piece.offset == sum(
            lengths_by_sequence[piece.sequence_id]
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
        assert (
            sequences[piece.sequence_id].input_ids[
                piece.offset : piece.offset + piece.length
            ]
            == piece_tokens
        )
        coverage[piece.doc_id][piece.start : piece.start + piece.length] += 1
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    assert all(
        (coverage[id_] == count).all()
        for id_, count in Counter(id_ for id_, _ in rows).items()
    )
    assert lengths_by_sequence == {
        sequence_id: sequences[sequence_id].lengths
        for sequence_id in range(len(sequences))
    }
    assert sum(map(sum, lengths_by_sequence.values())) > 0.96 * 1024 * len(sequences)

    remainder_bins = [
        lengths
        for lengths in lengths_by_sequence.values()
        if {min(1024 // n, packer.classes) for n in lengths} != {len(lengths)}
    ]
    class_counts = Counter(
        min(1024 // length, packer.classes)
        for lengths in remainder_bins
        for length in lengths
    )
    assert all(count < size_class for size_class, count in class_counts.items())


def reference_pieces(num_tokens, slot_sizes, max_gap):
    """Yield (start, length, size class) for each piece of a document by trying every class's slot size."""
    start = 0
    while remaining := num_tokens - start:
        fits = remaining <= min(slot_sizes.values()) or any(
            0 <= slot_size - remaining <= max_gap for slot_size in slot_sizes.values()
        )
        length = (
            remaining
            if fits
            else max(
                slot_size for slot_size in slot_sizes.values() if slot_size < remaining
            )
        )
        yield start, length, max(
            size_class
            for size_class, slot_size in slot_sizes.items()
            if slot_size >= length
        )
        start += length


def test_pieces_and_bins_match_reference_harmonic_packer(spark):
    rng = random.Random(6)
    packer = replace(build_sequence_packer(), capacity=120, classes=8, max_gap=3)
    rows = [(id_, random_text(rng, rng.randrange(90))) for id_ in range(300)]
    tokenizer = Tokenizer.from_str(packer.tokenizer)
    slot_sizes = {n: 120 // n for n in range(1, 9)}
    class_by_piece = {}
    for id_, text in rows:
        num_tokens = len(tokenizer.encode(text, add_special_tokens=False)) + 1
        class_by_piece |= {
            (id_, start, length): size_class
            for start, length, size_class in reference_pieces(num_tokens, slot_sizes, 3)
        }
    open_bins, closed_bins = Counter(), Counter()
    for size_class in class_by_piece.values():
        open_bins[size_class] = (open_bins[size_class] + 1) % size_class
        closed_bins[size_class] += open_bins[size_class] == 0

    layout = packer.layout(make_documents_df(spark, rows)).collect()
    classes_by_sequence = defaultdict(list)
    assert sorted(
        (piece.doc_id, piece.start, piece.length) for piece in layout
    ) == sorted(class_by_piece)
    for piece in layout:
        classes_by_sequence[piece.sequence_id].append(
            class_by_piece[piece.doc_id, piece.start, piece.length]
        )
    assert (
        Counter(
            len(classes)
            for classes in classes_by_sequence.values()
            if set(classes) == {len(classes)}
        )
        == closed_bins
    )
    assert len(classes_by_sequence) <= closed_bins.total() + len(+open_bins)


def test_packs_every_copy_of_a_heavily_duplicated_row(spark, hot_groups):
    layout_df = build_sequence_packer().layout(make_documents_df(spark, [(1, "")] * 70))
    assert sorted(layout_df.select("sequence_id", "offset").collect()) == [
        divmod(i, 32) for i in range(70)
    ]


def test_empty_input(spark):
    assert build_sequence_packer().layout(make_documents_df(spark, [])).isEmpty()
