"""Encode and decode a corpus with a SentencePiece BPE model, matching the library's token ids exactly.

The library is only used to parse the model file. Each task splits its texts into chunks between adjacent
bytes that never occur together in a piece, since no merge can cross such a boundary. Each distinct chunk is
tokenized once by the backtracking search in :mod:`tidecast.llm.backtracking`. Nothing is shuffled or
persisted, so a failed task can simply be retried.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tidecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from tidecast.llm.backtracking import Segmenter, find_reachable_pieces
from tidecast.llm.text import slices, utf8_buffers, clean_text

# SentencePiece escapes spaces with this marker, and treats the marker in input text as a space.
_SPACE_MARKER = "▁"
_SLICE_BYTES = 1 << 21
_MAX_CACHED_CHUNKS = 1 << 18
_MAX_CACHED_CHUNK_LENGTH = 48
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary small enough to serialize with each task. Pieces use plain spaces instead of the space marker.

    Attributes:
        ids: the token id of each normal piece.
        scores: the merge priority of each piece reachable through merges.
        byte_ids: the fallback token id of each byte, for out-of-vocabulary characters.
        surfaces: the bytes that each id decodes to; empty for control tokens.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its full text, wrapped in BOS and EOS tokens.

        A null or empty text encodes to just those two tokens. Duplicate rows are kept, other columns are
        dropped, and empty input returns no rows.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch([doc_ids, ids], ["doc_id", "ids"])
                for doc_ids, ids in _Encoder(self).each(batches)
            )

        return _select_texts(docs).mapInArrow(
            encode_batches, "doc_id bigint, ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``, which may be any in the vocabulary.

        Control tokens and nulls are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
        """

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = _Decoder(self)
            for batch in batches:
                for rows in pa.table(batch).to_batches(
                    1 + len(batch) * _SLICE_BYTES // batch.nbytes
                ):
                    yield pa.record_batch(
                        [rows["doc_id"], decoder.decode(rows["ids"])],
                        ["doc_id", "text"],
                    )

        ids = coalesce(array_compact(col("ids").cast("array<int>")), array()).alias(
            "ids"
        )
        rows = encoded.select(col("doc_id").cast("bigint"), ids)
        return rows.mapInArrow(decode_batches, "doc_id bigint, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

        The ids are packed as little-endian 32-bit integers, the layout that a training data loader memory-maps.
        """

        def round_trip_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = _Decoder(self)
            for doc_ids, ids in _Encoder(self).each(batches):
                packed = _build_string_array(
                    pa.binary(),
                    ids.values.to_numpy().astype("<u4"),
                    4 * ids.offsets.to_numpy(),
                )
                yield pa.record_batch(
                    [doc_ids, packed, decoder.decode(ids)],
                    ["doc_id", "packed_ids", "decoded"],
                )

        return _select_texts(docs).mapInArrow(
            round_trip_batches, "doc_id bigint, packed_ids binary, decoded string"
        )


def read_piece_model(name: str, model_dir: str | None = None) -> SentencePieceModel:
    """Read a ``.model`` file from ``model_dir`` (default: TOKENIZER_DIR), rejecting unsupported configurations."""
    proto = ModelProto.FromString(
        (Path(model_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()
    )
    _validate_model(proto)
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(_SPACE_MARKER, " ")
            ids[piece], scores[piece], surface = token_id, entry.score, piece.encode()
        elif entry.type == entry.BYTE:
            surface = bytes([int(entry.piece.strip("<>"), 16)])
            byte_ids[surface] = token_id
        else:
            surface = (
                proto.trainer_spec.unk_surface.encode()
                if entry.type == entry.UNKNOWN
                else b""
            )
        surfaces.append(surface)
    ids_by_byte = [token_id for _, token_id in sorted(byte_ids.items())]
    return SentencePieceModel(
        ids,
        find_reachable_pieces(scores),
        ids_by_byte,
        surfaces,
        proto.trainer_spec.bos_id,
        proto.trainer_spec.eos_id,
    )


def _validate_model(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "be of the BPE type": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "have begin and end ids": min(trainer.bos_id, trainer.eos_id) >= 0,
        "put a space before each text": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "keep all white space": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "map no characters": not (
            normalizer.precompiled_charsmap
            or proto.denormalizer_spec.precompiled_charsmap
        ),
        "have no user-defined or unused pieces": all(
            p.type not in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), clean_text().alias("text"))


def _build_string_array(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class _Encoder:
    """Per-task encoder with a bounded LRU cache of encoded chunks."""

    def __init__(self, model: SentencePieceModel) -> None:
        # 0xFF never occurs in UTF-8, so it is a safe separator between pieces.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, model.scores)), np.uint8
        )
        self._may_cut = np.arange(1 << 16) & 0xC0 != 0x80
        self._may_cut[_byte_pairs(vocab_bytes)] = False
        self._ends = model.begin_id, model.end_id
        split = Segmenter(model.scores).split
        packed_ids = {piece: struct.pack("<i", n) for piece, n in model.ids.items()}

        def encode_byte_fallback(character: str) -> bytes:
            return b"".join(
                struct.pack("<i", model.byte_ids[byte]) for byte in character.encode()
            )

        def encode_chunk(chunk: str) -> bytes:
            return b"".join(
                [
                    packed_ids.get(token) or encode_byte_fallback(token)
                    for token in split(chunk)
                ]
            )

        self._afresh = encode_chunk
        self._remembered = lru_cache(_MAX_CACHED_CHUNKS)(encode_chunk)

    def each(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the document ids and token ids for each slice of rows."""
        for batch in batches:
            for rows in slices(batch["text"], _SLICE_BYTES):
                yield batch["doc_id"][rows], self._encode(
                    batch["text"][rows].cast(pa.string())
                )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        data, text_offsets = utf8_buffers(
            pc.replace_substring(prefixed, _SPACE_MARKER, " ")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _build_string_array(
            pa.string(), data, chunk_offsets
        ).dictionary_encode()
        encoded_chunks = [
            (
                self._remembered(chunk)
                if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
                else self._afresh(chunk)
            )
            for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, id_offsets = utf8_buffers(
            pa.array(encoded_chunks, pa.binary()).take(dict_encoded.indices)
        )
        bounds = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        ids = np.insert(
            packed.view("<i4"),
            np.repeat(bounds, 2)[1:-1],
            np.tile(self._ends, len(texts)),
        )
        return to_list_array(ids, np.diff(bounds) + 2)


class _Decoder:
    """Per-task decoder. Its lookup table holds each id's bytes, their start-of-text variants, then an invalid byte."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._size = len(model.surfaces)
        initial_surfaces = list(model.surfaces)
        for token_id in model.ids.values():
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
        self._table = pa.array(
            [*model.surfaces, *initial_surfaces, b"\xff"], pa.binary()
        )
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._continuations = model.byte_ids[0x80:0xC0]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        lengths = id_lists.value_lengths().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"ids must lie between 0 and {self._size - 1}")
        table_indices = ids.copy()
        is_control = self._is_control[ids]
        non_control = np.flatnonzero(~is_control)
        table_indices[
            non_control[run_starts(parent_indices(lengths)[non_control])]
        ] += self._size
        # A control token terminates a byte sequence, so a UTF-8 continuation byte right after it is invalid.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        table_indices[
            after_control[np.isin(ids[after_control], self._continuations)]
        ] = (2 * self._size)
        data, offsets = utf8_buffers(self._table.take(table_indices))
        texts = _build_string_array(
            pa.binary(), data, offsets[lengths_to_offsets(lengths)]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in texts.to_pylist()
            )
            return pa.array([text.translate(_ESCAPED_BYTES) for text in escaped])
