"""Pack documents into training sequences using the Harmonic bin packing algorithm (Lee and Lee, 1985).

A piece with length in (capacity / (j + 1), capacity / j] belongs to size class j, and a sequence of that
class holds exactly j pieces. A piece's sequence is therefore determined by its index within its class, and
workers only need to share counts. The last class also includes all shorter pieces.

Unsplit documents would fill only about three quarters of their slots, so documents are split at the slot
sizes: first into full sequences, then repeatedly into the largest slot that can be filled, until the
remainder fits its own slot with at most ``max_gap`` tokens of padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidecast.llm.arrays import to_list_array, lengths_to_offsets
from tidecast.llm.text import limit_batch_bytes, slices, clean_text
from tidecast.llm.tokens import Encoder
from tidecast.operators.ordering import number_rows, number_within_groups
from tidecast.operators.skew import has_skewed_group
from tidecast.tasks import releasing
from tidecast.workspace import ScratchTables, materialize

_PIECE_SCHEMA = "doc_id bigint, version bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint"
_PIECE_KEYS = ("doc_id", "version", "start")
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class HarmonicSequencePacker:
    """Packs the token ids of whole documents, each followed by ``end_id``.

    A null or empty text produces only the end id, and a long text is split into as many pieces as needed.
    Duplicate rows are all packed, with their pieces shuffled independently. A null ``doc_id`` is treated
    like any other. Empty input returns no rows. The result is deterministic, regardless of partitioning.

    Attributes:
        tokenizer: a ``tokenizers`` definition, as returned by :func:`tidecast.llm.tokens.read_tokenizer`.
        max_gap: the maximum padding allowed to avoid a split. If set to ``capacity``, only documents
            longer than a sequence are split.
    """

    tokenizer: str
    capacity: int = 1024
    end_id: int = 0
    classes: int = 32
    max_gap: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity or self.max_gap < 0:
            raise ValueError(
                "classes must be 1 to capacity, and max_gap must not be negative"
            )

    def cut(self, num_tokens: int) -> list[int]:
        """Return the piece lengths for a document of ``num_tokens`` tokens."""
        num_full, remainder = divmod(num_tokens, self.capacity)
        lengths = [self.capacity] * num_full
        while remainder:
            size_class = self.capacity // remainder
            fits = (
                size_class >= self.classes
                or self.capacity // size_class - remainder <= self.max_gap
            )
            lengths.append(remainder if fits else self.capacity // (size_class + 1))
            remainder -= lengths[-1]
        return lengths

    def layout(self, docs: DataFrame) -> DataFrame:
        """Assign each piece to a position in a sequence, without shuffling any text or token ids.

        Each row has the piece's ``doc_id``, its ``start`` within the ``doc_tokens``, its ``length``, the
        ``ids_crc32`` checksum of its ids as little-endian 32-bit integers, its ``sequence_id``, and its
        ``offset`` in that sequence. Sequences are numbered and filled contiguously from 0.
        """
        return self._layout(docs).drop("version")

    def filled_layout(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`layout` with each piece's token ``ids``. This tokenises again and shuffles all ids."""
        placements = self._layout(docs).withColumn("piece", struct(*_PIECE_KEYS))
        token_ids = self._pieces(docs, with_ids=True).select(
            struct(*_PIECE_KEYS).alias("piece"), "ids"
        )
        with limit_batch_bytes(docs.sparkSession, _BATCH_BYTES):
            token_ids = materialize(token_ids, "piece-ids")
        return placements.join(token_ids.dropDuplicates(["piece"]), "piece").drop(
            "piece", "version"
        )

    def sequences(self, docs: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` in :meth:`layout`, with ``input_ids`` padded to capacity and piece ``lengths``."""
        by_sequence = self.filled_layout(docs).groupBy("sequence_id")
        ordered = by_sequence.agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
        )
        padded = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), self.capacity))
        return ordered.select(
            "sequence_id",
            F.slice(padded, 1, self.capacity).alias("input_ids"),
            col("pieces.length").alias("lengths"),
        )

    def _pieces(self, docs: DataFrame, with_ids: bool) -> DataFrame:
        # Python workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        worker_cache = docs.sparkSession.sparkContext.broadcast({})

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in releasing(batches):
                if not worker_cache.value:
                    worker_cache.value["encoder"] = Encoder(self.tokenizer)
                for row_slice in slices(batch["text"]):
                    pieces = self._cut_batch(
                        worker_cache.value["encoder"], batch[row_slice]
                    )
                    yield pieces if with_ids else pieces.drop_columns("ids")

        texts = docs.select(
            col("doc_id").cast("bigint"),
            xxhash64("text").alias("version"),
            clean_text().alias("text"),
        )
        return texts.mapInArrow(
            split_batches,
            f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
        )

    def _cut_batch(self, encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoder.encode(batch["text"])
        ids, counts = (
            np.insert(ids, lengths_to_offsets(counts)[1:], self.end_id).astype("<i4"),
            counts + 1,
        )
        splits = [self.cut(count) for count in counts.tolist()]
        lengths = np.concatenate(splits)
        doc_indices = np.repeat(np.arange(len(splits)), [*map(len, splits)])
        offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "version": batch["version"].take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(counts)[doc_indices],
            "length": lengths,
            "doc_tokens": counts[doc_indices],
            "ids_crc32": [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])],
            "ids": to_list_array(ids, lengths),
        }
        return pa.record_batch(columns)

    def _layout(self, docs: DataFrame) -> DataFrame:
        with ScratchTables("pieces") as scratch, limit_batch_bytes(
            docs.sparkSession, _BATCH_BYTES
        ):
            pieces = scratch.store(self._pieces(docs, with_ids=False))
            classified = _add_copy_index(pieces).withColumn(
                "class",
                least(floor(self.capacity / col("length")), lit(self.classes)).cast(
                    "int"
                ),
            )
            numbered = number_rows(
                classified,
                ["class", xxhash64(*_PIECE_KEYS, "copy"), *_PIECE_KEYS],
                "number",
            )

        sequence_id = self._sequence_id(
            dict(numbered.groupBy("class").count().collect())
        )
        end_offset = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy("number")
        )
        placements = numbered.withColumn("sequence_id", sequence_id).withColumn(
            "offset", end_offset - col("length")
        )
        return placements.select(
            "doc_id",
            "version",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )

    def _sequence_id(self, class_sizes: Mapping[int, int]) -> Column:
        """Derive a piece's sequence id from its ``number`` in class order. Partial bins are merged first-fit decreasing."""
        sizes = np.array(
            [
                class_sizes.get(size_class, 0)
                for size_class in range(1, self.classes + 1)
            ]
        )
        slots = np.arange(1, self.classes + 1)
        full_bins = sizes // slots
        leftover = sizes % slots * (self.capacity // slots)
        free_space = np.full(self.classes, self.capacity)
        shared_bin = np.zeros(self.classes, np.int64)
        for class_idx in np.argsort(-leftover, kind="stable"):
            shared_bin[class_idx] = np.argmax(free_space >= leftover[class_idx])
            free_space[shared_bin[class_idx]] -= leftover[class_idx]

        def lookup_by_class(values: np.ndarray) -> Column:
            return element_at(lit(values), col("class"))

        bin_idx = floor(
            (col("number") - lookup_by_class(lengths_to_offsets(sizes))) / col("class")
        )
        return when(
            bin_idx < lookup_by_class(full_bins),
            lookup_by_class(lengths_to_offsets(full_bins)) + bin_idx,
        ).otherwise(lookup_by_class(full_bins.sum() + shared_bin))


def _add_copy_index(pieces: DataFrame) -> DataFrame:
    """Add a ``copy`` index to the pieces of duplicate rows, so that hash ordering does not leave them adjacent."""
    if has_skewed_group(pieces, _PIECE_KEYS):
        return number_within_groups(pieces, _PIECE_KEYS, [], "copy")
    row_number = F.row_number().over(Window.partitionBy(*_PIECE_KEYS).orderBy("length"))
    return pieces.withColumn("copy", row_number.cast("bigint") - 1)
