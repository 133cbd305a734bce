"""Word tokenization, hashing and fold assignment for documents, as column expressions and on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from tidecast.functions import ColumnOrName
from tidecast.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from tidecast.workspace import setting

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate bytes of text processed at a time in Python, regardless of Spark's batch size.
SLICE_BYTES = 6 << 20


def clean_text(column: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(column: ColumnOrName = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def digest(column: ColumnOrName) -> Column:
    """Return a 128-bit hash to shuffle in place of the value. A 64-bit hash would collide among 10^12 values."""
    return struct(xxhash64(column).alias("high"), xxhash64(lit(1), column).alias("low"))


def fold_id(num_folds: int, column: str = "doc_id") -> Column:
    """Return a row's holdout fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col(column).cast("string").cast("binary")) % num_folds


def limit_batch_bytes(
    spark: SparkSession, most_bytes: int
) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about ``most_bytes`` for jobs run in a ``with`` block.

    An executor holds several off-heap copies of each batch, which Spark does not track.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``most_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // most_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat, ordered array of words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, but return 64-bit word hashes, computed in 8-byte chunks without copying words."""
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(ends - starts, chunk_counts) - chunk_offsets
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    bits = windows[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    # Apply the SplitMix64 finalizer to each chunk's bytes and its distance from the end of the word.
    bits += remaining.view(np.uint64) * 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits ^= bits >> shift
        bits *= factor
    return np.add.reduceat(bits, lengths_to_offsets(chunk_counts)[:-1]), np.diff(
        np.searchsorted(starts, offsets)
    )


def utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its zero-based offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
