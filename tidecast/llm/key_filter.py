"""A Bloom filter of 64-bit hashes, built in parallel and used to drop unmatched keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.llm import parcels
from tidecast.llm.arrays import distinct, lengths_to_offsets
from tidecast.workspace import ScratchTables

BITS_PER_KEY = 11

# A key's upper 32 bits select a word of the filter, and its next 12 bits select the bit mask to set in that word.
_PATTERN_SHIFT, _BITS_SET = 20, 4
_BIT_MASKS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(_BITS_SET, 4096), dtype=np.uint64)
)


def _word_indices_and_masks(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    word_indices = keys >> 32
    mask_indices = keys >> _PATTERN_SHIFT
    word_indices *= num_words
    word_indices >>= 32
    mask_indices &= len(_BIT_MASKS) - 1
    return word_indices.view(np.int64), _BIT_MASKS.take(mask_indices.view(np.int64))


def allocate_filter_slices(size_bytes: int, key_counts: Sequence[int]) -> list[slice]:
    """Split a filter's words among key sets in proportion to ``key_counts``, giving each at least one word."""
    bounds = (
        lengths_to_offsets(key_counts) * max(size_bytes // 8, 1) // sum(key_counts)
    ).tolist()
    return [slice(start, max(stop, start + 1)) for start, stop in pairwise(bounds)]


def map_keys_to_slice(
    keys: np.ndarray, word_slice: slice, num_words: int
) -> np.ndarray:
    """Remap ``keys`` for a filter of ``num_words`` words, so ``word_slice`` alone is a filter of the original keys."""
    word_indices = word_slice.start + (
        (keys >> 32) * (word_slice.stop - word_slice.start) >> 32
    )
    return (
        (word_indices << 32) + (num_words - 1)
    ) // num_words << 32 | keys & 0xFFFFFFFF


def partition_keys(keys: np.ndarray, num_shards: int) -> pa.Table:
    """Truncate keys to the bits that :func:`build_filter` uses, then deduplicate and partition them by shard."""
    return parcels.partition_entries(
        {"key": distinct(keys >> _PATTERN_SHIFT << _PATTERN_SHIFT)}, num_shards
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. It has no false negatives, and its false positive rate grows with the keys per word."""

    words: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        word_indices, masks = _word_indices_and_masks(keys, len(self.words))
        return self.words.take(word_indices) & masks == masks

    def leak(self) -> float:
        """Estimate the false positive rate."""
        return float(
            np.mean(
                (np.bitwise_count(self.words[:: 1 + len(self.words) // 4096]) / 64)
                ** _BITS_SET
            )
        )


def build_filter(partitioned_keys: DataFrame, size_bytes: int) -> BloomFilter:
    """Build a filter of at most ``size_bytes``, but at least one word. Each shard's task fills its own word range."""
    num_words = max(size_bytes // 8, 1)

    def build_chunk(shard: pa.Table) -> pa.Table:
        word_indices, masks = _word_indices_and_masks(
            parcels.decode_blocks(shard, "key")["key"], num_words
        )
        chunk = np.zeros(np.ptp(word_indices) + 1, np.uint64)
        np.bitwise_or.at(chunk, word_indices - word_indices.min(), masks)
        return pa.table({"first": [word_indices.min()], "words": [chunk.tobytes()]})

    # Materializing the chunks releases their shuffle files, which collect() alone would leave on disk.
    with ScratchTables("key-filter") as scratch:
        chunks = scratch.store(
            partitioned_keys.groupBy("shard").applyInArrow(
                build_chunk, "first bigint, words binary"
            )
        ).collect()
    words = np.zeros(num_words, np.uint64)
    for offset, chunk in chunks:
        words[offset : offset + len(chunk) // 8] |= np.frombuffer(chunk, np.uint64)
    return BloomFilter(words)
