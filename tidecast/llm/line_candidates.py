"""Candidate generation for near-duplicate lines: only lines that share a segment can match.

Almost no probe matches a segment, so the segments are first loaded into a size-limited Bloom filter and
only the probes that pass it are shuffled. A large corpus takes several passes, each over consecutive length
bands. If a pass exceeds the filter's capacity, more probes are shuffled, but no match is lost.
Each band has its own slice of the filter, which stays in the CPU cache while that band's lines probe it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidecast.llm import key_filter, parcels
from tidecast.llm.arrays import (
    lengths_to_offsets,
    argsort_hashes,
    parent_indices,
    concat_ranges,
    run_starts,
)
from tidecast.llm.buckets import filter_comparable_entries
from tidecast.llm.segments import MAX_KEY_SPAN, LengthBand, EditTolerance
from tidecast.llm.text import slices
from tidecast.tasks import freeze_imports
from tidecast.workspace import ScratchTables

# Maximum size of a broadcast Bloom filter.
FILTER_BYTES = 32 << 20

_MOST_PASSES = 16
_KEYS_PER_BLOCK = 500_000
_KEYS_PER_SHARD = 600_000
_SLICE_BYTES = 1 << 17
_ENTRY_SCHEMA = "bucket bigint, number bigint, indexed boolean"


def candidate_buckets(
    lines: DataFrame,
    tolerance: EditTolerance,
    scratch: ScratchTables,
    filter_bytes: int,
) -> DataFrame:
    """Bucket distinct lines (``number``, ``length``, ``line``) and apply :func:`filter_comparable_entries`.

    Near-duplicates share many keys, so keys with the same minimum ``number`` are merged into one bucket.
    """
    pass_results = [lines.sparkSession.createDataFrame([], _ENTRY_SCHEMA).limit(0)]
    for bands, segment_counts, num_chars in _plan_passes(
        lines, tolerance, filter_bytes
    ):
        num_segments = sum(segment_counts)
        size_bytes = min(num_segments * key_filter.BITS_PER_KEY // 8, filter_bytes)
        band_slices = list(
            zip(bands, key_filter.allocate_filter_slices(size_bytes, segment_counts))
        )
        probe_lines = lines.filter(
            col("length").between(bands[0].least, bands[-1].longest_probing)
        )
        segment_fn = partial(
            _partition_segments, band_slices, 1 + num_segments // _KEYS_PER_SHARD
        )
        segment_keys = probe_lines.select("length", "line").mapInArrow(
            segment_fn, parcels.schema("key")
        )
        bloom_filter = key_filter.build_filter(segment_keys, size_bytes)
        broadcast_words = lines.sparkSession.sparkContext.broadcast(bloom_filter.words)
        probe_fn = partial(
            _partition_probes,
            band_slices,
            broadcast_words,
            1 + int(num_segments + num_chars * bloom_filter.leak()) // _KEYS_PER_SHARD,
        )
        probes = probe_lines.select("number", "length", "line").mapInArrow(
            probe_fn, parcels.schema("key", "member")
        )
        pass_results.append(
            scratch.store(
                probes.groupBy("shard").applyInArrow(_filter_shared_keys, _ENTRY_SCHEMA)
            )
        )
        broadcast_words.destroy()
    members = (
        reduce(DataFrame.union, pass_results)
        .groupBy("bucket", "number")
        .agg(F.max("indexed").alias("indexed"))
    )
    return filter_comparable_entries(scratch.store(members))


def _plan_passes(
    lines: DataFrame, tolerance: EditTolerance, filter_bytes: int
) -> Iterator[tuple[list[LengthBand], list[int], int]]:
    """Yield each pass's bands, per-band segment counts and total character count, balancing passes by segments."""
    lengths, counts = (
        column.to_numpy().astype(np.int64)
        for column in lines.groupBy("length").count().toArrow()
    )
    band_sizes = {}
    for band in tolerance.bands(lengths.max(initial=0)):
        if (in_band := (band.least <= lengths) & (lengths <= band.most)).any():
            band_sizes[band] = (
                np.array([tolerance.edits(lengths[in_band]) + 1, lengths[in_band]])
                @ counts[in_band]
            )
    offsets = lengths_to_offsets(
        [num_segments for num_segments, _ in band_sizes.values()]
    )
    num_passes = min(
        math.ceil(offsets[-1] * key_filter.BITS_PER_KEY / 8 / filter_bytes),
        _MOST_PASSES,
    )
    midpoints = dict(zip(band_sizes, (offsets[:-1] + offsets[1:]) // 2))
    for _, group in groupby(
        band_sizes, lambda band: midpoints[band] * num_passes // offsets[-1]
    ):
        bands = list(group)
        segment_counts, char_counts = np.array(
            [band_sizes[band] for band in bands]
        ).T.tolist()
        yield bands, segment_counts, sum(char_counts)


def _filter_lines_by_length(
    batch: pa.RecordBatch, min_length: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    lengths = batch["length"].to_numpy()
    in_range = (min_length <= lengths) & (lengths <= max_length)
    if not in_range.any():
        return iter(())
    filtered = batch.filter(in_range)
    return (filtered[rows] for rows in slices(filtered["line"], _SLICE_BYTES))


def _coalesce_into_blocks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small column chunks into blocks with a bounded number of keys."""
    buffer, num_keys = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_keys += len(chunk[0])
        if num_keys >= _KEYS_PER_BLOCK:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_keys = [], 0
    if num_keys:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _partition_segments(
    homes: list[tuple[LengthBand, slice]],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    num_words = max(word_slice.stop for _, word_slice in homes)
    segments = (
        (
            key_filter.map_keys_to_slice(
                band.segment_keys(lines["line"]), word_slice, num_words
            ),
        )
        for batch in batches
        for band, word_slice in homes
        for lines in _filter_lines_by_length(batch, band.least, band.most)
    )
    for (keys,) in _coalesce_into_blocks(segments):
        yield from key_filter.partition_keys(keys, shards).to_batches()


def _partition_probes(
    homes: list[tuple[LengthBand, slice]],
    words: Broadcast,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition each line's distinct probe keys by shard. ``member`` packs its ``number`` with an own-segment bit."""
    probes = (
        (keys, lines["number"].to_numpy()[rows] << 1 | is_indexed)
        for batch in batches
        for band, word_slice in homes
        for lines in _filter_lines_by_length(batch, band.least, band.longest_probing)
        for keys, rows, is_indexed in band.probes(
            lines["line"], key_filter.BloomFilter(words.value[word_slice]).holds
        )
    )
    for keys, members in _coalesce_into_blocks(probes):
        order = argsort_hashes(keys)
        keys, members = keys[order], members[order]
        starts = run_starts(keys, members >> 1)
        entries = {"key": keys[starts], "member": np.maximum.reduceat(members, starts)}
        yield from parcels.partition_entries(entries, shards).to_batches()


def _filter_shared_keys(dealt: pa.Table) -> pa.Table:
    """Keep keys indexed by one line and shared by another of similar length. ``bucket`` is their minimum ``number``."""
    freeze_imports()
    entries = parcels.decode_blocks(dealt, "key", "member")
    order = argsort_hashes(entries["key"])
    matches_next = np.diff(entries["key"][order]) <= MAX_KEY_SPAN
    starts, last_indices = (
        np.flatnonzero(np.diff(matches_next, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    sizes = last_indices - starts + 1
    members = entries["member"][order[concat_ranges(starts, sizes)]]
    group_ids = parent_indices(sizes)
    has_indexed_member = np.bincount(group_ids, members & 1, len(sizes)) > 0
    members = members[has_indexed_member[group_ids]]
    sizes = sizes[has_indexed_member]
    bucket_ids = np.repeat(
        np.minimum.reduceat(members >> 1, lengths_to_offsets(sizes)[:-1]), sizes
    )
    return pa.table(
        {
            "bucket": bucket_ids,
            "number": members >> 1,
            "indexed": (members & 1).astype(bool),
        }
    )
