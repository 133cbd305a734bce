"""Verification of candidate lines within buckets: prune by sketch, then compare the remaining lines by text.

A line is replicated to each of its tiles, and the number of tiles per line grows with the corpus. Tiles are
therefore compared in *waves* of bounded size, and each wave's shuffle files are released before the next starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tidecast.llm.arrays import concat_ranges, run_starts
from tidecast.llm.buckets import (
    TILE_KEYS,
    merge_nested_buckets,
    filter_comparable_entries,
    tile_copies,
    iter_tile_batches,
)
from tidecast.llm.edit_distance import PackedStrings
from tidecast.llm.line_sketches import SKETCH_BYTES, plausible_entries, sketch_lines
from tidecast.llm.segments import EditTolerance
from tidecast.operators.bitmaps import Bitmap
from tidecast.operators.columns import append
from tidecast.operators.skew import task_count
from tidecast.workspace import ScratchTables

LINE_POSITION_TYPE = "struct<doc_id: bigint, version: bigint, line_no: int>"

_PAIRS_PER_ROUND = 1 << 18
# Target wave size as a fraction of the corpus, subject to the minimum below.
_WAVE_FRACTION = 0.25
_LEAST_WAVE_BYTES = 128 << 20
_ENTRY_BYTES = 32
# Number of sketches that a block can hold in place of one full line.
_SKETCHES_PER_LINE = 8


def find_near_matches(
    entries: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
    scratch: ScratchTables,
    block_rows: int,
) -> DataFrame:
    """Run :func:`earliest_matches` on all tiles of ``entries``, which reference stored ``lines`` by ``number``."""
    wave_bytes = max(
        int(_WAVE_FRACTION * _total(lines, col("length"))), _LEAST_WAVE_BYTES
    )

    def iter_waves(
        tile_entries: DataFrame, payload_bytes: Column
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        num_waves = 1 + _total(tile_entries, payload_bytes + _ENTRY_BYTES) // wave_bytes
        for wave in range(num_waves):
            wave_entries = tile_entries.filter(
                pmod(xxhash64(*TILE_KEYS), num_waves) == wave
            )
            yield wave_entries, Bitmap.of(wave_entries, col("number"), scratch).split(
                lines
            )[0]

    def build_tiles(
        tile_entries: DataFrame, payload: DataFrame, sort_col: str
    ) -> DataFrame:
        return (
            tile_entries.join(payload, "number")
            .repartition(task_count(lines), *TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, sort_col)
        )

    candidate_dfs, match_dfs = [], []
    for wave_entries, wave_lines in iter_waves(
        tile_copies(entries, "number", _SKETCHES_PER_LINE * block_rows),
        lit(SKETCH_BYTES),
    ):
        texts = wave_lines.select("number", "length", "line")
        sketches = texts.mapInArrow(
            sketch_lines, "number bigint, length int, sketch binary"
        )
        wave_candidates = build_tiles(wave_entries, sketches, "length").mapInArrow(
            partial(plausible_entries, tolerance),
            "bucket bigint, number bigint, indexed boolean, length int",
        )
        candidate_dfs.append(scratch.store(wave_candidates))
    candidates = filter_comparable_entries(
        merge_nested_buckets(append(*candidate_dfs), "number", scratch)
    )
    for wave_entries, wave_lines in iter_waves(
        tile_copies(candidates, "number", block_rows), col("length")
    ):
        wave_matches = build_tiles(
            wave_entries, wave_lines.select("number", "place", "line"), "place"
        ).mapInArrow(
            partial(earliest_matches, tolerance),
            f"place {LINE_POSITION_TYPE}, source {LINE_POSITION_TYPE}, edits int",
        )
        match_dfs.append(scratch.store(wave_matches))
    return append(*match_dfs)


def _total(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def earliest_matches(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each ``line``, find the earliest preceding line in the same tile that is within ``tolerance``.

    Each tile's rows must be sorted by ``place``. In every round, each unmatched line is compared with a growing
    window of its next candidates, so a large cluster of near-duplicates needs only a few comparisons per line.
    """
    for tiles, starts in iter_tile_batches(batches):
        lines = PackedStrings(tiles["line"])
        indexed = tiles["indexed"].to_numpy(zero_copy_only=False)
        _, low_block, high_block, block = (
            tiles[name].to_numpy() for name in (*TILE_KEYS, "block")
        )
        cursors = np.repeat(starts, np.diff(starts, append=len(tiles)))
        window_size = 2
        while len(pending := np.flatnonzero(cursors < np.arange(len(tiles)))):
            counts = np.minimum(
                pending - cursors[pending],
                min(window_size, 1 + _PAIRS_PER_ROUND // len(pending)),
            )
            later, earlier = np.repeat(pending, counts), concat_ranges(
                cursors[pending], counts
            )
            cursors[pending] += counts
            is_tile_pair = (low_block[later] == high_block[later]) | (
                block[later] != block[earlier]
            )
            should_compare = is_tile_pair & (indexed[later] | indexed[earlier])
            later, earlier = later[should_compare], earlier[should_compare]
            max_edits = tolerance.edits(
                np.minimum(lines.lengths[later], lines.lengths[earlier])
            )
            edits = lines.distances(later, earlier, max_edits)
            matches = np.flatnonzero(edits <= max_edits)
            first_matches, window_size = matches[run_starts(later[matches])], min(
                8 * window_size, _PAIRS_PER_ROUND
            )
            cursors[later[first_matches]] = len(tiles)
            positions = [
                tiles["place"].take(rows[first_matches]) for rows in (later, earlier)
            ]
            yield pa.record_batch(
                [*positions, edits[first_matches].astype(np.int32)],
                ["place", "source", "edits"],
            )
