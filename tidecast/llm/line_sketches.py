"""Sketch-based pruning of lines that share a segment by chance, before any text is shuffled.

Chance bucket collisions per line grow with the corpus. A *sketch* counts a line's character bigrams in
128 bins, modulo 16. One edit changes those counts and the length by at most four in total, so two lines
whose sketches differ by more than four per allowed edit cannot be near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tidecast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tidecast.llm.buckets import TILE_KEYS, iter_tile_batches
from tidecast.llm.segments import EditTolerance
from tidecast.llm.text import slices, utf8_buffers

SKETCH_BYTES = 64

_BINS = 2 * SKETCH_BYTES
_BIN_OF_PAIR = np.random.default_rng(0).integers(_BINS, size=1 << 12, dtype=np.uint8)
_MAX_BIN_CHANGES_PER_EDIT = 4
_PAIRS_PER_ROUND = 1 << 18
_PAIRS_PER_CHUNK = 2048

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``number``, ``length`` and ``sketch`` of each ``line``. Lines must not be empty."""
    for batch in batches:
        chunks = [
            _compute_sketches(batch[rows]) for rows in slices(batch["line"], 1 << 16)
        ]
        sketches = pa.Array.from_buffers(
            pa.binary(SKETCH_BYTES), len(batch), [None, pa.py_buffer(b"".join(chunks))]
        )
        yield batch.select(["number", "length"]).append_column(
            "sketch", sketches.cast(pa.binary())
        )


def _compute_sketches(lines: pa.RecordBatch) -> bytes:
    """Pack bigram counts two per byte, using each character's low six bits and pairing the last character with 0."""
    data = np.append(utf8_buffers(lines["line"])[0], np.uint8(0))
    lengths = lines["length"].to_numpy()
    char_codes = data[:-1][data[1:] & 0xC0 != 0x80] & 0x3F
    next_codes = np.roll(char_codes, -1)
    next_codes[lengths_to_offsets(lengths)[1:] - 1] = 0
    bins = _BIN_OF_PAIR.take(char_codes.astype(np.uint16) << 6 | next_codes)
    counts = np.bincount(
        np.repeat(_BINS * np.arange(len(lines)), lengths) + bins,
        minlength=_BINS * len(lines),
    )
    counts = counts.astype(np.uint8)
    return (counts[::2] << 4 | counts[1::2] & 0x0F).tobytes()


def plausible_entries(
    tolerance: EditTolerance, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the entries that may match another in their tile. Each tile's rows must be sorted by ``length``.

    Each line scans the longer lines until it finds a candidate. Only lines that found one skip any pairs, so the
    unmatched lines are then checked against just those. Large clusters of near-duplicates resolve immediately.
    """
    for tiles, starts in iter_tile_batches(batches):
        lengths = tiles["length"].to_numpy().astype(np.int64)
        rows = np.arange(len(tiles))
        sort_keys = parent_indices(np.diff(starts, append=len(tiles))) << 32 | lengths
        ends = np.searchsorted(sort_keys, sort_keys + tolerance.edits(lengths), "right")
        may_match = _make_pair_predicate(tolerance, tiles)
        matched, partners = _find_candidate_matches(
            may_match, rows, rows, rows + 1, ends
        )
        is_candidate = np.zeros(len(tiles), bool)
        is_candidate[matched] = is_candidate[partners] = True
        unmatched = np.flatnonzero(~is_candidate)
        search_bounds = np.searchsorted(
            ends[matched], unmatched, "right"
        ), np.searchsorted(matched, unmatched)
        is_candidate[
            _find_candidate_matches(may_match, unmatched, matched, *search_bounds)[0]
        ] = True
        yield tiles.select(["bucket", "number", "indexed", "length"]).filter(
            is_candidate
        )


def _make_pair_predicate(
    tolerance: EditTolerance, tiles: pa.RecordBatch
) -> PairPredicate:
    """Build a predicate for row pairs that their tile must compare and whose sketches allow a match."""
    lengths = tiles["length"].to_numpy().astype(np.int64)
    indexed = tiles["indexed"].to_numpy(zero_copy_only=False)
    _, low_block, high_block, block = (
        tiles[name].to_numpy() for name in (*TILE_KEYS, "block")
    )
    packed = utf8_buffers(tiles["sketch"])[0].reshape(-1, SKETCH_BYTES)
    # Keep each count in the high nibble so that differences wrap modulo 16, like the counts themselves.
    counts = np.hstack([packed & 0xF0, packed << 4]).view(np.int8)

    def may_match(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        is_tile_pair = (low_block[left_rows] == high_block[left_rows]) | (
            block[left_rows] != block[right_rows]
        )
        mask = is_tile_pair & (indexed[left_rows] | indexed[right_rows])
        for chunk in np.array_split(
            np.flatnonzero(mask), 1 + len(mask) // _PAIRS_PER_CHUNK
        ):
            left, right = left_rows[chunk], right_rows[chunk]
            sketch_distance = (
                np.abs(counts.take(left, 0) - counts.take(right, 0))
                .view(np.uint8)
                .sum(1, np.uint16)
                >> 4
            )
            max_edits = tolerance.edits(np.minimum(lengths[left], lengths[right]))
            mask[chunk] = (
                sketch_distance + np.abs(lengths[left] - lengths[right])
                <= _MAX_BIN_CHANGES_PER_EDIT * max_edits
            )
        return mask

    return may_match


def _find_candidate_matches(
    predicate: PairPredicate,
    queries: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``queries`` that satisfy ``predicate`` within their range of ``candidates``, and one match for each."""
    matches = np.full(len(queries), -1)
    cursors = starts.copy()
    window_size = 2
    while len(pending := np.flatnonzero((cursors < ends) & (matches < 0))):
        counts = np.minimum(
            ends[pending] - cursors[pending],
            min(window_size, 1 + _PAIRS_PER_ROUND // len(pending)),
        )
        query_indices = np.repeat(pending, counts)
        candidate_rows = candidates[concat_ranges(cursors[pending], counts)]
        is_match = predicate(queries[query_indices], candidate_rows)
        matches[query_indices[is_match]] = candidate_rows[is_match]
        cursors[pending] += counts
        window_size = min(8 * window_size, _PAIRS_PER_ROUND)
    return queries[matches >= 0], matches[matches >= 0]
