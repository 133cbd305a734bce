"""Join keys for a partition-based similarity join (Li et al., 2011), computed per batch of lines in a task.

A line's edit distance threshold ``k`` depends on its length. Given ``k + 1`` disjoint segments, ``k`` edits
must leave at least one intact. Each line is indexed by its segments in its own length band. It probes every
band that could hold a near-duplicate of equal or shorter length, using each substring that could match a segment.

A key is a hash of the substring, band and *bucket*, where a bucket is a range of segment indices. Hash
collisions only produce extra candidates.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tidecast.llm.text import utf8_buffers

# A probe key's low bits hold the quantized line length, so keys of near-duplicates differ by at most this much.
MAX_KEY_SPAN = 16

_LENGTH_BITS = 10
# First segment index of each bucket. Later segments can shift so far that they share probes.
_BUCKET_BOUNDARIES = np.concatenate([np.arange(16), 1 << np.arange(4, 33)])
# Odd hash multipliers for the three windows of a substring, and for its band and bucket.
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_TAG_FACTOR = 0xD6E8FEB86659FD93
_PROBES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold for near-duplicate lines, based on the shorter line's length in code points.

    The threshold is one edit per ``chars_per_edit`` characters, capped at ``base_edits``, or ``edit_percent``
    of the length, whichever is larger. Both are rounded down.
    """

    base_edits: int = 2
    chars_per_edit: int = 10
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            self.base_edits < 0
            or self.chars_per_edit < 2
            or not 0 <= self.edit_percent < 100
        ):
            raise ValueError(
                "a line must be allowed no edits or more, and fewer than it has characters"
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for each length."""
        base = np.minimum(self.base_edits, lengths // self.chars_per_edit)
        return np.maximum(base, lengths * self.edit_percent // 100)

    def bands(self, max_length: int) -> Iterator[LengthBand]:
        """Yield the length bands up to ``max_length``, starting with the first that allows an edit."""
        lower = 1
        while lower <= max_length:
            upper = lower + lower // 3
            base_width = lower // (
                min(self.base_edits, upper // self.chars_per_edit) + 1
            )
            if self.edits(upper):
                yield LengthBand(
                    self,
                    lower,
                    upper,
                    max(
                        1,
                        min(
                            base_width, 100 * lower // (lower * self.edit_percent + 100)
                        ),
                    ),
                )
            lower = upper + 1


@dataclass(frozen=True)
class LengthBand:
    """Line lengths from ``least`` to ``most``, with a segment ``width`` at which every line fits all its segments."""

    tolerance: EditTolerance
    least: int
    most: int
    width: int

    @property
    def longest_probing(self) -> int:
        """The maximum length of a line that can match a line in this band."""
        return self.most + int(self.tolerance.edits(self.most))

    def segment_keys(self, lines: pa.Array) -> np.ndarray:
        """Return the segment hashes of ``lines``, which must belong to this band."""
        windows, lengths = _char_windows(lines)
        segment_counts = self.tolerance.edits(lengths) + 1
        segment_indices = concat_ranges(0, segment_counts)
        tags = self._tags(
            np.searchsorted(
                _BUCKET_BOUNDARIES, np.arange(segment_counts.max()), "right"
            )
            - 1
        )
        starts = (
            np.repeat(lengths_to_offsets(lengths)[:-1], segment_counts)
            + segment_indices * self.width
        )
        return (
            self._hashes(lambda shift: windows[shift:][starts]) + tags[segment_indices]
        )

    def probes(
        self, lines: pa.Array, key_filter: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (key, row index, is a segment of that line) for probes passing ``key_filter``.

        At least one intact segment has no more edits than segments before it, and likewise after it.
        This bounds how far it can shift in a line of equal or greater length.
        """
        (windows, lengths), width = _char_windows(lines), self.width
        windows, line_starts = windows.copy(), lengths_to_offsets(lengths)[:-1]
        hashes = self._hashes(
            lambda shift: windows[shift : shift + len(windows) - max(width - 8, 0)]
        )
        # Probe all lines at the longest line's positions. Drop invalid positions after filtering, when few remain.
        max_edits = self.tolerance.edits(np.minimum(lengths, self.most))
        buckets = np.arange(
            np.searchsorted(_BUCKET_BOUNDARIES, max_edits.max(), "right")
        )
        first_segment = _BUCKET_BOUNDARIES[buckets]
        last_segment = np.minimum(_BUCKET_BOUNDARIES[buckets + 1] - 1, max_edits.max())
        min_positions = first_segment * width - np.minimum(
            first_segment, max_edits.max() - first_segment
        )
        counts = np.maximum(
            np.minimum(last_segment * (width + 1), lengths.max() - width)
            - min_positions
            + 1,
            0,
        )
        positions = concat_ranges(min_positions, counts)
        bucket_indices = parent_indices(counts)
        first_segment = first_segment[bucket_indices]
        last_segment = last_segment[bucket_indices]
        tags = self._tags(buckets)[bucket_indices]
        required_edits = np.maximum(
            first_segment + np.maximum(first_segment * width - positions, 0),
            (positions + width) // (width + 1),
        )
        segment_indices = positions // width
        is_segment = (
            (segment_indices * width == positions)
            & (first_segment <= segment_indices)
            & (segment_indices <= last_segment)
        )
        length_bins = (
            (lengths - self.least) * MAX_KEY_SPAN // self.tolerance.edits(self.most)
        )
        length_bins = np.minimum(length_bins, (1 << _LENGTH_BITS) // 2).view(np.uint64)
        in_band_edits = np.where(lengths <= self.most, max_edits, -1)
        step = 1 + _PROBES_PER_STEP // len(lengths)
        for start in range(0, len(positions), step):
            keys = hashes.take(
                line_starts[:, None] + positions[start : start + step], mode="clip"
            )
            keys += tags[start : start + step]
            selected = np.flatnonzero(key_filter(keys.ravel()))
            rows = selected // keys.shape[1]
            probe_indices = start + selected - rows * keys.shape[1]
            is_valid = (required_edits[probe_indices] <= max_edits[rows]) & (
                positions[probe_indices] + width <= lengths[rows]
            )
            key_prefixes = keys.take(selected[is_valid]) >> _LENGTH_BITS << _LENGTH_BITS
            rows = rows[is_valid]
            probe_indices = probe_indices[is_valid]
            yield key_prefixes | length_bins[rows], rows, is_segment[probe_indices] & (
                segment_indices[probe_indices] <= in_band_edits[rows]
            )

    def _tags(self, buckets: np.ndarray) -> np.ndarray:
        return (self.least * len(_BUCKET_BOUNDARIES) + buckets).view(
            np.uint64
        ) * _TAG_FACTOR

    def _hashes(self, read_windows: Callable[[int], np.ndarray]) -> np.ndarray:
        """Hash substrings by their first, middle and last eight-character windows, read with ``read_windows``."""
        if self.width < 8:
            return (read_windows(0) & (1 << 8 * self.width) - 1) * _FACTORS[0]
        shifts = sorted({0, (self.width - 8) // 2, self.width - 8})
        return reduce(
            operator.iadd,
            (read_windows(shift) * factor for shift, factor in zip(shifts, _FACTORS)),
        )


def _char_windows(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight-character window at each position of the concatenated lines, and the line lengths.

    Each character is represented by its last UTF-8 byte.
    """
    data, _ = utf8_buffers(lines)
    padded = np.append(data, np.zeros(8, np.uint8))
    last_bytes = padded[:-1][padded[1:] & 0xC0 != 0x80]
    windows = np.ndarray(len(last_bytes) - 7, "<u8", last_bytes, strides=(1,))
    return windows, pc.utf8_length(lines).to_numpy().astype(np.int64)
