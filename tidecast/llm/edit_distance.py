"""Bounded edit distance using the banded bit-parallel algorithm (Hyyrö, 2003).

When the band is wider than a machine word, batches of pairs use diagonal transition instead (Ukkonen, 1985).
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidecast.llm.arrays import lengths_to_offsets, run_starts
from tidecast.llm.text import slices, utf8_buffers

_NARROW_BAND = 256
# The largest bound whose band fits in one machine word.
_MAX_SINGLE_WORD_BOUND = 31
_COLUMNS_PER_STEP = 16
_MARGIN = 128
_PAIRS_PER_CHUNK = 4096
# Below this many pairs, native Python integers are faster than NumPy arrays.
_LEAST_PAIRS_AT_ONCE = 8
# Diagonal transition fills edits**2 cells. This many cells cost as much as one character of the scalar banded method.
_CELLS_PER_LETTER = 25
_EDITS_PER_CHUNK = 1 << 15
_SINGLE_STEPS = 3


class PackedStrings:
    """Strings packed into a contiguous code point array for vectorised edit distance computation."""

    def __init__(self, strings: pa.Array) -> None:
        padding = "\0" * _MARGIN
        text = "".join([padding, str(utf8_buffers(strings)[0].data, "utf-8"), padding])
        self.letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self._ranks = _ranks(self.letters)
        self.lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.offsets = _MARGIN + lengths_to_offsets(self.lengths)
        bigrams = np.concatenate(
            [self._count_bigrams(rows) for rows in slices(strings, 1 << 16)]
        )
        self._histograms = (
            bigrams.reshape(-1, 16, 16).sum(axis=2, dtype=np.int32),
            bigrams,
        )

    def _count_bigrams(self, rows: slice) -> np.ndarray:
        """Count each string's bigrams, binned by each character's low four bits. The last character pairs with 0."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        lengths = self.lengths[rows]
        codes = self.letters[offsets[0] : offsets[-1] + 1].astype(np.uint8)
        bins = codes[:-1] << 4 | codes[1:] & 0x0F
        bins[offsets[1:][lengths > 0] - offsets[0] - 1] &= 0xF0
        counts = np.bincount(
            np.repeat(256 * np.arange(len(lengths)), lengths) + bins,
            minlength=256 * len(lengths),
        )
        return counts.astype(np.int32).reshape(-1, 256)

    def distances(
        self, left: np.ndarray, right: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Compute :func:`bounded_distance` for each pair of string indices in ``left`` and ``right``."""
        result = bounds + 1
        length_diffs = np.abs(self.lengths[left] - self.lengths[right])
        candidates = np.flatnonzero(length_diffs <= bounds)
        # N-gram count filter: one edit changes the histogram L1 distance plus the length difference by at most 2 * n.
        for n, counts in enumerate(self._histograms, 1):
            l1_norms = [
                np.abs(counts[left[chunk]] - counts[right[chunk]]).sum(axis=1)
                for chunk in _chunk_pairs(candidates)
            ]
            candidates = candidates[
                np.concatenate(l1_norms) + length_diffs[candidates]
                <= 2 * n * bounds[candidates]
            ]
        # Sort by length so that the pairs in a chunk finish together and few need the scalar fallback.
        for chunk in _chunk_pairs(
            candidates[np.argsort(self.lengths[left[candidates]])]
        ):
            result[chunk] = self._measure(
                np.array([left[chunk], right[chunk]]), bounds[chunk]
            )
        return result

    def _measure(self, pairs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = self.offsets[pairs]
        ends = self.offsets[pairs + 1]
        starts += _common_prefix_lengths(
            self._ranks, starts, (ends - starts).min(axis=0)
        )
        ends -= _common_prefix_lengths(
            self._ranks[::-1], len(self._ranks) - ends, (ends - starts).min(axis=0)
        )
        # An alignment that leaves the band must re-enter it, so the band is exact for up to twice its bound.
        lengths = ends - starts
        band_bounds = np.minimum(
            bounds,
            np.maximum(
                2 * _MAX_SINGLE_WORD_BOUND - np.ptp(lengths, axis=0),
                _MAX_SINGLE_WORD_BOUND,
            ),
        )
        result = _banded_distance_batch(self._ranks, starts, lengths, band_bounds)
        result[(band_bounds < result) & (band_bounds < bounds)] = -1
        wide_pairs = np.flatnonzero(
            (result < 0)
            & (bounds**2 <= _CELLS_PER_LETTER * self.lengths[pairs].min(axis=0))
        )
        for chunk in np.split(
            wide_pairs, run_starts(bounds[wide_pairs].cumsum() // _EDITS_PER_CHUNK)[1:]
        ):
            result[chunk] = _diagonal_distance_batch(
                self._ranks, starts[:, chunk], lengths[:, chunk], bounds[chunk]
            )
        for pair in np.flatnonzero(result < 0):
            spans = zip(starts[:, pair], ends[:, pair])
            one, other = (
                self.letters[start:end].tobytes().decode("utf-32-le")
                for start, end in spans
            )
            result[pair] = bounded_distance(one, other, int(bounds[pair]))
        return np.minimum(result, bounds + 1)


def _ranks(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's dense rank. For most scripts it fits in a byte, which is faster to compare."""
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    ranks = is_present.cumsum() - is_present
    return ranks.astype(np.min_scalar_type(ranks[-1]))[code_points]


def _chunk_pairs(pairs: np.ndarray) -> list[np.ndarray]:
    return np.array_split(pairs, 1 + len(pairs) // _PAIRS_PER_CHUNK)


def _common_prefix_lengths(
    chars: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets in ``starts``, capped at ``limits``."""
    windows = sliding_window_view(chars, 64)
    matched = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits)
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + matched[active]])
        has_mismatch = mismatches.any(axis=1)
        matched[active] += np.where(has_mismatch, mismatches.argmax(axis=1), 64)
        active = active[~has_mismatch & (matched[active] < limits[active])]
    return np.minimum(matched, limits)


def _banded_distance_batch(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Vectorised :func:`_banded_distance`, using one machine word per pair. The last few unfinished pairs get -1.

    A distance over its bound is reported as an arbitrary value over that bound. The band also covers characters
    outside the string, but no cell on the final diagonal depends on them.
    """
    band = np.uint64((2 << 2 * _MAX_SINGLE_WORD_BOUND) - 1)
    upper_half = np.uint64((1 << _MAX_SINGLE_WORD_BOUND) - 1)
    windows = sliding_window_view(chars, 63 + _COLUMNS_PER_STEP)
    distances = np.abs(lengths[0] - lengths[1])
    active = np.flatnonzero((distances <= bounds) & (lengths[1] > 0))
    column = 0
    vp = np.full(len(active), band ^ upper_half)
    vn = np.full(len(active), upper_half)
    while len(active) >= _LEAST_PAIRS_AT_ONCE:
        (row_starts, column_starts), (rows, columns) = (
            starts[:, active] + column,
            lengths[:, active],
        )
        band_chars = sliding_window_view(
            windows[row_starts - _MAX_SINGLE_WORD_BOUND], 64, axis=1
        )
        is_equal = band_chars == windows[column_starts, :_COLUMNS_PER_STEP, None]
        masks = (
            np.packbits(is_equal, bitorder="little")
            .view("<u8")
            .reshape(len(active), -1)
            .T.copy()
        )
        for eq in masks:
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = (hn | ~(d0 >> 1 | hp)) & band
            vn = d0 >> 1 & hp
            eq[:] = d0
        increments = (
            masks >> (_MAX_SINGLE_WORD_BOUND + rows - columns).view(np.uint64) & 1 == 0
        )
        distances[active] += (
            increments & (column + np.arange(_COLUMNS_PER_STEP)[:, None] < columns)
        ).sum(axis=0)
        column += _COLUMNS_PER_STEP
        still_active = (column < columns) & (distances[active] <= bounds[active])
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
    distances[active] = -1
    return distances


def _diagonal_distance_batch(
    chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Vectorised :func:`bounded_distance` by diagonal transition. The last few unfinished pairs get -1.

    ``frontier`` holds, per pair and diagonal, the furthest row of the distance matrix reachable with ``edits`` edits.
    """
    distances = np.full(len(bounds), -1)
    active = np.arange(len(bounds))
    frontier = np.zeros((len(bounds), 1), np.int64)
    for edits in range(bounds.max(initial=0) + 1):
        if len(active) < _LEAST_PAIRS_AT_ONCE:
            break
        (rows, columns), diagonals = lengths[:, active], np.arange(-edits, edits + 1)
        limits = np.minimum(rows[:, None], columns[:, None] - diagonals)
        frontier = np.minimum(frontier, limits, order="C")
        _extend_matches(
            chars,
            starts[0, active, None] + frontier,
            starts[1, active, None] + diagonals + frontier,
            frontier,
            limits,
        )
        final_diagonal_row = frontier[
            np.arange(len(active)), (columns - rows).clip(-edits, edits) + edits
        ]
        is_done = (np.abs(columns - rows) <= edits) & (final_diagonal_row == rows)
        distances[active] = edits + ~is_done
        still_active = ~is_done & (edits < bounds[active])
        active = active[still_active]
        previous = np.full((still_active.sum(), 2 * edits + 5), -len(chars))
        previous[:, 2:-2] = frontier[still_active]
        frontier = np.maximum(
            previous[:, :-2], np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1
        )
    distances[active] = -1
    return distances


def _extend_matches(
    chars: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    frontier: np.ndarray,
    limits: np.ndarray,
) -> None:
    """Advance ``frontier`` in place, up to ``limits``, while characters match. Most mismatch within the first few."""
    left, right, frontier, limits = (
        cells.reshape(-1) for cells in (left, right, frontier, limits)
    )
    active = np.flatnonzero(
        (chars.take(left, mode="clip") == chars.take(right, mode="clip"))
        & (frontier < limits)
    )
    for step in range(1, _SINGLE_STEPS + 1):
        frontier[active] += 1
        active = active[
            (chars[left[active] + step] == chars[right[active] + step])
            & (frontier[active] < limits[active])
        ]
    starts = np.array([left[active], right[active]]) + _SINGLE_STEPS
    frontier[active] += _common_prefix_lengths(
        chars, starts, limits[active] - frontier[active]
    )


def bounded_distance(one: str, other: str, bound: int) -> int:
    """Return the Levenshtein distance between two strings in code points, or ``bound + 1`` if it exceeds ``bound``."""
    if abs(len(one) - len(other)) > bound:
        return bound + 1
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([one, other]))
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    # The cost per column is proportional to the band width, so try narrow bands first.
    trial_bound = max(_NARROW_BAND, abs(len(one) - len(other)))
    while trial_bound < bound:
        if (distance := _banded_distance(one, other, trial_bound)) <= trial_bound:
            return distance
        trial_bound *= 4
    return _banded_distance(one, other, bound)


def _banded_distance(pattern: str, text: str, bound: int) -> int:
    """Compute the distance matrix column by column, with one bit for each of the band's 2 * bound + 1 diagonals.

    Rows correspond to ``pattern`` and columns to ``text``. Following Hyyrö's notation, ``vp`` and ``vn`` mark
    vertical deltas of +1 and -1, ``hp`` and ``hn`` the horizontal ones, and ``d0`` diagonal deltas of zero.
    The band slides down one row per column, so each character's match mask is stored with the column
    at which it was last updated, and shifted lazily on the next lookup.
    """
    bottom_row_bit = 1 << 2 * bound
    band = (2 << 2 * bound) - 1
    vn = (1 << bound) - 1
    vp = band ^ vn
    final_diagonal = 1 << bound + len(pattern) - len(text)
    distance = abs(len(pattern) - len(text))
    masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, updated_column = masks.get(char, (0, column))
        return mask >> column - updated_column

    for column in range(-bound, len(text)):
        if column + bound < len(pattern):
            next_char = pattern[column + bound]
            masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        eq = get_match_mask(text[column], column)
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band
        distance += not d0 & final_diagonal
        if distance > bound:
            break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band
        vn = d0 >> 1 & hp
    return distance
