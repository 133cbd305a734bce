"""Runs and ragged lists in NumPy, for the code that works on one batch inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some lists starts when they lie end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some lists that lie end to end, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of rows that are equal in all ``columns`` begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. On large integer arrays this is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """``np.argsort`` of unsigned 64-bit hashes, several times faster.

    Plain sorting is vectorised, so positions ride in the lowest bits. That leaves a few ties to settle.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Each hash's place among the :func:`distinct` ones."""
    order = argsort_hashes(hashes)
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = parent_indices(
        np.diff(run_starts(hashes[order]), append=len(hashes))
    )
    return ranks


def find_in_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in an ascending array, and where those that do are."""
    places = np.searchsorted(ordered, wanted)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == wanted[found]
    return found, places[found]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
