"""NumPy helpers for ragged arrays, where row ``i`` is stored in ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def batch_slices(row_sizes: np.ndarray, size: int) -> list[slice]:
    """Split consecutive rows into batches that exceed ``size`` by at most their last row."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // size).tolist()
        )
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    return _reduce_windows(
        hashes, width, lambda left, right: mix64(mix64(left) + right)
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(values, width, np.minimum)


def window_ids(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Assign a dense, 0-based id to each distinct window of ``width`` non-negative codes at ``starts``.

    Codes are packed as digits into an int64, which is replaced by its dense rank before it can overflow.
    Sort-based ranking uses much less memory than a hash table when most windows are distinct.
    """
    base = int(codes.max(initial=0)) + 1
    ids = np.zeros(len(starts), np.int64)
    upper_bound = 1
    for offset in range(width):
        ids *= base
        ids += codes[starts + offset]
        upper_bound *= base
        if offset == width - 1 or upper_bound * base > 1 << 63:
            ids = np.unique(ids, return_inverse=True)[1]
            upper_bound = len(starts)
    return ids


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce sliding windows by doubling their width at each step. The last step may combine overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges with vectorized union-find. Input and output labels hold the lowest index in each item's component."""
    labels = labels.copy()
    while (is_disconnected := labels[left] != labels[right]).any():
        left = labels[left[is_disconnected]]
        right = labels[right[is_disconnected]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
