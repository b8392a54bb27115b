"""NumPy helpers for ragged arrays, stored as concatenated segments with offsets in ``bounds``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# An odd 64-bit multiplier derived from the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
# Number of 64-bit values that stay in a core's cache between operations.
CACHE_CHUNK_ITEMS = 1 << 14


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def find_segment_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each segment in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced slices, each totalling at most ``limit`` without its last item."""
    bounds = lengths_to_bounds(sizes)
    total = max(1, int(bounds[-1]))
    target_size = -(-total // -(-total // limit))
    return (
        slice(*pair)
        for pair in pairwise(run_bounds(bounds[:-1] // target_size).tolist())
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Return sorted group ids, starts and ends."""
    if not len(starts):
        return group_ids, starts, ends
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_sizes = np.diff(run_bounds(group_ids))
    offsets = np.repeat(
        np.arange(len(group_sizes)) * (int(ends.max()) + 1), group_sizes
    )
    running_max_end = np.maximum.accumulate(ends + offsets)
    first_indices = np.flatnonzero(
        np.append(True, (starts + offsets)[1:] > running_max_end[:-1])
    )
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def distinct_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a hash matrix and inverse indices, like ``np.unique``."""
    order = np.argsort(keys[:, 0])
    sorted_keys = keys.take(order, axis=0)
    is_first = _differs_from_previous(sorted_keys)
    if (is_first != _differs_from_previous(sorted_keys[:, :1])).any():
        order = np.lexsort(keys.T[::-1])
        sorted_keys = keys.take(order, axis=0)
        is_first = _differs_from_previous(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first, axis=0), inverse


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    differs = np.arange(len(rows)) == 0
    for column in rows.T:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_windows(
    item_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each window, at a cost independent of its length."""
    prefix_sums = np.zeros(len(item_hashes) + 1, np.uint64)
    np.cumsum(
        item_hashes * _powers(GOLDEN_RATIO_64, len(item_hashes)), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(item_hashes))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    high_powers = np.cumprod(
        np.append(np.uint64(1), np.full(count // 1024, low_powers[-1]))
    )
    return np.multiply.outer(high_powers, low_powers).ravel()[:count]
