"""Find words at edit distance one by comparing blocks of words as dense matrices.

Two distinct words differ by one insertion, deletion or substitution if and only if their common
prefix and suffix lengths sum to at least the longer word's length minus one. Words are encoded as
columns of code points, both forward and reversed, and padded to the same height. A few vectorised
operations on two blocks of columns then give the prefix and suffix lengths for a tile of pairs.
"""

from itertools import pairwise
from math import isqrt

import numpy as np

from gradeloom.llm.arrays import lengths_to_bounds, run_bounds

_BLOCK_WORDS = 48
# Maximum code point comparisons per tile, unless a single pair of words needs more.
_TILE_CELLS = 1 << 20


def find_single_edit_neighbors(
    words: list[str],
    buckets: np.ndarray,
    sizes: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of single-edit neighbours in its bucket, and the index of the first.

    A pair counts only if the longer word has the bucket's word length and the first mismatch falls
    in the bucket's position range. A word with no neighbours gets ``len(words)`` as the index.

    Args:
        words: grouped by bucket, with buckets grouped by size. Each has that length or one less.
        buckets: each word's bucket id, in ascending order.
        sizes: per word, its bucket's word length in code points.
        range_starts: per word, the inclusive start of its bucket's position range.
        range_ends: per word, the exclusive end of that range.
    """
    counts = np.zeros(len(words), np.int64)
    first_neighbors = np.full(len(words), len(words))
    for start, end in pairwise(run_bounds(sizes).tolist()):
        size = int(sizes[start])
        bucket_ids = buckets[start:end]
        forward, reverse = _build_code_point_matrices(words[start:end], size)
        for rows, columns in _generate_tiles(bucket_ids, size):
            word_slice = slice(start + rows.start, start + rows.stop)
            prefix_len = _common_prefix_lengths(forward[:, rows], forward[:, columns])
            is_neighbor = (
                prefix_len
                + _common_prefix_lengths(reverse[:, rows], reverse[:, columns])
                >= size - 1
            )
            is_neighbor &= bucket_ids[rows, None] == bucket_ids[columns]
            is_neighbor &= prefix_len >= range_starts[word_slice, None].astype(
                prefix_len.dtype
            )
            is_neighbor &= prefix_len < range_ends[word_slice, None].astype(
                prefix_len.dtype
            )
            tile_counts = np.count_nonzero(is_neighbor, axis=1)
            first_in_tile = np.where(
                tile_counts,
                start + columns.start + is_neighbor.argmax(axis=1),
                len(words),
            )
            counts[word_slice] += tile_counts
            first_neighbors[word_slice] = np.minimum(
                first_neighbors[word_slice], first_in_tile
            )
    return counts, first_neighbors


def _build_code_point_matrices(words: list[str], size: int) -> list[np.ndarray]:
    """Encode words as forward and reversed columns. Code points are offset by 1; 0 is padding."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + 1
    codes = np.append(codes, 0).astype(np.min_scalar_type(codes.max(initial=0)))
    bounds = lengths_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))
    offsets = np.arange(size)[:, None]
    in_bounds = offsets < np.diff(bounds)
    return [
        codes[np.where(in_bounds, idx, -1)]
        for idx in (bounds[:-1] + offsets, bounds[1:] - 1 - offsets)
    ]


def _generate_tiles(buckets: np.ndarray, size: int):
    """Yield row and column slices covering all pairs in each bucket. Small buckets share a tile."""
    height = max(1, min(_BLOCK_WORDS, isqrt(_TILE_CELLS // size)))
    width = max(1, _TILE_CELLS // (size * height))
    starts, ends = (
        np.searchsorted(buckets, buckets, side).tolist() for side in ("left", "right")
    )
    for row_start in range(0, len(buckets), height):
        rows = slice(row_start, min(row_start + height, len(buckets)))
        col_end = ends[rows.stop - 1]
        for col_start in range(starts[row_start], col_end, width):
            yield rows, slice(col_start, min(col_start + width, col_end))


def _common_prefix_lengths(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the pairwise common prefix lengths, in code points, between two blocks of words."""
    size = len(rows)
    remaining = np.arange(size, 0, -1, dtype=np.min_scalar_type(2 * size))
    mismatches = rows[:, :, None] != columns[:, None, :]
    return size - (mismatches * remaining[:, None, None]).max(axis=0)
