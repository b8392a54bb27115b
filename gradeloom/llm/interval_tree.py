"""Find maximal repeats in a batch of texts using the LCP interval tree of an enhanced suffix array.

In a suffix array, all suffixes with a common prefix form an interval, and these intervals nest like
the nodes of a suffix tree. A single stack-based scan visits them bottom-up. An interval's prefix is
right-maximal; it is a maximal repeat if the bytes preceding its suffixes also differ
(Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gradeloom.llm.arrays import (
    lengths_to_bounds,
    hash_windows,
    mix64,
    concat_ranges,
    run_bounds,
)
from gradeloom.llm.texts import Texts

# Sentinel used when there is no preceding byte, or the preceding bytes differ.
LEFT_DIVERSE = -1

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes: start position, preceding byte and longest common prefix (LCP) with the next."""

    positions: np.ndarray
    left: np.ndarray
    common: np.ndarray


def build_enhanced_suffix_array(texts: Texts, min_length: int) -> SuffixArray:
    """Sort the suffixes of short texts that may start a maximal repeat of at least ``min_length`` bytes.

    Suffixes do not cross text boundaries. Memory use is the suffix count times the longest text.
    """
    positions, lengths, left_bytes = _find_candidate_suffixes(texts, min_length)
    width = int(lengths.max(initial=0)) + 1
    padded = np.concatenate([texts.data, np.zeros(width, np.uint8)])
    suffixes = sliding_window_view(padded, width)[positions]
    suffixes *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    # Break ties by length to distinguish real zero bytes from padding.
    order = np.lexsort((lengths, suffixes.view(f"S{width}").ravel()))
    suffixes = suffixes[order]
    lengths = lengths[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[:-1] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return SuffixArray(positions[order], left_bytes[order], lcp)


def _find_candidate_suffixes(texts: Texts, min_length: int) -> tuple[np.ndarray, ...]:
    """Return the position, length and preceding byte of each suffix that needs sorting.

    If all suffixes sharing their first ``min_length`` bytes have the same preceding byte, none of
    their intervals is left-diverse. This prunes almost every position inside a long repeat.
    """
    counts = np.maximum(np.diff(texts.bounds) - min_length + 1, 0)
    positions = concat_ranges(texts.bounds[:-1], counts)
    lengths = np.repeat(texts.bounds[1:], counts) - positions
    left_bytes = texts.data[positions - 1].astype(np.int16)
    left_bytes[lengths_to_bounds(counts)[:-1][counts > 0]] = LEFT_DIVERSE

    prefix_hashes = hash_windows(_BYTE_HASHES.take(texts.data), positions, min_length)
    order = np.argsort(prefix_hashes)
    bounds = run_bounds(prefix_hashes[order])
    sorted_left = left_bytes[order]
    min_left = np.minimum.reduceat(sorted_left, bounds[:-1])
    max_left = np.maximum.reduceat(sorted_left, bounds[:-1])
    sizes = np.diff(bounds)
    candidates = order[
        np.repeat(
            (sizes > 1) & ((min_left != max_left) | (min_left == LEFT_DIVERSE)), sizes
        )
    ]
    return positions[candidates], lengths[candidates], left_bytes[candidates]


def find_maximal_repeats(suffix_array: SuffixArray, min_length: int) -> np.ndarray:
    """Return one row per maximal repeat: its length, first suffix rank and occurrence count."""
    lcp = np.where(suffix_array.common >= min_length, suffix_array.common, 0)
    repeats = []
    # Open intervals, each as [depth, first rank, preceding byte shared by all its suffixes].
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, (depth, left_byte) in enumerate(
        zip(lcp.tolist(), suffix_array.left.tolist())
    ):
        first_rank = rank
        while depth < stack[-1][0]:
            length, first_rank, shared_left_byte = stack.pop()
            if shared_left_byte != left_byte:
                left_byte = LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE:
                repeats.append((length, first_rank, rank + 1 - first_rank))
        if depth > stack[-1][0]:
            stack.append([depth, first_rank, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = LEFT_DIVERSE
    return np.array(repeats, np.int64).reshape(-1, 3)
