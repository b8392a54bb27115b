"""Indices along a Hilbert curve, a space-filling curve whose consecutive grid cells are adjacent."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits``; 63 bits total at most.

    Follows Skilling, "Programming the Hilbert curve", 2004: from the coarsest level down, the lower
    bits are inverted or swapped to match their cell's orientation, and the result is Gray-decoded.
    """
    if bits * cells.shape[1] > 63:
        raise ValueError("the key would not fit a signed 64-bit integer")
    axes = cells.T.astype(np.int64, order="C")
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            keys = keys << 1 | (level_bit ^ (keys & 1))
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    return keys
