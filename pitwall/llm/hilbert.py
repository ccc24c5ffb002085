"""Positions of points along a Hilbert curve, for whole arrays of points."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers (0 to 2**bits - 1) on the curve through all cells.

    Rows may have as many columns as fit ``bits`` times into 63.  Points close on the curve are close in space.
    """
    axes, (_, width) = cells.astype(np.int64).T.copy(), cells.shape
    # From the finest half of the cube up: undo the turns and mirrorings of each sub-cube.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(width):
            mirrored = (axes[k] & bit) != 0
            swap = np.where(mirrored, 0, (axes[0] ^ axes[k]) & below)
            axes[0] ^= np.where(mirrored, below, swap)
            axes[k] ^= swap
    for k in range(1, width):  # Gray code
        axes[k] ^= axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for k in range(width):
            key = key << 1 | (axes[k] >> level & 1)
    return key
