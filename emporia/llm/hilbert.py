"""Positions along a Hilbert curve, which visits neighbouring cells of a grid one after another."""

from __future__ import annotations

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the curve of each row of ``cells``: unsigned coordinates of ``bits`` bits each, at most 63
    in all.  From the coarsest bit down, each cell's halves fix how the curve lies in the next finer grid."""
    x = cells.astype(np.int64).copy()
    axes = x.shape[1]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(axes):
            upper = (x[:, axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, axis]) & lower)
            x[:, 0] ^= np.where(upper, lower, swap)
            x[:, axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    turn = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            index = index << 1 | (x[:, axis] >> level & 1)
    return index
