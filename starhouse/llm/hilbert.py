"""Hilbert curve indexing using the algorithm of Skilling (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords``.

    Coordinates must be less than ``2 ** bits``, and the number of dimensions times ``bits`` must
    not exceed 63. Consecutive indices always map to adjacent grid cells.
    """
    axes = coords.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("The key would need more than 63 bits.")
    bit_masks = [1 << bit for bit in reversed(range(bits))]

    # Undo each sub-cube's reflection or axis swap, from the coarsest level to the finest.
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_reflected = (axis & mask) > 0
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_reflected, mask - 1, swap_bits)
            axis ^= swap_bits

    # The interleaved bits now form the Gray code of the index, so decode it.
    keys = np.zeros(len(coords), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ ((axis & mask) > 0)
    return keys
