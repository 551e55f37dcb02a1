"""Hilbert curve indexing in any number of dimensions (Skilling 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Convert each row of coordinates below ``2**bits`` to a byte key that sorts in Hilbert curve order.

    Consecutive cells on the curve are adjacent, so any contiguous key range has a compact bounding box.
    """
    axes = np.array(coordinates.T, np.uint32, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << bit) - 1)
        for axis in axes:
            should_invert = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(
                should_invert, np.uint32(0), (axes[0] ^ axis) & low_mask
            )
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate(
        [(axes >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
