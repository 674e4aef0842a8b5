"""Hilbert curve sort keys for random projections of unit vectors."""

import numpy as np

_BITS = 16

# Projections are scaled to unit variance and clipped at this many standard deviations from zero.
_GRID_EXTENT = 4.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell as a row of big-endian bytes.

    Implements Skilling's transform ("Programming the Hilbert curve", 2004), vectorised over rows.
    """
    axes = np.array(cells.T, dtype=np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        lower_bits = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    correction = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        correction ^= ((axes[-1] >> level) & 1) * np.uint16((1 << level) - 1)
    axes ^= correction
    bit_planes = [
        ((axes >> level) & 1).astype(np.uint8) for level in reversed(range(bits))
    ]
    return np.ascontiguousarray(np.packbits(np.concatenate(bit_planes), axis=0).T)


class ShiftedCurves:
    """Hilbert orderings of unit vectors, each with its own random projection and grid shift.

    Nearby vectors split by a boundary in one grid are unlikely to be split in all of them.
    """

    def __init__(
        self, dimension: int, num_curves: int, projected_dimension: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        num_axes = min(projected_dimension, dimension)
        bases = np.linalg.qr(rng.normal(size=(num_curves, dimension, num_axes))).Q
        self._projections = bases * np.sqrt(dimension)
        # Keep shifts small so that each grid's top-level splits still halve the data.
        self._shifts = rng.uniform(-0.5, 0.5, size=(num_curves, num_axes))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys as a byte array of shape (vectors, curves, key bytes)."""
        keys = []
        for projection, shift in zip(self._projections, self._shifts):
            position = (unit_vectors @ projection + shift + _GRID_EXTENT) / (
                2 * _GRID_EXTENT
            )
            keys.append(
                hilbert_keys(np.clip(position, 0, 1) * ((1 << _BITS) - 1), _BITS)
            )
        return np.stack(keys, axis=1)
