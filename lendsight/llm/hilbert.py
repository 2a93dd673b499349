"""Hilbert curve keys for vectors, computed from shifted random projections."""

from dataclasses import dataclass
from typing import Self

import numpy as np

AXES, BITS = 12, 5

# Grid width in standard deviations. Each curve shifts the grid by up to half a standard deviation.
_GRID_WIDTH = 8.0


@dataclass(frozen=True)
class HilbertCurves:
    """Affine maps, one per curve, from vectors to the ``AXES``-dimensional unit cube."""

    projections: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> Self:
        """Generate random curves with orthogonal axes, scaled to the sample's spread."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        axes = np.linalg.qr(
            rng.standard_normal((num_curves, max(num_dims, AXES), AXES))
        ).Q
        axes = axes[:, :num_dims]
        projected = sample @ axes
        medians = np.median(projected, axis=1, keepdims=True)
        # For normal data, 68% of the deviations lie within one standard deviation.
        stddevs = np.quantile(
            np.abs(projected - medians), 0.68, axis=(1, 2), keepdims=True
        )
        widths = _GRID_WIDTH * np.where(stddevs > 0, stddevs, 1.0)
        shifts = rng.uniform(-0.5, 0.5, medians.shape) / _GRID_WIDTH
        return cls(axes / widths, 0.5 + shifts - medians / widths)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row per vector with one key per curve. Outliers are clipped to border cells."""
        coords = np.nan_to_num(vectors @ self.projections + self.offsets)
        cells = np.clip(coords, 0, 1 - 0.5**BITS) * 2**BITS
        keys = hilbert_index(cells.reshape(-1, AXES).astype(np.uint8), BITS)
        return keys.reshape(len(cells), -1).T


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, 2004), up to 63 bits."""
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= swap_mask | (low_mask * is_set)
            axis ^= swap_mask

    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # Decode the Gray code: each bit marks whether the index bit differs from the previous.
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index
