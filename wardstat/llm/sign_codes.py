"""Unbiased cosine similarity estimates from one bit per dimension, with a known error bound (Gao and Long, 2024).

A unit vector is randomly rotated and stored as the signs of its coordinates, together with a
correction factor: the inner product of that code with the vector itself. The code's inner product
with a rotated query vector, divided by the factor, estimates their cosine similarity. The query vector
is needed only as a *probe* of one byte per dimension, quantised with stochastic rounding to avoid bias.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_PROBE_STEPS = 255


class Codes(NamedTuple):
    """Encoded vectors, one per row. A ``probe`` value of ``n`` dequantises to ``low + n * step``."""

    signs: np.ndarray
    factor: np.ndarray
    probe: np.ndarray
    low: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(*(column[indices] for column in self))

    def turned(self) -> np.ndarray:
        """Dequantise the probes to approximate the rotated vectors."""
        return self.low[:, None] + self.probe * self.step[:, None]


@dataclass(frozen=True)
class SignQuantiser:
    """Encodes vectors as binary codes and bounds the estimation error at ``confidence`` standard deviations.

    At the default, the false negative rate for a pair exactly at the threshold is about one in a billion.
    """

    confidence: float = 6.0
    seed: int = 0
    _draws: dict[int, tuple[np.ndarray, np.ndarray]] = field(
        default_factory=dict, init=False, compare=False
    )

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Encode a matrix of unit vectors, one per row."""
        dim = unit_vectors.shape[1]
        rotation, dither = self._random_draws(dim)
        rotated = unit_vectors @ rotation
        low = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / _PROBE_STEPS + np.finfo(float).tiny
        quantised = (
            np.floor((rotated - low[:, None]) / step[:, None] + dither)
            .clip(0, _PROBE_STEPS)
            .astype(np.uint8)
        )
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(dim)
        return Codes(np.packbits(rotated > 0, axis=1), factor, quantised, low, step)

    def estimate(self, stored: Codes, queries: Codes, dim: int) -> np.ndarray:
        """Estimate the cosine similarity matrix between ``stored`` (rows) and ``queries`` (columns)."""
        signs = 2.0 * np.unpackbits(stored.signs, axis=1, count=dim) - 1
        corrected = signs / (np.sqrt(dim) * stored.factor[:, None])
        return corrected.astype(np.float32) @ queries.turned().astype(np.float32).T

    def lowest_estimate(
        self, threshold: float, stored: Codes, queries: Codes, dim: int
    ) -> np.ndarray:
        """Return each stored vector's lower confidence bound on estimates of similarities of at least ``threshold``."""
        sign_variance = (
            (1 - threshold**2) * np.maximum(1 - stored.factor**2, 0) / max(dim - 1, 1)
        )
        rounding_variance = queries.step.max() ** 2 / 4
        std_dev = np.sqrt(sign_variance + rounding_variance) / stored.factor
        float32_tolerance = 4 * np.sqrt(dim) * np.finfo(np.float32).eps
        return (threshold - self.confidence * std_dev - float32_tolerance).astype(
            np.float32
        )

    def _random_draws(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the uniformly random rotation matrix and the dither for rounding probes, cached per ``dim``."""
        if dim not in self._draws:
            rng = np.random.default_rng([self.seed, dim])
            q, r = np.linalg.qr(rng.standard_normal((dim, dim)))
            self._draws[dim] = q * np.sign(np.diag(r)), rng.random(dim)
        return self._draws[dim]
