"""Random-hyperplane locality-sensitive hashing (LSH) for bucketing large groups of vectors (Charikar, 2002).

A *band* is a small set of hyperplanes, and a vector's bucket encodes which side of each it lies on.
Similar vectors often share a bucket, so with enough bands they almost certainly collide in at least one.
"""

import math
from dataclasses import dataclass

import numpy as np

from wardstat.llm.sign_codes import Codes

MAX_BITS = 30

_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SignBands:
    """LSH bands with a false negative rate of at most ``miss`` for a pair whose similarity is exactly ``cosine``."""

    cosine: float
    miss: float = 1e-9
    seed: int = 0

    def needed(self, num_bits: int) -> int:
        """Return the number of bands needed at ``num_bits`` hyperplanes each. With none, all vectors share a bucket."""
        collision_prob = (1 - math.acos(self.cosine) / math.pi) ** num_bits
        return (
            math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def buckets(self, codes: Codes, num_bits: int, num_bands: int) -> np.ndarray:
        """Return each vector's bucket in each of the first ``num_bands`` bands.

        All products are integers, so bucket assignment is deterministic across tasks.
        """
        probes = np.rint(codes.turned() * 2**20)
        buckets = np.zeros((len(probes), num_bands), np.int32)
        if num_bits and num_bands:
            rng = np.random.default_rng([self.seed, probes.shape[1], num_bits])
            hyperplanes = np.rint(
                rng.standard_normal((num_bands * num_bits, probes.shape[1])) * 2**10
            )
            batch_size = _CELLS_PER_BATCH // len(hyperplanes) + 1
            for start in range(0, len(probes), batch_size):
                sign_bits = (
                    probes[start : start + batch_size] @ hyperplanes.T > 0
                ).reshape(-1, num_bands, num_bits)
                buckets[start : start + batch_size] = sign_bits @ 2.0 ** np.arange(
                    num_bits
                )
        return buckets

    def meet_first(
        self,
        codes: Codes,
        left: np.ndarray,
        right: np.ndarray,
        num_bits: int,
        band: int,
    ) -> np.ndarray:
        """Return a mask of the pairs with no collision before ``band``, so each pair is processed only once."""
        is_first_collision = np.ones(len(left), bool)
        if band and len(left):
            unique_rows, inverse = np.unique(
                np.append(left, right), return_inverse=True
            )
            left, right = np.split(inverse, 2)
            for bucket in self.buckets(codes.take(unique_rows), num_bits, band).T:
                is_first_collision &= bucket[left] != bucket[right]
        return is_first_collision
