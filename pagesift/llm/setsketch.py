"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

For each register, every element is hashed to an exponentially distributed value, and the register stores
the minimum, quantized to a one-byte level on a logarithmic scale. The sketch of a union is the element-wise
maximum of the sketches, and two sets' registers collide with probability at least their Jaccard similarity.
"""

import math

import numpy as np

from pagesift.llm.words import hash_multipliers

N_REGISTERS = 256

# The ratio between adjacent levels and the exponential rate, chosen so that one byte covers all 32-bit hashes.
BASE = 1.11
RATE = 20.0

# Maximum probability of missing a pair exactly at the threshold. Applies separately to banding and the likelihood test.
FALSE_NEGATIVE_RATE = 1e-6


def compute_set_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes ``elements[offsets[i]:offsets[i + 1]]``; zeros if empty."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    seeds = elements.astype(np.uint32) | 1
    hashes = np.empty_like(seeds)
    min_hashes = np.empty((N_REGISTERS, len(non_empty)), np.uint32)
    # The level decreases as the uniform hash increases, so logarithms are only needed for each set's minimum.
    for register, multiplier in enumerate(
        hash_multipliers(N_REGISTERS, seed=2).astype(np.uint32)
    ):
        min_hashes[register] = np.minimum.reduceat(
            np.multiply(seeds, multiplier, out=hashes), starts
        )
    exponentials = -np.log1p(min_hashes.T / -(2.0**32)) / RATE
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint8)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponentials) / math.log(BASE)), 0, 255
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def band_width(threshold: float) -> int:
    """Return the largest band width whose miss probability at ``threshold`` is at most ``FALSE_NEGATIVE_RATE``, else 1."""
    widths = range(N_REGISTERS, 0, -1)
    return next(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (N_REGISTERS // width) <= FALSE_NEGATIVE_RATE
        ),
        1,
    )


class JointEstimate:
    """Maximum-likelihood estimates of one set's Jaccard similarity to several others, from their registers and sizes."""

    _GRID = np.linspace(0, 1, 33)[:, None]

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._n_higher = np.count_nonzero(registers > other_registers, axis=1)
        self._n_lower = np.count_nonzero(registers < other_registers, axis=1)
        self._share = size / (size + other_sizes)
        self._limit = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        log_likelihoods = self._log_likelihood(self._GRID * self._limit)
        self._best = log_likelihoods.max(axis=0)
        self.similarity = self._GRID[log_likelihoods.argmax(axis=0), 0] * self._limit

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_register_higher(
            size_fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            return np.maximum(
                -np.log1p(
                    (other_fraction * similarity - size_fraction) * (1 - 1 / BASE)
                )
                / math.log(BASE),
                1e-300,
            )

        p_higher = prob_register_higher(self._share, 1 - self._share)
        p_lower = prob_register_higher(1 - self._share, self._share)
        n_equal = N_REGISTERS - self._n_higher - self._n_lower
        return (
            self._n_higher * np.log(p_higher)
            + self._n_lower * np.log(p_lower)
            + n_equal * np.log1p(-p_higher - p_lower)
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask that is False where the set sizes or a likelihood-ratio test rule out reaching ``threshold``."""
        log_ratio = self._best - self._log_likelihood(
            np.minimum(threshold, self._limit)
        )
        return (self._limit >= threshold) & (
            (self.similarity >= threshold)
            | (log_ratio <= -math.log(FALSE_NEGATIVE_RATE))
        )
