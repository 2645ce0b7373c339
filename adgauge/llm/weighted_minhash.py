"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from adgauge.llm.text import GOLDEN, mix_hash64

ELEMENTS_PER_STEP = 512
UNIFORM_DRAWS = 5


class WeightedMinHash:
    """Draws ``bands * rows`` samples per set. Random draws are deterministic given the element and the seed."""

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        self._bands = bands
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(1 << 64, size=UNIFORM_DRAWS, dtype=np.uint64)
        self._multipliers = (
            rng.integers(
                1 << 32, size=(UNIFORM_DRAWS, bands * rows, 1), dtype=np.uint32
            )
            | 1
        )

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key when all their samples in that band match."""
        signature = self.samples(elements, weights)
        positional_hashes = mix_hash64(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        return positional_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: a hash of each sampled element and its quantized weight. Weights must be positive."""
        sample_ids = np.arange(self._multipliers.shape[1])
        min_cost = np.full(len(sample_ids), np.inf)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(elements), ELEMENTS_PER_STEP):
            chunk = slice(start, start + ELEMENTS_PER_STEP)
            uniform = self._uniforms(elements[chunk])
            # A sum of two exponentials has the Gamma(2, 1) distribution.
            stride = -np.log(uniform[0] * uniform[1])
            scale = -np.log(uniform[2] * uniform[3])
            phase = uniform[4]
            level = np.floor(np.log(weights[chunk], dtype=np.float32) / stride + phase)
            cost = np.log(scale) - stride * (level - phase + 1)
            best = cost.argmin(axis=1)
            level_hash = level[sample_ids, best].astype(np.int64).view(
                np.uint64
            ) * np.uint64(GOLDEN)
            signature = np.where(
                cost[sample_ids, best] < min_cost,
                mix_hash64(elements[chunk][best]) + level_hash,
                signature,
            )
            min_cost = np.minimum(min_cost, cost[sample_ids, best])
        return signature

    def _uniforms(self, elements: np.ndarray) -> list[np.ndarray]:
        """Return matrices of uniform draws on the open interval (0, 1), each of shape (samples, elements)."""
        keys = [
            mix_hash64(elements ^ salt).astype(np.uint32) | 1 for salt in self._salts
        ]
        random_bits = [
            (key * factors >> 9).view(np.int32)
            for key, factors in zip(keys, self._multipliers)
        ]
        return [(bits.astype(np.float32) + 0.5) * 2.0**-23 for bits in random_bits]
