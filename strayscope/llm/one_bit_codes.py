"""One-bit quantization of randomly rotated unit vectors, with error bounds (RaBitQ: Gao and Long, 2024).

Each vector's residual from the centre is rotated and reduced to its sign bits. Three correction factors
then turn a popcount into an unbiased estimate of its inner product with a query, and bound the error.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np

# Query coordinates are quantized to this many bits, so an inner product with a code takes only a few popcounts.
_QUERY_BITS = 4


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision. Rows are rescaled first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class BinaryCodes:
    """Sign bits packed into 64-bit words, with corrections: ``estimate = scale * product + offset`` within ``error``."""

    words: np.ndarray
    scale: np.ndarray
    offset: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> Self:
        """Create a quantizer with a uniformly random rotation, padding the dimension to a multiple of 64."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (64 * ceil(len(centre) / 64), len(centre))
        )
        q, r = np.linalg.qr(gaussian)
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(self, unit_vecs: np.ndarray) -> BinaryCodes:
        residuals = unit_vecs - self.centre
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        sq_norms = (rotated * rotated).sum(axis=1)
        scale = sq_norms / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        error = np.sqrt(np.maximum(n_bits * scale * scale - sq_norms, 0)) / sqrt(
            n_bits - 1
        )
        return BinaryCodes(
            _pack_bits(rotated > 0), scale, residuals @ self.centre, error
        )

    def estimate(
        self, queries: np.ndarray, codes: BinaryCodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate inner products of unit queries (rows) with codes (columns), and bound their standard deviations."""
        rotated = (queries - self.centre) @ self.rotation
        row_min = rotated.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1),
            np.finfo(float).tiny,
        )
        levels = np.rint((rotated - row_min) / step).astype(np.int64)

        masked_sums = np.zeros((len(queries), len(codes.words)), np.int32)
        for bit_plane in range(_QUERY_BITS):
            for query_word, code_word in zip(
                _pack_bits(levels >> bit_plane & 1).T, codes.words.T, strict=True
            ):
                masked_sums += (
                    np.bitwise_count(query_word[:, None] & code_word).astype(np.int32)
                    << bit_plane
                )
        sign_sums = (
            2 * np.bitwise_count(codes.words).sum(axis=1, dtype=np.int64)
            - rotated.shape[1]
        )
        products = (
            step * (2 * masked_sums - levels.sum(axis=1, keepdims=True))
            + row_min * sign_sums
        )
        estimates = (
            codes.scale * products + codes.offset + (queries @ self.centre)[:, None]
        )
        return estimates, np.outer(np.linalg.norm(rotated, axis=1), codes.error)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
