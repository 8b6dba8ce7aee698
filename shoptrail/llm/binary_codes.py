"""Binary quantization of randomly rotated vectors, with inner product estimates and error bounds.

This follows Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error
Bound for Approximate Nearest Neighbor Search", 2024. A unit vector is randomly rotated and only
the signs of its components are kept. The cosine between the vector and its code is stored as a
correction factor: dividing by it makes the code's inner product with any query vector an unbiased
estimate of the true one. The query vector is quantized to four bits per component with stochastic
rounding, which adds no bias.
"""

import math
from typing import NamedTuple

import numpy as np

# Maximum absolute value of a quantized component.
_QUANTIZATION_LEVELS = 7


def get_code_bits(dimensions: int) -> int:
    """Return the code length in bits. Short vectors are padded to get tighter error bounds."""
    return max(128, 64 * math.ceil(dimensions / 64))


class QuantizedVectors(NamedTuple):
    """Packed sign bits, correction factor, packed 4-bit levels and step size for each vector."""

    signs: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    steps: np.ndarray


class VectorQuantizer:
    """Quantizer for unit vectors of a fixed dimension. The seed determines the random rotation."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(
            rng.standard_normal((get_code_bits(dimensions), dimensions))
        )
        self._rotation = (q * np.sign(r.diagonal())).T
        self._dither = rng.random(get_code_bits(dimensions))

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of ``unit_vectors``."""
        rotated = unit_vectors @ self._rotation
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        steps = np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS
        levels = (
            rotated / steps[:, None] + self._dither + _QUANTIZATION_LEVELS
        ).astype(np.uint8)
        packed = levels[:, 0::2] << 4 | levels[:, 1::2]
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), factors, packed, steps
        )


def estimates(left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
    """Return unbiased estimates of the pairwise cosine similarities of ``left`` and ``right``."""
    signs = np.unpackbits(left.signs, axis=1).astype(np.float32) * 2 - 1
    signs /= left.factors[:, None] * math.sqrt(signs.shape[1])
    nibbles = np.stack([right.levels >> 4, right.levels & 15], axis=2)
    dequantized = (
        nibbles.reshape(len(nibbles), -1).astype(np.float32) - _QUANTIZATION_LEVELS
    )
    dequantized *= right.steps[:, None]
    return signs @ dequantized.T


def compute_error_margins(
    left: QuantizedVectors, right: QuantizedVectors, threshold: float, sigmas: float
) -> np.ndarray:
    """Bound each pair's underestimation error, assuming its cosine is at least ``threshold``.

    The code's error affects only the component of the query vector orthogonal to the encoded
    vector, so the bound is tightest for the near duplicates that must not be missed.
    """
    code_bits = 8 * left.signs.shape[1]
    code_variance = (
        np.maximum(1 / left.factors**2 - 1, 0) * (1 - threshold**2) / (code_bits - 1)
    )
    rounding_variance = np.outer(0.25 / left.factors**2, right.steps**2)
    return sigmas * np.sqrt(code_variance[:, None] + rounding_variance)


def compute_num_hash_tables(
    code_bits: int, key_bits: int, cosine: float, max_miss_prob: float
) -> int:
    """Return the number of LSH tables needed to miss a pair with at most ``max_miss_prob``.

    Each table samples ``key_bits`` sign bits. For a pair with the given ``cosine``, each bit
    differs with probability angle / pi.
    """
    flip_prob = max(math.acos(cosine) / math.pi, 1e-9)
    distances = np.arange(code_bits + 1)
    log_binomials = np.array(
        [math.log(math.comb(code_bits, n)) for n in range(code_bits + 1)]
    )
    distance_probs = np.exp(
        log_binomials
        + distances * math.log(flip_prob)
        + (code_bits - distances) * math.log1p(-flip_prob)
    )
    draws = np.arange(key_bits)
    collision_probs = (
        ((code_bits - distances[:, None] - draws) / (code_bits - draws))
        .clip(0)
        .prod(axis=1)
    )
    for num_tables in range(1, 100_000):
        if distance_probs @ (1 - collision_probs) ** num_tables <= max_miss_prob:
            return num_tables
    raise ValueError(
        f"a cosine as low as {cosine} cannot be found with {key_bits} signs per key"
    )
