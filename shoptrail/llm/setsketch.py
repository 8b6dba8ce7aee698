"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element generates exponentially spaced points that are hashed to registers. A register
stores its minimum point in one byte, quantized to a power of ``BASE``. The sketch of a union is
the register-wise maximum. The register collision probability of two sets is at least their Jaccard
similarity, so the registers support both LSH banding and similarity estimation.
"""

import math

import numpy as np

from shoptrail.llm.arrays import GOLDEN_RATIO_64, mix_hash64

NUM_REGISTERS = 256

# With this base and rate, one-byte registers cover cardinalities from 1 to 10^12.
BASE = 1.15
_RATE = 20.0

# Points generated per batch. Filling every register takes about six points per register.
_NUM_POINTS = 8 * NUM_REGISTERS


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of 64-bit hashes. An empty set gives all zeros."""
    minima = np.full(NUM_REGISTERS, np.inf)
    steps = (
        GOLDEN_RATIO_64
        * np.arange(1, _NUM_POINTS // max(len(elements), 1) + 2, dtype=np.uint64)[
            :, None
        ]
    )
    states = elements
    last_points = np.zeros(len(elements))
    while len(states):
        bits = mix_hash64(states + steps).view(np.int64)
        uniform = (bits >> 12) * 2.0**-52 + (0.5 + 2.0**-53)
        points = last_points - np.log(uniform).cumsum(axis=0)
        np.minimum.at(minima, bits.ravel() & (NUM_REGISTERS - 1), points.ravel())
        # Once an element's points exceed the largest minimum, it cannot update any register.
        is_active = points[-1] < minima.max()
        states = states[is_active] + steps[-1]
        last_points = points[-1, is_active]
    levels = 1 - np.log(minima / (_RATE * NUM_REGISTERS)) / math.log(BASE)
    return levels.clip(0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(left, right)


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width with an acceptable false negative rate at ``threshold``."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = [
        w for w in widths if (1 - threshold**w) ** (NUM_REGISTERS // w) <= max_miss_rate
    ]
    if not valid_widths:
        raise ValueError(
            f"{NUM_REGISTERS} registers cannot find a similarity as low as {threshold}"
        )
    return max(valid_widths)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each sketch."""
    num_bands = NUM_REGISTERS // width
    keys = np.full(num_bands, GOLDEN_RATIO_64)
    for offset in range(width):
        keys = mix_hash64(keys + registers[:, offset : num_bands * width : width])
    return keys


class JaccardEstimator:
    """Estimates Jaccard similarity from pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._above = np.bitwise_count((left > right).view(np.uint64)).sum(
            axis=1, dtype=float
        )
        self._below = np.bitwise_count((left < right).view(np.uint64)).sum(
            axis=1, dtype=float
        )
        self._share = left_size / (left_size + right_size)
        self._highest = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the greater/less/equal register counts at ``similarity``."""

        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE)

        p_above = prob_greater(self._share, 1 - self._share)
        p_below = prob_greater(1 - self._share, self._share)
        equal_term = (NUM_REGISTERS - self._above - self._below) * np.log1p(
            -p_above - p_below
        )
        return (
            self._above * np.log(p_above) + self._below * np.log(p_below) + equal_term
        )

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood estimate to within 0.001. The log-likelihood is concave."""
        estimate = self._highest / 2
        step = self._highest / 4
        for _ in range(9):
            is_increasing = self.log_likelihood(estimate + 1e-6) > self.log_likelihood(
                estimate
            )
            estimate = estimate + np.where(is_increasing, step, -step)
            step = step / 2
        return estimate

    def may_reach(self, threshold: float, num_sigmas: float = 4.5) -> np.ndarray:
        """Return whether a likelihood-ratio test fails to reject similarity >= ``threshold``."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self._highest >= threshold) & (2 * log_ratio <= num_sigmas**2)
