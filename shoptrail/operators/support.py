"""Minimum support threshold for frequent pattern mining."""

import math
from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class MinSupport:
    """Minimum support as a fraction of baskets or sessions (``share``) and a count (``at_least``).

    A pattern must meet both thresholds to be frequent.
    """

    share: float
    at_least: int = 5

    def min_count(self, total: int) -> int:
        # Use exact arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
        return max(self.at_least, math.ceil(Fraction(str(self.share)) * total))
