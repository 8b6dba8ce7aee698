"""Time-based train/test split for evaluating models on held-out days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, is_valid_time


@dataclass(frozen=True)
class Cutoff:
    """Split point at the start of ``day``. Earlier data is for training, the rest for testing."""

    day: date

    @classmethod
    def parse(cls, text: str) -> Cutoff:
        """Parse an ISO date such as ``2025-06-09``."""
        return cls(date.fromisoformat(text))

    @property
    def day_number(self) -> int:
        """Days from 1970-01-01 to the cutoff."""
        return (self.day - date(1970, 1, 1)).days

    @property
    def second(self) -> int:
        """Seconds from 1970-01-01 00:00:00 to the cutoff."""
        return self.day_number * DAY

    def follows(self, time_col: str = "action_time") -> Column:
        """Return whether ``time_col`` is before the cutoff. Assumes a valid timestamp."""
        return F.col(time_col) < str(datetime.combine(self.day, datetime.min.time()))

    def before(self, actions: DataFrame) -> DataFrame:
        """Return actions with a valid timestamp before the cutoff."""
        return actions.filter(self.follows() & is_valid_time())

    def after(self, actions: DataFrame) -> DataFrame:
        """Return actions with a valid timestamp at or after the cutoff."""
        return actions.filter(~self.follows() & is_valid_time())
