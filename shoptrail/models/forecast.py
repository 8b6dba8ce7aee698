"""Forecast daily clicks per category for the next week.

A forecast is the category's baseline level times the site-wide day-of-week seasonality. The level
is the weighted trimean of its deseasonalized daily clicks, which is robust to short promotions.
Recent days are weighted more heavily.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import day_number, format_day
from shoptrail.models.holdout import Cutoff
from shoptrail.operators.categories import count_daily_clicks
from shoptrail.storage.scratch import materialize

_WEEK_DAYS = 7

# Weight of the most recent day. Weights are integers with a minimum of 1.
_FULL_WEIGHT = 2**20


def _get_weekday_value(values: list[float]) -> Column:
    return F.lit(values)[F.pmod("day", F.lit(_WEEK_DAYS))]


def _fill_missing_days(
    categories: DataFrame, weights: dict[int, int], clicks: DataFrame
) -> DataFrame:
    """Return a row per category and day, with its ``weight`` and zero-filled ``click_count``."""
    day_weights = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    grid = categories.select("*", F.explode(day_weights).alias("day", "weight"))
    return grid.join(clicks, ["category_id", "day"], "left").fillna(0, ["click_count"])


@dataclass(frozen=True)
class ClickForecast:
    """Seasonal model of median site-wide clicks per weekday and each category's ``share``."""

    weekday_clicks: list[float]
    shares: DataFrame

    @classmethod
    def fit(
        cls, clicks: DataFrame, cutoff_day: int, half_life: float = 28
    ) -> ClickForecast:
        """Fit on the ``click_count`` per category and epoch ``day`` before ``cutoff_day``.

        Weights decay exponentially from the most recent day, halving every ``half_life`` days.
        """
        history = clicks.filter(F.col("day") < cutoff_day)
        # Days with no clicks in any category are outages, so they are excluded, not zero-filled.
        totals = dict(history.groupBy("day").agg(F.sum("click_count")).collect()) or {
            cutoff_day - 1: 1
        }
        latest_day = max(totals)
        weights = {
            day: max(1, round(_FULL_WEIGHT * 0.5 ** ((latest_day - day) / half_life)))
            for day in totals
        }

        def compute_weighted_median(days: list[int]) -> float:
            counts = [totals[day] for day in days]
            day_weights = [weights[day] for day in days]
            return float(
                np.quantile(counts, 0.5, weights=day_weights, method="inverted_cdf")
            )

        weekday_clicks = [
            compute_weighted_median(
                [day for day in totals if day % _WEEK_DAYS == weekday] or list(totals)
            )
            for weekday in range(_WEEK_DAYS)
        ]
        share = F.col("click_count") / _get_weekday_value(weekday_clicks)
        quartiles = F.percentile(share, [0.25, 0.5, 0.75], F.col("weight"))
        shares = (
            _fill_missing_days(
                history.select("category_id").distinct(), weights, history
            )
            .groupBy("category_id")
            .agg(((quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4).alias("share"))
        )
        return cls(weekday_clicks, shares)

    def predict(self, days: list[int]) -> DataFrame:
        """Return the ``forecast`` for each known category on the given epoch days."""
        forecast = F.col("share") * _get_weekday_value(self.weekday_clicks)
        return self.shares.withColumn("day", F.explode(F.lit(days))).select(
            "category_id", "day", forecast.alias("forecast")
        )


def backtest(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return forecast, actual and prior-week clicks for the week starting at the cutoff."""
    cutoff_day = cutoff.day_number
    join_keys = ["category_id", "day"]
    clicks = materialize(
        count_daily_clicks(actions).withColumn("day", day_number("day"))
    )
    lagged_clicks = clicks.withColumn("day", F.col("day") + _WEEK_DAYS)
    return (
        ClickForecast.fit(clicks, cutoff_day)
        .predict(list(range(cutoff_day, cutoff_day + _WEEK_DAYS)))
        .join(clicks.toDF(*join_keys, "actual_clicks"), join_keys, "left")
        .join(lagged_clicks.toDF(*join_keys, "last_week_clicks"), join_keys, "left")
        .fillna(0, ["actual_clicks", "last_week_clicks"])
        .withColumn("day", format_day(F.col("day")))
    )
