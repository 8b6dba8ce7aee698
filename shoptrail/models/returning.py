"""Predict which existing users will return within a week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, day_number, epoch_seconds, is_valid_time
from shoptrail.models.holdout import Cutoff
from shoptrail.models.logistic import LogisticModel
from shoptrail.storage.scratch import materialize

HORIZON_DAYS = 7

_LOOKBACK_DAYS = (7, 14, 28)
_FEATURES = ("idle", "known_for", *[f"active_{days}d" for days in _LOOKBACK_DAYS])


def get_active_days(actions: DataFrame) -> DataFrame:
    """Return a row per user and active ``day``, with the last action time as ``last_second``."""
    return (
        actions.filter(is_valid_time())
        .groupBy("user_id", day_number().alias("day"))
        .agg(F.max(epoch_seconds()).alias("last_second"))
    )


def _build_user_snapshot(active_days: DataFrame, snapshot_day: int) -> DataFrame:
    """Build activity features and the ``returned`` label for users seen before ``snapshot_day``."""
    days_ago = snapshot_day - F.col("day")
    idle_seconds = snapshot_day * DAY - F.max(
        F.when(days_ago > 0, F.col("last_second"))
    )
    return (
        active_days.groupBy("user_id")
        .agg(
            idle_seconds.alias("idle_seconds"),
            F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            F.log1p(idle_seconds / DAY).alias("idle"),
            F.log1p(F.least(F.max(days_ago), F.lit(max(_LOOKBACK_DAYS)))).alias(
                "known_for"
            ),
            *[
                F.log1p(F.count_if(days_ago.between(1, n))).alias(f"active_{n}d")
                for n in _LOOKBACK_DAYS
            ],
        )
        .filter(F.col("idle_seconds").isNotNull())
    )


def fit(active_days: DataFrame, cutoff: Cutoff) -> LogisticModel:
    """Fit on the snapshot one week before the cutoff, the latest with fully observed labels."""
    examples = _build_user_snapshot(active_days, cutoff.day_number - HORIZON_DAYS)
    return LogisticModel.fit(examples, _FEATURES, "returned")


def score(model: LogisticModel, active_days: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Score each user seen before the cutoff by the probability of returning within a week."""
    return _build_user_snapshot(active_days, cutoff.day_number).select(
        "user_id", "idle_seconds", "returned", model.probability().alias("score")
    )


def backtest(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Train and score as of the cutoff, returning predictions with the actual outcomes."""
    active_days = materialize(get_active_days(actions))
    return score(fit(active_days, cutoff), active_days, cutoff)
