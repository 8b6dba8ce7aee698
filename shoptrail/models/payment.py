"""Predict whether a session converts to a payment from its first minute of activity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_order, is_payment, is_search
from shoptrail.functions.times import MINUTE, epoch_seconds, is_valid_time
from shoptrail.models.holdout import Cutoff
from shoptrail.models.logistic import LogisticModel
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

# Categorical features with too many values to one-hot encode; target-encoded by payment rate.
_TRAITS = ("user", "entry_page", "latest_page")
_COUNTS = ("actions", "clicks", "searches", "orders")

# Sessions a feature value needs before its own payment rate outweighs the global rate.
_PRIOR_SESSIONS = 15


def session_openings(
    actions: DataFrame, cutoff: Cutoff, length: int = MINUTE
) -> DataFrame:
    """Build features from each session's first ``length`` seconds, with a ``paid`` label.

    Sessions that pay within this observation window are excluded. For sessions that start before
    the cutoff, actions at or after the cutoff are ignored to prevent data leakage.
    """
    event_time = F.col("second")
    events = actions.filter(is_valid_time()).select(
        "session_id",
        "user_id",
        "page_id",
        epoch_seconds().alias("second"),
        F.lit(True).alias("actions"),
        is_click().alias("clicks"),
        is_search().alias("searches"),
        is_order().alias("orders"),
        is_payment().alias("payment"),
    )
    session_starts = events.groupBy("session_id").agg(F.min(event_time).alias("start"))
    in_window = event_time <= F.col("start") + length
    page_view = F.struct(event_time, "page_id")
    return (
        skew_join(events, session_starts, ["session_id"])
        .filter(in_window | F.col("payment"))
        .filter((event_time < cutoff.second) == (F.col("start") < cutoff.second))
        .groupBy("session_id", "start")
        .agg(
            F.min(F.when(in_window, F.col("user_id"))).alias("user"),
            F.min(page_view)["page_id"].alias("entry_page"),
            F.max(F.when(in_window, page_view))["page_id"].alias("latest_page"),
            *[
                F.log1p(F.count_if(in_window & F.col(name))).alias(name)
                for name in _COUNTS
            ],
            F.bool_or("payment").alias("paid"),
            F.bool_or(in_window & F.col("payment")).alias("paid_at_once"),
        )
        .filter(~F.col("paid_at_once"))
        .drop("paid_at_once")
    )


@dataclass(frozen=True)
class PaymentModel:
    """Logistic regression on early-session counts and target-encoded categorical features."""

    records: DataFrame
    shop_rate: float
    regression: LogisticModel

    @classmethod
    def fit(cls, sessions: DataFrame) -> PaymentModel:
        """Fit on the output of :func:`session_openings`."""
        target_stats = (
            sessions.unpivot("paid", _TRAITS, "trait", "value")
            .groupBy("trait", "value")
            .agg(F.count("*").alias("seen"), F.count_if("paid").alias("payers"))
        )
        positives, total = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("payers", "seen")
        )
        target_stats, global_rate = materialize_with_aggregate(
            target_stats, (positives + 1) / (total + 2)
        )
        examples = _target_encode(sessions, target_stats, global_rate, recorded=True)
        return cls(
            target_stats,
            global_rate,
            LogisticModel.fit(examples, _TRAITS + _COUNTS, "paid"),
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Return each session's predicted payment probability as ``score``."""
        examples = _target_encode(
            sessions, self.records, self.shop_rate, recorded=False
        )
        return examples.select(
            "session_id", "paid", self.regression.probability().alias("score")
        )


def _target_encode(
    sessions: DataFrame, target_stats: DataFrame, global_rate: float, recorded: bool
) -> DataFrame:
    """Replace each categorical value with its smoothed log odds of payment.

    Set ``recorded`` when the sessions are included in ``target_stats``. This applies leave-one-out
    encoding to prevent target leakage.
    """
    own_count, own_label = (1, F.col("paid").cast("int")) if recorded else (0, 0)
    positives = (
        F.coalesce(F.col("payers") - own_label, F.lit(0))
        + _PRIOR_SESSIONS * global_rate
    )
    total = F.coalesce(F.col("seen") - own_count, F.lit(0)) + _PRIOR_SESSIONS
    for feature in _TRAITS:
        feature_stats = target_stats.filter(F.col("trait") == feature).select(
            F.col("value").alias(feature), "seen", "payers"
        )
        joined = skew_join(sessions, feature_stats, [feature], "left")
        sessions = joined.withColumn(
            feature, F.log(positives / (total - positives))
        ).drop("seen", "payers")
    return sessions


def backtest(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Train on sessions that start before the cutoff and score the rest."""
    sessions = materialize(session_openings(actions, cutoff))
    is_train = F.col("start") < cutoff.second
    return PaymentModel.fit(sessions.filter(is_train)).score(sessions.filter(~is_train))
