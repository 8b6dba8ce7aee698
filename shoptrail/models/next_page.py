"""Predict a visitor's next page from the last two pages visited."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import is_valid_time
from shoptrail.models.holdout import Cutoff
from shoptrail.operators.moves import SESSION_KEY, SESSION_ORDER
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import with_lead_values
from shoptrail.plans.ranking import argmax
from shoptrail.storage.scratch import materialize

_CONTEXT = ["previous_page_id", "page_id"]

# Observations a two-page context needs to carry the same weight as the first-order prior.
_PRIOR_CASES = 30


def page_cases(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Count page trigrams as ``cases``; ``past`` flags those that end before the cutoff."""
    page_view = F.struct("page_id", cutoff.follows().alias("past"))
    with_leads = with_lead_values(
        actions, SESSION_KEY, SESSION_ORDER, page_view, 2, where=is_valid_time()
    )
    return (
        with_leads.filter(F.col("next_2").isNotNull())
        .groupBy("page_id", "next_1.page_id", "next_2.page_id", "next_2.past")
        .count()
        .toDF(*_CONTEXT, "next_page_id", "past", "cases")
    )


@dataclass(frozen=True)
class NextPageModel:
    """A second-order Markov chain, smoothed with a first-order prior."""

    by_context: DataFrame
    by_page: DataFrame

    @classmethod
    def fit(cls, trigrams: DataFrame) -> NextPageModel:
        """Fit on the trigram counts from :func:`page_cases`."""
        probability = F.col("cases") / F.sum("cases").over(
            Window.partitionBy("page_id")
        )
        first_order = (
            trigrams.groupBy("page_id", "next_page_id")
            .agg(F.sum("cases").alias("cases"))
            .select(
                "page_id", "next_page_id", (_PRIOR_CASES * probability).alias("prior")
            )
        )
        smoothed_count = F.col("cases") + F.col("prior")
        by_context = (
            skew_join(trigrams, first_order, ["page_id", "next_page_id"])
            .groupBy(_CONTEXT)
            .agg(
                argmax("next_page_id", smoothed_count).alias("seen_next"),
                F.max(smoothed_count).alias("evidence"),
            )
        )
        by_page = first_order.groupBy("page_id").agg(
            argmax("next_page_id", F.col("prior")).alias("usual_next"),
            F.max("prior").alias("prior"),
        )
        return cls(by_context, by_page)

    def predict(self, contexts: DataFrame) -> DataFrame:
        """Add ``predicted_page_id``, falling back to the previous page for unseen pages."""
        second_order_page = F.when(
            F.col("evidence") >= F.col("prior"), F.col("seen_next")
        )
        prediction = F.coalesce(second_order_page, "usual_next", "previous_page_id")
        joined = contexts.join(self.by_context, _CONTEXT, "left")
        return skew_join(joined, self.by_page, ["page_id"], "left").select(
            *contexts.columns, prediction.alias("predicted_page_id")
        )


def backtest(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Train on trigrams that end before the cutoff and count correct predictions on the rest."""
    trigrams = materialize(page_cases(actions, cutoff))
    predictions = NextPageModel.fit(trigrams.filter("past")).predict(
        trigrams.filter(~F.col("past"))
    )
    hits = F.when(
        F.col("next_page_id") == F.col("predicted_page_id"), F.col("cases")
    ).otherwise(0)
    return predictions.groupBy(_CONTEXT).agg(
        F.sum("cases").alias("case_count"),
        F.min("predicted_page_id").alias("predicted_page_id"),
        F.sum(hits).alias("hit_count"),
    )
