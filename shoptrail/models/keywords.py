"""Predict the clicked category from a search keyword, including unseen spellings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_search
from shoptrail.functions.times import is_valid_time
from shoptrail.models.holdout import Cutoff
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import as_of_join
from shoptrail.plans.ranking import argmax
from shoptrail.storage.scratch import materialize

_WORD = r"([\p{L}\p{M}\p{N}]+)"
_FRAGMENT = "(?=(.{5}))"

# A word has many character n-grams, so each gets a low weight. They are the fallback when all
# words are out of vocabulary.
_FRAGMENT_VOTE = 0.1

# A phrase gains one vote per this many sessions, so frequent phrases outweigh their words.
_SESSIONS_PER_PHRASE_VOTE = 20

# Smoothing term added to a feature's session count to lower the confidence of rare features.
_DOUBT = 2


def build_keyword_examples(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Count searches and distinct sessions by keyword and the category of the next click.

    ``past`` indicates whether the click occurred before the cutoff.
    """
    join_columns = ["session_id", "action_time"]
    searches = actions.filter(is_search() & is_valid_time()).select(
        *join_columns, "search_keyword"
    )
    clicks = actions.filter(is_click() & is_valid_time()).select(
        *join_columns, "click_category_id"
    )
    return (
        as_of_join(searches, clicks, ["session_id"], forward=True, strict=True)
        .filter(F.col("match").isNotNull())
        .groupBy(
            "search_keyword",
            "match.click_category_id",
            cutoff.follows("match.action_time"),
        )
        .agg(F.count("*"), F.count_distinct("session_id"))
        .toDF("search_keyword", "category_id", "past", "examples", "sessions")
    )


def _explode_keyword_features(keywords: DataFrame) -> DataFrame:
    """Explode keywords into one row per feature: the full phrase, words and character 5-grams."""

    def build_features(tokens: Column, kind: str) -> Column:
        return F.transform(
            F.array_distinct(tokens),
            lambda token: F.struct(token.alias("clue"), F.lit(kind).alias("kind")),
        )

    words = F.regexp_extract_all(F.lower("search_keyword"), F.lit(_WORD))
    phrase = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    features = F.concat(
        build_features(F.array(phrase), "phrase"),
        build_features(F.col("words"), "word"),
        build_features(F.regexp_extract_all(phrase, F.lit(_FRAGMENT)), "fragment"),
    )
    return keywords.withColumn("words", words).select(
        *keywords.columns, F.inline(features)
    )


@dataclass(frozen=True)
class KeywordModel:
    """Classifier where each feature casts a confidence-weighted vote for its top category."""

    rules: DataFrame
    commonest_category: int | None

    @classmethod
    def fit(cls, examples: DataFrame) -> KeywordModel:
        """Fit on :func:`build_keyword_examples`, counting sessions so crawlers cannot dominate."""
        count = F.col("sessions")
        totals = examples.groupBy("category_id").agg(F.sum(count).alias("sessions"))
        majority_class, prior = totals.select(
            argmax("category_id", count), F.max(count) / F.sum(count)
        ).first()

        # The overall majority class gets a fractional pseudo-count to break ties.
        majority_count = F.sum(
            F.when(F.col("category_id") == majority_class, count).otherwise(0)
        )
        majority_score = majority_count + (prior or 0.0)
        override_class = F.when(
            F.max(count) > majority_score, argmax("category_id", count)
        )
        confidence = F.greatest(F.max(count), majority_score) / (F.sum(count) + _DOUBT)
        base_weight = (
            F.when(
                F.col("kind") == "phrase", 1 + F.sum(count) / _SESSIONS_PER_PHRASE_VOTE
            )
            .when(F.col("kind") == "fragment", _FRAGMENT_VOTE)
            .otherwise(1)
        )
        # Decimal sums are order-independent, which keeps near-ties deterministic across runs.
        weight = (base_weight * confidence**2).cast("decimal(18,7)")
        rules = (
            _explode_keyword_features(examples)
            .groupBy("clue", "kind", "category_id")
            .agg(F.sum(count).alias("sessions"))
            .groupBy("clue", "kind")
            .agg(
                override_class.otherwise(majority_class).alias("choice"),
                weight.alias("strength"),
            )
        )
        return cls(rules, majority_class)

    def predict(self, searches: DataFrame) -> DataFrame:
        """Add ``predicted_category_id``, based only on ``search_keyword``."""
        features = _explode_keyword_features(
            searches.select("search_keyword").distinct()
        )
        top_categories = (
            skew_join(features, self.rules, ["clue", "kind"])
            .groupBy("search_keyword", "choice")
            .agg(F.sum("strength").alias("votes"))
            .groupBy("search_keyword")
            .agg(argmax("choice", F.col("votes")).alias("choice"))
        )
        prediction = F.coalesce("choice", F.lit(self.commonest_category))
        return skew_join(searches, top_categories, ["search_keyword"], "left").select(
            *searches.columns, prediction.alias("predicted_category_id")
        )


def backtest(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Train on searches clicked before the cutoff and count correct predictions on the rest."""
    examples = materialize(build_keyword_examples(actions, cutoff))
    predictions = KeywordModel.fit(examples.filter("past")).predict(
        examples.filter(~F.col("past"))
    )
    is_hit = F.col("category_id") == F.col("predicted_category_id")
    return predictions.groupBy("search_keyword").agg(
        F.sum("examples").alias("example_count"),
        F.min("predicted_category_id").alias("predicted_category_id"),
        F.sum(F.when(is_hit, F.col("examples")).otherwise(0)).alias("hit_count"),
    )
