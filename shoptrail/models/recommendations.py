"""Personalized product recommendations.

This is a mixture model: a user picks a category by affinity, then a product by its popularity
within that category. Affinity comes from the user's history, smoothed with a global prior.
Popularity counts distinct users rather than clicks, so a bot cannot inflate it with repeat clicks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import MISSING_ID, is_product_click
from shoptrail.models.holdout import Cutoff
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranges import explode_range
from shoptrail.plans.ranking import RANK, argmax, top_per_group, with_rank
from shoptrail.storage.scratch import materialize

# Sentinel ``shelf`` for the global ranking. Each product is ranked globally and in its category.
_WHOLE_SHOP = MISSING_ID

# Weight of the global prior, expressed as a number of products in a user's history.
_PRIOR_PRODUCTS = 5


def _get_product_clicks(actions: DataFrame) -> DataFrame:
    product = F.col("click_product_id").alias("product_id")
    return actions.filter(is_product_click()).select(
        "user_id", product, "click_category_id"
    )


@dataclass(frozen=True)
class Recommender:
    """Model of user-product interactions (``seen``) and popularity rankings (``shelves``)."""

    seen: DataFrame
    shelves: DataFrame

    @classmethod
    def fit(cls, actions: DataFrame) -> Recommender:
        """Fit on the product clicks in ``actions``."""
        interactions = materialize(
            _get_product_clicks(actions)
            .groupBy("user_id", "product_id")
            .agg(F.min("click_category_id").alias("category_id"))
        )
        products = (
            interactions.groupBy("product_id", "category_id")
            .count()
            .groupBy("product_id")
            .agg(
                argmax("category_id", F.col("count")).alias("shelf"),
                F.sum("count").alias("users"),
            )
            .withColumn("shelf", F.explode(F.array("shelf", F.lit(_WHOLE_SHOP))))
        )
        ranked = with_rank(products, ["shelf"], [F.desc("users"), "product_id"])
        totals = ranked.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
        return cls(interactions, materialize(skew_join(ranked, totals, ["shelf"])))

    def recommend(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` unseen products by ``score`` for each known user.

        Scores decrease with rank, so candidates only need to cover the top ``n`` unseen products
        globally and in each of the user's categories. This avoids scoring the full catalog.
        """
        is_category = F.col("shelf") != _WHOLE_SHOP
        smoothed_total = (
            F.max("taken").over(Window.partitionBy("user_id")) + _PRIOR_PRODUCTS
        )
        global_count = self.shelves.select(F.max("shelf_users")).scalar()
        affinity = F.when(is_category, F.col("taken") / F.col("shelf_users")).otherwise(
            0.0
        )
        preferences = materialize(
            skew_join(self.seen, self.shelves, ["product_id"])
            .groupBy("user_id", "shelf", "shelf_users")
            .agg(F.count("*").alias("taken"))
            .withColumn(
                "per_user", (affinity + _PRIOR_PRODUCTS / global_count) / smoothed_total
            )
            .drop("shelf_users")
        )
        candidate_ranks = explode_range(
            preferences, RANK, F.lit(1).cast("bigint"), F.col("taken") + n
        )
        candidates = (
            skew_join(candidate_ranks, self.shelves, ["shelf", RANK])
            .groupBy("user_id", "product_id")
            .agg(F.max(F.col("per_user") * F.col("users")).alias("score"))
            .join(self.seen, ["user_id", "product_id"], "anti")
        )
        return top_per_group(
            candidates, ["user_id"], [F.desc("score"), "product_id"], n
        )


def backtest(actions: DataFrame, cutoff: Cutoff, n: int = 10) -> DataFrame:
    """Recommend from clicks before the cutoff; ``hit`` flags products the user clicked later."""
    join_keys = ["user_id", "product_id"]
    test_clicks = (
        _get_product_clicks(cutoff.after(actions))
        .select(*join_keys, F.lit(True).alias("hit"))
        .distinct()
    )
    return (
        Recommender.fit(cutoff.before(actions))
        .recommend(n)
        .join(test_clicks, join_keys, "left")
        .select(
            "user_id",
            RANK,
            "product_id",
            "score",
            F.col("hit").isNotNull().alias("hit"),
        )
    )
