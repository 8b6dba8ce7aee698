"""Streaming top-N leaderboards.

Counts are kept in Spark's state store, and each micro-batch emits those that changed. Counts only
increase, so every top-N entry was either in the previous top N or has just been updated.
Refreshing a leaderboard therefore never needs the rest of the state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import CLICK, count_by_action_type, is_click
from shoptrail.functions.times import is_valid_time
from shoptrail.operators.categories import (
    TOP_CATEGORIES_SCHEMA,
    category_counts,
    explode_category_events,
    filter_clicked_categories,
    get_popularity_sort_order,
)
from shoptrail.operators.top_sessions import TOP_SESSIONS_SCHEMA, session_rank_order
from shoptrail.plans.ranking import RANK, top, top_per_group
from shoptrail.storage.tables import VersionedTable
from shoptrail.streaming.job import StreamJob


def _merge_candidates(
    leaderboard: VersionedTable,
    updates: DataFrame,
    key_cols: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Merge the previous leaderboard with ``updates``, keeping the latest counts per key."""
    count_cols = [name for name in updates.columns if name not in key_cols]
    combined = leaderboard.latest(before=batch_id).drop(RANK).unionByName(updates)
    return combined.groupBy(*key_cols).agg(
        *[F.max(name).alias(name) for name in count_cols]
    )


class CategoryLeaderboard(StreamJob):
    """Maintains the top ``n`` categories by cumulative popularity."""

    def __init__(self, spark: SparkSession, location: str, n: int = 10):
        super().__init__(spark, location, n=n)
        self._n = n
        self._board = VersionedTable(spark, f"{location}/board", TOP_CATEGORIES_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        return category_counts(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = _merge_candidates(self._board, batch_df, ["category_id"], batch_id)
        self._board.publish(
            batch_id, top(candidates, get_popularity_sort_order(), self._n)
        )

    def result(self) -> DataFrame:
        return self._board.latest()


class SessionLeaderboard(StreamJob):
    """Maintains the top ``n`` sessions by clicks in each of the top ``n`` clicked categories.

    Top sessions are tracked for every category, so a category that enters the top ``n`` later
    still reflects its earlier activity.
    """

    def __init__(self, spark: SparkSession, location: str, n: int = 10):
        super().__init__(spark, location, n=n)
        self._n = n
        self._hot = VersionedTable(
            spark, f"{location}/categories", TOP_CATEGORIES_SCHEMA
        )
        self._leaders = VersionedTable(
            spark, f"{location}/leaders", TOP_SESSIONS_SCHEMA
        )
        self._board = VersionedTable(spark, f"{location}/board", TOP_SESSIONS_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Count per category and clicking session; rows with a null session are category totals."""
        click_session = F.when(F.col("action") == CLICK, F.col("session_id"))
        return (
            explode_category_events(stream, ["session_id"])
            .withColumn(
                "session_id",
                F.explode(F.array_distinct(F.array(F.lit(None), click_session))),
            )
            .groupBy("category_id", "session_id")
            .agg(*count_by_action_type(F.col("action")))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.col("session_id").isNull()
        numeric_id = F.col("category_id").try_cast("bigint").alias("category_id")

        totals = filter_clicked_categories(batch_df.filter(is_total).drop("session_id"))
        categories = _merge_candidates(self._hot, totals, ["category_id"], batch_id)
        self._hot.publish(
            batch_id, top(categories, get_popularity_sort_order(), self._n)
        )

        clicks = batch_df.filter(~is_total).select(
            numeric_id, "session_id", F.col("click_count").alias("cnt")
        )
        sessions = _merge_candidates(
            self._leaders, clicks, ["category_id", "session_id"], batch_id
        )
        self._leaders.publish(
            batch_id,
            top_per_group(sessions, ["category_id"], session_rank_order(), self._n),
        )

        top_ids = self._hot.latest().select(numeric_id)
        self._board.publish(
            batch_id, self._leaders.latest().join(top_ids, "category_id", "semi")
        )

    def result(self) -> DataFrame:
        return self._board.latest()


class SlidingCategoryLeaderboard(StreamJob):
    """Maintains the top ``n`` categories by clicks per ``length`` window, sliding by ``slide``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        n: int = 3,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, location, n=n, length=length, slide=slide)
        self._n = n
        self._length = length
        self._slide = slide
        schema = f"window_start STRING, {RANK} BIGINT, category_id BIGINT, click_count BIGINT"
        self._board = VersionedTable(spark, f"{location}/board", schema)

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_click() & is_valid_time())
            .withColumn("time", F.col("action_time").try_cast("timestamp_ntz"))
            .groupBy(F.window("time", self._length, self._slide), "click_category_id")
            .count()
            .select(F.col("window.start").cast("string"), "click_category_id", "count")
            .toDF("window_start", "category_id", "click_count")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = _merge_candidates(
            self._board, batch_df, ["window_start", "category_id"], batch_id
        )
        order_by = [F.desc("click_count"), "category_id"]
        self._board.publish(
            batch_id, top_per_group(candidates, ["window_start"], order_by, self._n)
        )

    def result(self) -> DataFrame:
        return self._board.latest()
