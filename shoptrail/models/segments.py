"""Segment users by their interest in the most clicked categories.

Uses k-means initialized from each user's top category, because MLlib's DataFrame API only supports
randomized initialization. Segments are deterministic, numbered by the rank of their initial
category, and never worse than the initial grouping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import MISSING_ID, is_click
from shoptrail.storage.scratch import materialize_with_aggregate

# K-means has converged when at most this fraction of users would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 200


def build_interest_profiles(
    actions: DataFrame, num_categories: int = 20
) -> tuple[DataFrame, list[str]]:
    """Return per-user ``click_count`` and top-category shares, plus the share column names."""
    clicks = actions.filter(is_click())
    category = F.col("click_category_id")
    top_categories = (
        clicks.groupBy(category)
        .count()
        .orderBy(F.desc("count"), category)
        .take(num_categories)
    )
    category_ids = [row.click_category_id for row in top_categories] or [MISSING_ID]
    shares = {
        f"share_{rank}": F.count_if(category == category_id) / F.count("*")
        for rank, category_id in enumerate(category_ids, start=1)
    }
    profiles = clicks.groupBy("user_id").agg(
        F.count("*").alias("click_count"),
        *[share.alias(name) for name, share in shares.items()],
    )
    return profiles, list(shares)


def _find_nearest_centroid(
    centroids: dict[int, list[float]], columns: list[str]
) -> Column:
    """Return the segment with the nearest centroid, breaking ties by lowest segment ID."""

    def build_distance_sql(segment: int) -> str:
        # The profile's squared norm is constant across centroids, so it is omitted.
        centroid = centroids[segment]
        cross_term = " + ".join(
            f"{name} * {2 * value!r}D" for name, value in zip(columns, centroid)
        )
        squared_norm = sum(value * value for value in centroid)
        return f"named_struct('distance', {squared_norm!r}D - ({cross_term}), 'segment', {segment})"

    distances = [F.expr(build_distance_sql(segment)) for segment in centroids]
    return F.array_min(F.array(*distances))["segment"] if distances else F.lit(0)


def _with_distance(
    assignments: DataFrame, centroids: dict[int, list[float]], columns: list[str]
) -> DataFrame:
    """Return each user's segment and squared distance to its centroid."""
    entries = [F.lit(item) for entry in centroids.items() for item in entry]
    centroid = F.create_map(*entries).cast("map<int, array<double>>")[F.col("segment")]
    distance = sum(
        (F.col(name) - F.col("centre")[i]) ** 2 for i, name in enumerate(columns)
    )
    return assignments.withColumn("centre", centroid).select(
        "user_id", "click_count", "segment", distance.alias("distance")
    )


def segment_users(
    actions: DataFrame, num_segments: int = 8, num_categories: int = 20
) -> DataFrame:
    """Return the ``segment`` and squared ``distance`` to its centroid for each user with clicks."""
    profiles, columns = build_interest_profiles(actions, num_categories)
    profiles, user_count = materialize_with_aggregate(profiles, F.count("*"))

    top_category_rank = F.array_position(
        F.array(*columns), F.array_max(F.array(*columns))
    )
    centroid = F.array(*map(F.avg, columns)).alias("centre")
    reassigned_count = F.count_if(F.col("nearest") != F.col("segment")).alias(
        "newcomers"
    )

    assignments = profiles.withColumn(
        "segment", F.least(top_category_rank, F.lit(num_segments)).cast("int") - 1
    )
    centroids = dict(assignments.groupBy("segment").agg(centroid).collect())
    for _ in range(_MAX_ITERATIONS):
        nearest = _find_nearest_centroid(centroids, columns)
        regrouped = assignments.withColumn("nearest", nearest).groupBy("nearest")
        clusters = regrouped.agg(centroid, reassigned_count).collect()
        if (
            sum(cluster.newcomers for cluster in clusters)
            <= _CONVERGENCE_TOLERANCE * user_count
        ):
            return _with_distance(assignments, centroids, columns)
        assignments = profiles.withColumn("segment", nearest)
        centroids = {cluster.nearest: cluster.centre for cluster in clusters}
    raise RuntimeError(f"the segments have not settled after {_MAX_ITERATIONS} sweeps")
