"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.active_users import ActiveUsersTable
from shoptrail.operators import sampling, sketches
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.sources.tables import read_actions
from shoptrail.storage.scratch import new_scratch_location


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that click each category."""
    return sketches.category_reach(read_actions(spark, data_dir))


def category_audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    return sketches.audience_overlap(read_actions(spark, data_dir))


def rolling_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate 1-, 7- and 28-day active users from the sketches alone."""
    table = ActiveUsersTable(spark, new_scratch_location(spark))
    table.add(read_actions(spark, data_dir), batch_no=0)
    return table.estimates()


def session_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quantiles for each landing page."""
    return sketches.duration_quantiles(read_actions(spark, data_dir))


def heavy_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter products (at least 0.1% of all clicks) with estimated counts."""
    return sketches.heavy_hitter_products(read_actions(spark, data_dir))


def page_conversion_sampled(
    spark: SparkSession, data_dir: str, path: PagePath = CHECKOUT_PATH
) -> DataFrame:
    """Estimate a path's conversion rates from a sample of about 10% of sessions."""
    return sampling.estimate_conversion_from_sample(read_actions(spark, data_dir), path)
