"""Page-to-page conversion along a page path.

A flow is a pair of consecutive pages in the path. Its rate is the number of moves from its source
page directly to its target page, divided by the number of actions on its source page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import format_path, percent_text
from shoptrail.operators.moves import (
    count_page_moves,
    build_page_moves,
    with_page_count,
)
from shoptrail.operators.page_path import PagePath
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranking import top_per_group

FLOW_COUNTS_SCHEMA = "page_id BIGINT, flow STRING, flow_count BIGINT, page_count BIGINT"
RATES_SCHEMA = (
    "flow STRING, flow_count BIGINT, page_count BIGINT, rate DOUBLE, rate_text STRING"
)


def starts_flow(path: PagePath) -> Column:
    """Return whether ``page_id`` is the source page of a flow in the path."""
    return F.col("page_id").isin(list(path.next_pages))


def get_expected_next_pages(path: PagePath) -> Column:
    """Return the pages that directly follow ``page_id`` in the path, or null if it starts no flow."""
    map_args = [F.lit(part) for entry in path.next_pages.items() for part in entry]
    return F.create_map(*map_args).cast("map<bigint, array<bigint>>")[F.col("page_id")]


def sum_flow_counts(weight: Column | int = 1) -> list[Column]:
    """Return aggregates that sum the counts from :func:`count_flows`, multiplied by ``weight``."""
    return [
        F.sum(F.col(name) * weight).alias(name) for name in ("flow_count", "page_count")
    ]


def count_flows(moves: DataFrame, path: PagePath, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``flow_count`` and ``page_count`` for every flow whose source page is in ``moves``.

    Flows with no matching move are kept with a count of 0, so stored counts can be updated later.
    """
    follows_flow = F.col("next_page_id") == F.col("expected")
    return (
        moves.withColumn("expected", F.explode(get_expected_next_pages(path)))
        .groupBy(*by, "page_id", "expected")
        .agg(
            F.count_if(follows_flow).alias("flow_count"),
            F.count("*").alias("page_count"),
        )
        .withColumn("flow", format_path(F.col("page_id"), F.col("expected")))
        .select(*by, "page_id", "flow", "flow_count", "page_count")
    )


def compute_flow_rates(counts: DataFrame) -> DataFrame:
    """Return the flows from :func:`count_flows` that have a nonzero count, with their ``rate``."""
    observed_flows = counts.filter(F.col("flow_count") > 0).drop("page_id")
    return observed_flows.withColumn("rate", F.col("flow_count") / F.col("page_count"))


def compute_formatted_flow_rates(counts: DataFrame) -> DataFrame:
    """Apply :func:`compute_flow_rates` and add ``rate_text``, the rate as a percentage."""
    return compute_flow_rates(counts).withColumn(
        "rate_text", percent_text(F.col("rate"))
    )


def compute_conversion_rates(actions: DataFrame, path: PagePath) -> DataFrame:
    """Compute the conversion rate of every observed flow in the path."""
    return compute_formatted_flow_rates(count_flows(build_page_moves(actions), path))


def count_path_page_views(actions: DataFrame, path: PagePath) -> DataFrame:
    """Count the actions on each flow's source page. These rate denominators need no sort."""
    return (
        actions.filter(starts_flow(path))
        .groupBy("page_id")
        .agg(F.count("*").alias("page_count"))
    )


def extract_saved_path_flows(page_paths: DataFrame) -> DataFrame:
    """Return the distinct pairs of consecutive entries in every saved path, as strings."""
    entries = F.split("page_list", ",")
    num_pairs = F.size(entries) - 1
    adjacent_pairs = F.arrays_zip(
        F.slice(entries, 1, num_pairs), F.slice(entries, 2, num_pairs)
    )
    flows = page_paths.select(
        "path_id", F.inline(adjacent_pairs).alias("entry", "next_entry")
    )
    return flows.distinct()


def compute_saved_path_conversion(
    actions: DataFrame, page_paths: DataFrame
) -> DataFrame:
    """Compute conversion rates for every saved path, sorting the sessions only once."""
    move_counts = with_page_count(count_page_moves(actions), "move_count").select(
        F.col("page_id").cast("string").alias("entry"),
        F.col("next_page_id").cast("string").alias("next_entry"),
        F.col("move_count").alias("flow_count"),
        "page_count",
    )
    flow = format_path(F.col("entry"), F.col("next_entry")).alias("flow")
    flow_counts = skew_join(
        extract_saved_path_flows(page_paths), move_counts, ["entry", "next_entry"]
    )
    return compute_formatted_flow_rates(
        flow_counts.select("path_id", flow, "flow_count", "page_count")
    )


def get_top_dropoff_destinations(
    actions: DataFrame, path: PagePath, n: int = 5
) -> DataFrame:
    """Return the top ``n`` destinations of visitors who leave the path, per source page."""
    stays_on_path = F.array_contains(
        get_expected_next_pages(path), F.col("next_page_id")
    )
    total_dropoffs = F.sum("move_count").over(Window.partitionBy("page_id"))
    dropoffs = (
        count_page_moves(actions)
        .filter(starts_flow(path) & ~stays_on_path.eqNullSafe(True))
        .select(
            "page_id",
            F.coalesce(F.col("next_page_id").cast("string"), F.lit("exit")).alias(
                "destination"
            ),
            F.col("move_count").alias("dropoff_count"),
            (F.col("move_count") / total_dropoffs).alias("dropoff_share"),
        )
    )
    return top_per_group(
        dropoffs, ["page_id"], [F.desc("dropoff_count"), "destination"], n
    )
