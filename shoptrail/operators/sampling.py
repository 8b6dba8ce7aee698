"""Fast approximate conversion rates using session-level sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.conversion import starts_flow
from shoptrail.operators.moves import MOVE_COLUMNS, SESSION_ORDER
from shoptrail.operators.page_path import PagePath
from shoptrail.operators.sketches import MERGE_GROUPS, top_k_sketch

# Heavy-hitter sessions may increase the sample size by up to this fraction.
_HEAVY_HITTER_SHARE = 0.2

_HASH_RANGE = 2**32

# This timestamp prefix buckets a session into ten-minute slots that are sorted independently.
_TIME_SLOT_PREFIX_LENGTH = len("yyyy-MM-dd HH:m")


def estimate_conversion_from_sample(
    actions: DataFrame,
    path: PagePath,
    fraction: float = 0.1,
    inverse_threshold: int = 1000,
) -> DataFrame:
    """Estimate the path's conversion rates from about ``fraction`` of the sessions.

    Sessions are sampled at scan time by id hash, so results are deterministic and only the sample
    is shuffled. A uniform sample has a large error whenever it misses, or includes and upweights, a
    session that dominates a page. Heavy hitters (at least ``1 / inverse_threshold`` of a page's
    actions) are therefore always included, largest first, while they add at most 20% to the sample.
    """
    if not path.flows:
        raise ValueError("the path has no flow to estimate")
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must lie in (0, 1]")
    page_counts, heavy_hitters = _get_page_counts_and_heavy_hitters(
        actions, path, inverse_threshold
    )
    flows = [
        (i, f"{src}->{dst}", page_counts.get(src, 0))
        for i, (src, dst) in enumerate(path.flows)
    ]

    session_hash = F.xxhash64("session_id")
    is_sampled = F.pmod(session_hash, F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    is_heavy_hitter = F.expr(
        f"xxhash64(session_id) IN ({', '.join(map(str, heavy_hitters)) or 'NULL'})"
    )
    # Aggregate to one stratum per heavy-hitter session, plus one for all other sampled sessions.
    slots = _count_flows_by_time_slot(
        actions.filter(is_sampled | is_heavy_hitter), path
    )
    strata = slots.groupBy(
        F.when(is_heavy_hitter, session_hash).alias("leader"), is_sampled.alias("drawn")
    ).agg(*[F.expr(f"sum({name}) AS {name}") for name in slots.columns[1:]])

    shares_sql = ", ".join(f"views_{i} / {max(total, 1)}" for i, _, total in flows)
    max_share = F.expr(f"if(leader IS NULL, 0, greatest(0, {shares_sql}))")
    rank_window = Window.orderBy(max_share.desc(), "leader")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_size = F.sum(F.col("sessions") * F.col("drawn").cast("int")).over(
        unbounded_window
    )
    within_quota = (
        F.row_number().over(rank_window) <= 1 + _HEAVY_HITTER_SHARE * sample_size
    )
    weight = F.when((max_share * inverse_threshold >= 1) & within_quota, 1.0).when(
        F.col("drawn"), 1 / fraction
    )

    estimates_sql = ", ".join(
        f"""struct('{flow}' AS flow, {total}L AS page_count,
                   coalesce(try_divide(sum(made_{i} * weight), sum(views_{i} * weight)), 0)
                       AS approx_rate,
                   coalesce(sum(sessions), 0) AS sampled_sessions)"""
        for i, flow, total in flows
    )
    sample = strata.withColumn("weight", weight).filter("weight IS NOT NULL")
    return sample.selectExpr(f"inline(array({estimates_sql}))").filter("page_count > 0")


def _get_page_counts_and_heavy_hitters(
    actions: DataFrame, path: PagePath, inverse_threshold: int
) -> tuple[dict[int, int], set[int]]:
    """Return exact action counts per page and the hashes of candidate heavy-hitter sessions.

    Candidates come from a frequent-items sketch, which returns at most ``2 * inverse_threshold``
    per page and never misses a session with at least ``1 / inverse_threshold`` of a page's actions.
    """
    sketch_size = 4 * inverse_threshold
    heavy_hitters = F.filter(
        top_k_sketch("estimate", "sketch", 2 * inverse_threshold),
        lambda entry: entry["count"] * inverse_threshold >= F.col("page_count"),
    )
    page_stats = (
        actions.filter(starts_flow(path))
        .withColumn("lot", F.xxhash64("session_id"))
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("page_id", "group")
        .agg(
            top_k_sketch("accumulate", "lot", sketch_size).alias("sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("page_id")
        .agg(
            top_k_sketch("combine", "sketch", sketch_size).alias("sketch"),
            F.sum("n").alias("page_count"),
        )
        .select("page_id", "page_count", heavy_hitters["item"])
        .collect()
    )
    return {page: count for page, count, _ in page_stats}, {
        h for *_, hashes in page_stats for h in hashes
    }


def _count_flows_by_time_slot(actions: DataFrame, path: PagePath) -> DataFrame:
    """Count each flow's page views (``views``) and conversions (``made``) per session and time slot.

    ``sessions`` is 1 for a session's last slot and 0 otherwise. A slot has a bounded number of
    distinct steps and reduces to one row per session, so even a crawler session is distributed
    across all tasks without a separate skew detection pass.
    """
    slot_window = Window.partitionBy("session_id", "slot").orderBy(*SESSION_ORDER)
    steps = (
        actions.groupBy(*MOVE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("slot", F.substring("action_time", 1, _TIME_SLOT_PREFIX_LENGTH))
        .withColumns(
            {
                "next": F.lead("page_id").over(slot_window),
                "no": F.row_number().over(slot_window),
            }
        )
    )
    agg_exprs = ["min_by(page_id, no) AS entry", "max_by(page_id, no) AS exit"]
    select_exprs = ["if(onward IS NULL, 1, 0) AS sessions"]
    for i, (src, dst) in enumerate(path.flows):
        self_transitions = "copies - 1" if src == dst else "0"
        agg_exprs.append(f"sum(if(page_id = {src}, copies, 0)) AS views_{i}")
        agg_exprs.append(
            f"sum(if(page_id = {src}, if(next = {dst}, 1, 0) + {self_transitions}, 0)) AS own_{i}"
        )
        select_exprs += [
            f"views_{i}",
            f"own_{i} + if(exit = {src} AND onward = {dst}, 1, 0) AS made_{i}",
        ]
    slots = steps.groupBy("session_id", "slot").agg(*map(F.expr, agg_exprs))
    next_entry_page = F.lead("entry").over(
        Window.partitionBy("session_id").orderBy("slot")
    )
    return slots.withColumn("onward", next_entry_page).selectExpr(
        "session_id", *select_exprs
    )
