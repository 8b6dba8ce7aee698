"""Graph algorithms as iterative joins. Each iteration's checkpoint replaces the previous one."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import IterationState


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor`` reachable through ``parent`` edges.

    A parent that is not itself a node ends the path, and cycles are handled safely. The maximum
    path length doubles with each iteration.
    """
    nodes = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    parents = edges.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")
    )
    paths = nodes.unionByName(parents.join(nodes, "ancestor", "semi"))
    state, max_distance = IterationState(), 1
    while True:
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        is_frontier = F.col("distance") == max_distance
        known_paths, frontier_size = state.keep_with(
            shortest_paths, F.count_if(is_frontier)
        )
        if not frontier_size:
            return known_paths.drop("distance")
        frontier = known_paths.filter(is_frontier).select(
            "node", F.col("ancestor").alias("via")
        )
        extensions = known_paths.select(
            F.col("node").alias("via"),
            "ancestor",
            (F.col("distance") + max_distance).alias("distance"),
        )
        paths = known_paths.unionByName(
            skew_join(frontier, extensions, ["via"]).drop("via")
        )
        max_distance *= 2


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a BFS along ``source`` to ``target`` edges from the ``node`` values in ``start_nodes``.

    Returns every reachable node, its ``depth``, and ``via``: its predecessor at the previous depth
    with the highest edge ``weight``.
    """
    null_node = F.lit(None).cast(edges.schema["source"].dataType)
    visited = start_nodes.select(
        "node", F.lit(0).alias("depth"), null_node.alias("via")
    )
    state = IterationState()
    for depth in count(1):
        frontier = visited.filter(F.col("depth") == depth - 1).select(
            F.col("node").alias("source")
        )
        neighbours = skew_join(edges, frontier, ["source"], "semi").select(
            F.col("target").alias("node"),
            F.lit(depth).alias("depth"),
            F.col("source").alias("via"),
            "weight",
        )
        best = F.min(F.struct("depth", -F.col("weight"), "via")).alias("best")
        paths = (
            visited.unionByName(neighbours, allowMissingColumns=True)
            .groupBy("node")
            .agg(best)
        )
        visited, num_new_nodes = state.keep_with(
            paths.select("node", "best.depth", "best.via"),
            F.count_if(F.col("depth") == depth),
        )
        if not num_new_nodes:
            return visited


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its connected component.

    ``node_pairs`` holds undirected edges in columns ``a`` and ``b``. Roots get no output row.
    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): the edge count never grows, and long paths shrink by a constant
    factor in each iteration.
    """
    edges = node_pairs.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    state = IterationState()
    edges, num_changed = state.keep_with(edges.distinct(), F.count("*"))
    while num_changed:
        edges, num_changed = state.keep_with(
            _small_star(_large_star(edges)), F.count_if("moved")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_neighbour = F.col("low") == F.col("lowest")
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(
            F.when(is_min_neighbour, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
