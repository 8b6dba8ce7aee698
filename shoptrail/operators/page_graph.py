"""The site as a directed graph, with pages as nodes and observed moves as edges."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.moves import count_page_moves
from shoptrail.plans.graphs import breadth_first_search
from shoptrail.plans.joins import skew_join
from shoptrail.plans.linear import BLOCK_SIZE, solve
from shoptrail.plans.ranking import RANK, with_rank
from shoptrail.storage.scratch import materialize, materialize_with_aggregate


@dataclass(frozen=True)
class PageGraph:
    """Move counts and page totals, shared by all analyses so that the log is read only once."""

    moves: DataFrame
    pages: DataFrame
    size: int
    block_size: int = BLOCK_SIZE

    @classmethod
    def of(cls, actions: DataFrame, block_size: int = BLOCK_SIZE) -> PageGraph:
        """Build the graph from ``actions``. A solver task handles up to about ``block_size`` pages."""
        counts = materialize(count_page_moves(actions))
        moves = counts.filter(F.col("next_page_id").isNotNull())
        outgoing = counts.select(
            "page_id",
            F.col("move_count").alias("page_count"),
            F.when(F.col("next_page_id").isNotNull(), F.col("move_count")).alias(
                "outgoing_moves"
            ),
        )
        incoming = moves.select("next_page_id", "move_count").toDF(
            "page_id", "incoming_moves"
        )
        combined = outgoing.unionByName(incoming, allowMissingColumns=True)
        totals = combined.groupBy("page_id").agg(
            *[F.sum(name).alias(name) for name in combined.columns[1:]]
        )
        pages, num_pages = materialize_with_aggregate(totals.fillna(0), F.count("*"))
        return cls(moves, pages, num_pages, block_size)

    def importance(self, damping: float = 0.85) -> DataFrame:
        """Return the weighted PageRank ``score`` of every page, with its ``incoming_moves``.

        Teleportation is uniform across pages, including from dangling nodes. It is therefore enough
        to give each page the same mass, propagate it along the edges, and normalize the sum to 1.
        """
        weight = damping * F.col("move_count") / F.col("outgoing_moves")
        edges = self._links.select("next_node", "node", weight).toDF(
            "node", "source", "weight"
        )
        raw_scores = self._solve(edges, self._nodes.withColumn("system", F.lit(0)))
        score = (F.col("value") / raw_scores.select(F.sum("value")).scalar()).alias(
            "score"
        )
        return self._nodes.join(raw_scores, "node").select(
            "page_id", score, "incoming_moves"
        )

    def goal_probability(self, goal: int) -> DataFrame:
        """Return the probability of eventually reaching the ``goal`` page from each page."""
        goal_nodes = self._nodes.filter(F.col("page_id") == goal).withColumn(
            "system", F.lit(0)
        )
        probabilities = self._solve(self._steps_until(goal), goal_nodes)
        probability = F.least(F.coalesce("value", F.lit(0.0)), F.lit(1.0))
        return self._nodes.join(probabilities, "node", "left").select(
            "page_id", "page_count", probability.alias("goal_probability")
        )

    def removal_effect(self, goal: int) -> DataFrame:
        """Return the probability that a session reaches ``goal``, with and without each page.

        Let N[a, r] be the expected visits to page r of a random walk that starts at a and stops at
        the goal. A walk hits r with probability (its expected visits to r) / N[r, r], and reaches
        the goal from there with probability N[r, goal]. Their product is the probability lost by
        removing r, so one solve covers all pages. It has a linear system per page, run in batches.
        """
        unit_vectors = self._nodes.withColumn("system", F.col("node"))
        expected_visits = self._solve(
            self._steps_until(goal), unit_vectors, systems=self.size
        )

        entry_count = F.col("page_count") - F.col("incoming_moves")
        total_sessions = self.pages.select(F.sum(entry_count)).scalar()
        is_diagonal = F.col("node") == F.col("system")
        self_visits = F.max(F.when(is_diagonal, F.col("value")))
        start_probabilities = self._nodes.select(
            "node", "page_id", (entry_count / total_sessions).alias("start")
        )
        hit_probabilities, goal_row = materialize_with_aggregate(
            expected_visits.join(start_probabilities, "node")
            .groupBy("system")
            .agg(
                F.max_by("page_id", is_diagonal),
                F.sum(F.col("start") * F.col("value")) / self_visits,
            )
            .toDF("node", "page_id", "met"),
            F.max(F.when(F.col("page_id") == goal, F.struct("node", "met"))),
        )
        goal_node, base_probability = goal_row or (None, 0.0)
        goal_probabilities = expected_visits.filter(
            F.col("system") == goal_node
        ).select("node", "value")
        lost_probability = F.coalesce(F.col("met") * F.col("value"), F.lit(0.0))
        return (
            hit_probabilities.filter(F.col("page_id") != goal)
            .join(goal_probabilities, "node", "left")
            .select(
                "page_id",
                F.lit(base_probability).alias("base_probability"),
                F.greatest(base_probability - lost_probability, F.lit(0.0)).alias(
                    "probability_without"
                ),
            )
        )

    def click_depth(self, start: int) -> DataFrame:
        """Return each page's shortest-path distance from ``start`` and its most used predecessor."""
        edges = self.moves.toDF("source", "target", "weight")
        start_nodes = self.pages.filter(F.col("page_id") == start).select(
            F.col("page_id").alias("node")
        )
        depths = breadth_first_search(edges, start_nodes).toDF(
            "page_id", "depth", "via_page_id"
        )
        return self.pages.select("page_id").join(depths, "page_id", "left")

    @cached_property
    def _nodes(self) -> DataFrame:
        """The pages with a ``node`` index by descending traffic. Walks mostly stay on low indices."""
        ranked = with_rank(self.pages, [], [F.desc("page_count"), "page_id"])
        return materialize(ranked.withColumn("node", F.col(RANK) - 1))

    @cached_property
    def _links(self) -> DataFrame:
        """The edges from ``node`` to ``next_node``, with the totals of their source page."""
        target_nodes = self._nodes.select("page_id", "node").toDF(
            "next_page_id", "next_node"
        )
        moves_with_source = skew_join(self.moves, self._nodes, ["page_id"])
        return skew_join(moves_with_source, target_nodes, ["next_page_id"])

    def _steps_until(self, goal: int) -> DataFrame:
        """Return transition probabilities, treating the goal and session exits as absorbing states."""
        moves = self._links.filter(F.col("page_id") != goal)
        transitions = moves.select(
            "node", "next_node", F.col("move_count") / F.col("page_count")
        )
        return transitions.toDF("node", "source", "weight")

    def _solve(
        self, edges: DataFrame, unit_entries: DataFrame, systems: int = 1
    ) -> DataFrame:
        """Solve with a constant term of 1 at each ``node`` and ``system`` in ``unit_entries``."""
        constants = unit_entries.select(
            "node", F.col("system").cast("bigint"), F.lit(1.0).alias("value")
        )
        return solve(edges, constants, self.size, systems, self.block_size).values
