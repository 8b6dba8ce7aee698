"""Page-to-page transitions (moves) within sessions.

A session's actions are sorted by ``action_time`` as a string, then by ``page_id``, so the order is
deterministic. Any two consecutive actions form a move, regardless of action type. Filter moves,
never actions: dropping an action would create a spurious move between the adjacent actions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import format_path
from shoptrail.plans.hot_keys import Transform
from shoptrail.plans.ordered import with_lead_values
from shoptrail.plans.ranking import RANK

SESSION_KEY = ("session_id",)
SESSION_ORDER = ("action_time", "page_id")

# The log columns required to build moves.
MOVE_COLUMNS = (*SESSION_KEY, *SESSION_ORDER)

_MOVE_KEY = ("page_id", "next_page_id")


def build_page_moves(
    actions: DataFrame,
    key: Sequence[str] = SESSION_KEY,
    ties: Sequence[str] = (),
    per_session: Transform = lambda moves: moves,
) -> DataFrame:
    """Return each action with its 1-based ``step_no`` and ``next_page_id`` (null at session end).

    ``ties`` are extra columns to keep; they break ties between actions with the same time and page.
    ``per_session`` is applied to the moves while each session's rows are still co-located.
    """
    column_renames = {RANK: "step_no", "next_1": "next_page_id"}
    return with_lead_values(
        actions,
        key,
        [*SESSION_ORDER, *ties],
        F.col("page_id"),
        per_key=lambda steps: per_session(steps.withColumnsRenamed(column_renames)),
    )


def count_page_moves(actions: DataFrame) -> DataFrame:
    """Count moves per ``page_id`` and ``next_page_id``; a null next page represents exits."""
    return (
        build_page_moves(actions)
        .groupBy(*_MOVE_KEY)
        .agg(F.count("*").alias("move_count"))
    )


def with_page_count(counts: DataFrame, count_column: str) -> DataFrame:
    """Add ``page_count``: the sum of ``count_column`` over a page's moves and exits."""
    return counts.withColumn(
        "page_count", F.sum(count_column).over(Window.partitionBy("page_id"))
    )


def build_numbered_moves(actions: DataFrame) -> DataFrame:
    """Return one row per move, with its ``flow`` and its 1-based ``step_no`` in the session."""
    moves = build_page_moves(actions).filter(F.col("next_page_id").isNotNull())
    flow = format_path(*map(F.col, _MOVE_KEY))
    return moves.select(*SESSION_KEY, "step_no", *_MOVE_KEY, flow.alias("flow"))


def build_transition_matrix(actions: DataFrame) -> DataFrame:
    """Return the total count, session count and transition rate of every observed move."""
    counts = (
        build_page_moves(
            actions,
            per_session=lambda moves: moves.groupBy(*SESSION_KEY, *_MOVE_KEY).count(),
        )
        .groupBy(*_MOVE_KEY)
        .agg(F.sum("count").alias("flow_count"), F.count("*").alias("session_count"))
    )
    return (
        with_page_count(counts, "flow_count")
        .filter(F.col("next_page_id").isNotNull())
        .withColumn("rate", F.col("flow_count") / F.col("page_count"))
    )
