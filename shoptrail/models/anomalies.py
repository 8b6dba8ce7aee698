"""Session anomaly scoring to detect click fraud that stays below a fixed rate threshold.

The baseline is estimated from the log itself. Sessions are weighted equally, so a high-volume
crawler cannot skew the baseline towards its own behaviour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import MISSING_ID, is_click
from shoptrail.functions.times import epoch_seconds, is_valid_time
from shoptrail.operators.moves import SESSION_KEY
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import with_lead_values
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

# Each signal is averaged over a session's moves (transitions between consecutive actions):
#   pace       log1p of the seconds until the next action, where both timestamps are valid
#   route      negative log probability of the next page, in nats
#   clicking   whether the action is a click
#   switching  whether the action and the next one are clicks on different categories
SIGNALS = ("pace", "route", "clicking", "switching")
_MOVE_COUNT_COLUMNS = {
    name: "timed_moves" if name == "pace" else "moves" for name in SIGNALS
}

# Pseudo-count that shrinks means towards the baseline, so short sessions aren't outliers by chance.
_PRIOR_MOVES = 10


def _sum_session_signals(actions: DataFrame) -> DataFrame:
    """Return the ``action_count``, move counts and signal sums for each session."""
    order_by = ["action_time", "page_id", "click_category_id"]
    move_key = ["page_id", "next_page_id"]
    next_action = F.col("next_1")
    next_category = next_action["click_category_id"]
    is_switch = (next_category != MISSING_ID) & (
        next_category != F.col("click_category_id")
    )
    next_time = next_action["action_time"]
    gap_seconds = F.when(
        is_valid_time() & is_valid_time(next_time),
        epoch_seconds(next_time) - epoch_seconds(),
    )

    def sum_by_move(df: DataFrame) -> DataFrame:
        with_gaps = df.withColumn("pause", gap_seconds)
        return with_gaps.groupBy(
            *SESSION_KEY, "page_id", next_action["page_id"].alias("next_page_id")
        ).agg(
            F.count("*").alias("action_count"),
            F.count(next_action).alias("moves"),
            F.count("pause").alias("timed_moves"),
            F.coalesce(F.sum(F.log1p("pause")), F.lit(0.0)).alias("pace"),
            F.count_if(is_click() & next_action.isNotNull()).alias("clicking"),
            F.count_if(is_click() & is_switch).alias("switching"),
        )

    by_move = materialize(
        with_lead_values(
            actions, SESSION_KEY, order_by, F.struct(*order_by), per_key=sum_by_move
        )
    )
    sessions_per_move = by_move.filter(F.col("moves") > 0).groupBy(move_key).count()
    surprisal = F.log(
        F.sum("count").over(Window.partitionBy("page_id")) / F.col("count")
    )
    move_surprisals = sessions_per_move.select(*move_key, surprisal.alias("nats"))
    sum_columns = ("action_count", "moves", "timed_moves", *SIGNALS)
    return (
        skew_join(by_move, materialize(move_surprisals), move_key, "left")
        .withColumn("route", F.coalesce(F.col("moves") * F.col("nats"), F.lit(0.0)))
        .groupBy("session_id")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )


def score_sessions(actions: DataFrame) -> DataFrame:
    """Return a z-score per signal and a combined anomaly ``score`` for each session.

    ``score`` is the L2 norm of the z-scores, and ``reason`` is the signal with the largest absolute
    z-score. Timestamps are sorted as strings, so actions with an invalid timestamp still contribute
    to every signal except pace.
    """
    means = F.struct(
        *[F.avg(F.try_divide(name, _MOVE_COUNT_COLUMNS[name])) for name in SIGNALS]
    )
    sums, baseline_means = materialize_with_aggregate(
        _sum_session_signals(actions), means
    )
    deviations = sums.withColumns(
        {
            name: (F.col(name) - (mean or 0.0) * F.col(count_col))
            / (F.col(count_col) + _PRIOR_MOVES)
            for (name, count_col), mean in zip(
                _MOVE_COUNT_COLUMNS.items(), baseline_means
            )
        }
    )
    stddevs = (
        deviations.filter(F.col("moves") > 0).agg(*map(F.stddev_pop, SIGNALS)).first()
    )
    z_scores = {
        name: F.round(F.col(name) / max(stddev or 0.0, 1e-6), 6)
        for name, stddev in zip(SIGNALS, stddevs)
    }
    top_signal = F.greatest(
        *[
            F.struct(F.abs(z).alias("size"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    return deviations.select(
        "session_id",
        "action_count",
        *[z.alias(f"{name}_z") for name, z in z_scores.items()],
        F.sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        F.when(top_signal["size"] > 0, top_signal["name"]).alias("reason"),
    )
