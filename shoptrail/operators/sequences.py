"""Sequential pattern mining over the pages and categories visited in each session.

Patterns are built by extending shorter frequent patterns. Unlike MLlib's PrefixSpan, this never
collects a session into a single row, so sessions can be arbitrarily long.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.text import format_path
from shoptrail.operators.moves import SESSION_KEY, SESSION_ORDER
from shoptrail.operators.support import MinSupport
from shoptrail.plans.hot_keys import aggregate_by_key, repartition_by_size
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ordered import as_of_join, with_lead_values
from shoptrail.plans.ranges import overlapping_chunks
from shoptrail.plans.ranking import RANK
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

_FIRST_PASS_LENGTH = 4
_STEPS_PER_CHUNK = 1024
_NUM_SALTS = 32


def frequent_page_paths(
    actions: DataFrame, min_support: MinSupport = MinSupport(0.002)
) -> DataFrame:
    """Find all paths of two or more consecutive pages that meet ``min_support``, with no length limit.

    Each pass doubles the maximum path length and retains only the session positions where a
    frequent path of that maximum length starts.
    """
    prev_length, max_length = 0, _FIRST_PASS_LENGTH
    page_columns = ["page_id", *[f"next_{n}" for n in range(1, max_length)]]
    occurrences, num_sessions = materialize_with_aggregate(
        with_lead_values(
            actions, SESSION_KEY, SESSION_ORDER, F.col("page_id"), max_length - 1
        ).select(
            *SESSION_KEY,
            F.col(RANK).alias("step_no"),
            F.concat_ws(",", *page_columns).alias("path"),
        ),
        F.count_if(F.col("step_no") == 1),
    )
    path_length = F.length("path") - F.length(F.replace("path", F.lit(","))) + 1

    def get_prefix(num_pages: Column) -> Column:
        return F.call_function("substring_index", F.col("path"), F.lit(","), num_pages)

    def get_distinct_prefixes(df: DataFrame) -> DataFrame:
        # Long paths mostly come from looping sessions, so later passes deduplicate before exploding.
        input_paths = df.select(*SESSION_KEY, "path").distinct() if prev_length else df
        return (
            input_paths.withColumn(
                "length", F.explode(F.sequence(F.lit(prev_length + 1), path_length))
            )
            .select(*SESSION_KEY, get_prefix(F.col("length")).alias("path"))
            .distinct()
        )

    levels = []
    while True:
        num_rows = occurrences.count()
        fanout = max_length - prev_length
        session_paths = aggregate_by_key(
            occurrences, SESSION_KEY, get_distinct_prefixes, fanout
        )
        is_frequent = F.col("session_count") >= min_support.min_count(num_sessions)
        counts = _count_sessions(session_paths, num_rows * fanout).filter(is_frequent)
        frequent, num_extendable = materialize_with_aggregate(
            counts, F.count_if(path_length == max_length)
        )
        levels.append(frequent)
        if not num_extendable:
            break
        extendable = skew_join(
            occurrences, frequent.filter(path_length == max_length), ["path"], "semi"
        )
        occurrences = materialize(_extend_paths(extendable, max_length, num_rows))
        prev_length, max_length = max_length, 2 * max_length

    paths = reduce(DataFrame.union, levels)
    with_prefixes = paths.withColumn("stem", get_prefix(path_length - 1))
    return with_prefixes.join(paths.toDF("stem", "stem_count"), "stem").select(
        "path",
        path_length.alias("path_length"),
        "session_count",
        (F.col("session_count") / F.col("stem_count")).alias("continue_rate"),
    )


def _count_sessions(session_paths: DataFrame, max_rows: int) -> DataFrame:
    """Count sessions per ``path``, salting to mitigate skew. The input has at most ``max_rows`` rows."""
    salt = F.pmod(F.xxhash64(*SESSION_KEY), F.lit(_NUM_SALTS)).alias("salt")
    salted_key = ["path", "salt"]
    salted = session_paths.dropna(subset=SESSION_KEY).select("path", salt)
    partial_counts = (
        repartition_by_size(salted, salted_key, max_rows).groupBy(salted_key).count()
    )
    by_path = repartition_by_size(partial_counts, ["path"], max_rows).groupBy("path")
    return by_path.agg(F.sum("count").alias("session_count"))


def _extend_paths(occurrences: DataFrame, lookahead: int, max_rows: int) -> DataFrame:
    """Extend each path with the last page of up to ``lookahead`` paths starting at the next steps.

    Paths with no immediate successor are dropped. Sessions are split into chunks that overlap by
    ``lookahead`` steps to distribute long sessions across tasks. The input has at most
    ``max_rows`` rows.
    """
    step = F.col("step_no")
    chunks, primary_chunk = overlapping_chunks(
        step, max(_STEPS_PER_CHUNK, lookahead), lookahead
    )
    lookahead_window = (
        Window.partitionBy(*SESSION_KEY, "stretch")
        .orderBy(step)
        .rangeBetween(1, lookahead)
    )
    extension = F.struct(step, F.substring_index("path", ",", -1).alias("page"))
    contiguous = F.filter(
        "endings", lambda successor, i: successor.step_no == step + i + 1
    )
    return (
        repartition_by_size(
            occurrences.withColumn("stretch", chunks),
            [*SESSION_KEY, "stretch"],
            max_rows,
        )
        .withColumn("endings", F.collect_list(extension).over(lookahead_window))
        .filter(
            (F.col("stretch") == primary_chunk)
            & (F.get("endings", 0).step_no == step + 1)
        )
        .select(
            *SESSION_KEY,
            step,
            F.concat_ws(",", "path", contiguous["page"]).alias("path"),
        )
    )


def frequent_category_sequences(
    actions: DataFrame,
    min_support: MinSupport = MinSupport(0.0005),
    max_length: int = 4,
) -> DataFrame:
    """Find click sequences of two to ``max_length`` distinct categories that meet ``min_support``.

    Each session has one row per frequent sequence it contains, holding the prefix (``stem``), the
    last ``category`` and the earliest completion time. The work per session is therefore bounded
    by the number of frequent patterns rather than by its click count.
    """
    key = [*SESSION_KEY, "category"]
    pattern_key = ["stem", "category"]
    clicks = actions.filter(is_click()).select(
        *SESSION_KEY, F.col("click_category_id").alias("category"), "action_time"
    )
    category_spans = materialize(
        clicks.groupBy(key).agg(
            F.array().cast("array<bigint>").alias("stem"),
            F.min("action_time").alias("action_time"),
            F.max("action_time").alias("last_click"),
        )
    )
    num_sessions = category_spans.select(*SESSION_KEY).distinct().count()

    def find_frequent_patterns(candidates: DataFrame) -> tuple[DataFrame, int]:
        counts = candidates.groupBy(pattern_key).agg(
            F.count("*").alias("session_count")
        )
        is_frequent = F.col("session_count") >= min_support.min_count(num_sessions)
        return materialize_with_aggregate(counts.filter(is_frequent), F.count("*"))

    frequent, _ = find_frequent_patterns(category_spans)
    matches = skew_join(category_spans, frequent, pattern_key, "semi")
    levels = []
    for length in range(2, max_length + 1):
        candidates = _extend_sequences(matches)
        frequent, num_frequent = find_frequent_patterns(candidates)
        levels.append(frequent)
        if not num_frequent or length == max_length:
            break
        frequent_candidates = materialize(
            skew_join(candidates, frequent, pattern_key, "semi")
        )
        completed = as_of_join(
            frequent_candidates, clicks, key, forward=True, strict=True
        )
        matches = materialize(
            completed.select(*key, "stem", "match.action_time", "last_click")
        )

    sequence = F.array_append("stem", F.col("category"))
    return reduce(DataFrame.union, levels).select(
        format_path(sequence.cast("array<string>")).alias("category_sequence"),
        F.size(sequence).alias("sequence_length"),
        "session_count",
        (F.col("session_count") / num_sessions).alias("support"),
    )


def _extend_sequences(matches: DataFrame) -> DataFrame:
    """Generate candidates by extending each sequence with a category clicked later in the session.

    If ``stem, a, b`` is frequent then so is ``stem, b``, so a sequence only needs to be joined with
    frequent sequences that share its prefix (Zaki, "SPADE", 2001). Having the prefix in the join key
    also distributes a session with many categories across tasks.
    """
    extensions = matches.select(
        *SESSION_KEY, "stem", F.col("category").alias("ending"), "last_click"
    )
    return (
        skew_join(matches.drop("last_click"), extensions, [*SESSION_KEY, "stem"])
        .filter(F.col("ending") != F.col("category"))
        .filter(F.col("last_click") > F.col("action_time"))
        .select(
            *SESSION_KEY,
            F.array_append("stem", F.col("category")).alias("stem"),
            F.col("ending").alias("category"),
            "action_time",
            "last_click",
        )
    )
