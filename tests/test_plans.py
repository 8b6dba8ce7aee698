"""Compare the skew-safe transformations with brute-force reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.plans import ordered, ranges
from shoptrail.plans.graphs import connected_components
from shoptrail.plans.hot_keys import HOT_KEY_ROWS, transform_with_hot_keys
from shoptrail.plans.joins import skew_join
from shoptrail.plans.linear import solve
from shoptrail.plans.ranking import top_per_group, with_rank
from tests.helpers import assert_rows_equal, time_at, make_df, group_by_key, settings
from tests.odd_shop import EDGE_CASE_TIMES

EVENT_SCHEMA = "key STRING, action_time STRING, value BIGINT"


def make_random_events(seed, count=300):
    """Generate events with a hot key, duplicates, edge-case timestamps, and dense, sparse and empty hours."""
    rng = random.Random(seed)
    times = [time_at(second) for second in (0, 1, 3599, 3600, 3601)] * 6 + list(
        EDGE_CASE_TIMES[:6]
    )
    times += [time_at(hour * 3600) for hour in range(3, 40, 2)]
    events = [
        (rng.choice("aaaabbc"), rng.choice(times), rng.randrange(3))
        for _ in range(count)
    ]
    return [*events, *[events[0]] * 20, (f"only {seed}", time_at(5), 1)]


@pytest.fixture
def small_tasks(spark):
    """Treat keys with over 60 rows as hot and disable partition coalescing."""
    conf = {
        HOT_KEY_ROWS: "60",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.mark.usefixtures("small_tasks")
def test_only_keys_above_threshold_use_hot_key_transform(spark):
    df = make_df(spark, [("a",)] * 61 + [("b",)] * 60 + [(None,)], "key STRING")

    def with_task_count(subset_df, tasks=None):
        return subset_df.withColumn("tasks", F.lit(tasks))

    counts = (
        transform_with_hot_keys(df, ["key"], with_task_count, with_task_count)
        .groupBy("key", "tasks")
        .count()
    )
    assert_rows_equal(counts, [("a", 2, 61), ("b", None, 60), (None, None, 1)])


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("reach", [0, 1, 3])
def test_lead_values_match_reference_sort(spark, reach):
    events = make_random_events(1, count=4000)
    expected = []
    for rows in group_by_key((event[0], event) for event in sorted(events)).values():
        values = [value for _, _, value in rows] + [None] * reach
        expected += [
            (*row, i, *values[i : i + reach]) for i, row in enumerate(rows, start=1)
        ]
    rows, order_cols = make_df(spark, events, EVENT_SCHEMA), ["action_time", "value"]
    assert_rows_equal(
        ordered.with_lead_values(rows, ["key"], order_cols, F.col("value"), reach),
        expected,
    )


def test_running_max_propagates_across_ranges_and_nulls(spark):
    values = [None, None, None, 4, None, 1, None, None, None, 2, 7]
    df = make_df(spark, list(enumerate(values)), "no BIGINT, value BIGINT")
    positioned_df = df.withColumn("position", F.col("no") * 6000)
    result = ranges.with_running_max(
        positioned_df, [], "position", "greatest", F.col("value")
    )
    assert_rows_equal(
        result.select("no", "greatest"), enumerate([None] * 3 + [4] * 7 + [7])
    )


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, forward, strict):
    probes = make_random_events(2)
    events = make_random_events(3, count=40)
    expected = []
    for key, time, value in probes:
        key_events = [event[1:] for event in events if event[0] == key]
        candidate_times = [
            t
            for t, _ in key_events
            if (not strict if t == time else (t > time) == forward)
        ]
        nearest_time = (min if forward else max)(candidate_times, default=None)
        match = min(
            (event for event in key_events if event[0] == nearest_time), default=None
        )
        expected.append((key, time, value, match))
    join_inputs = make_df(spark, probes, EVENT_SCHEMA), make_df(
        spark, events, EVENT_SCHEMA
    )
    assert_rows_equal(
        ordered.as_of_join(*join_inputs, ["key"], forward=forward, strict=strict),
        expected,
    )


def test_large_range_is_fully_exploded_across_partitions(spark):
    bounds_df = make_df(
        spark, [(1, 300_001), (7, 7), (5, 4)], "low BIGINT, high BIGINT"
    )
    exploded_df = ranges.explode_range(bounds_df, "n", F.col("low"), F.col("high"))
    summary = (
        exploded_df.withColumn("task", F.spark_partition_id())
        .groupBy("low")
        .agg(
            F.count("n"),
            F.count_distinct("n"),
            F.max("n"),
            F.min("task") < F.max("task"),
        )
    )
    assert_rows_equal(
        summary, [(1, 300_001, 300_001, 300_001, True), (7, 1, 1, 7, False)]
    )


def test_rank_and_large_top_n_match_reference_sort(spark):
    events = sorted(set(make_random_events(4)))
    expected = [
        (key, rank, time, value)
        for rows in group_by_key((event[0], event) for event in events).values()
        for rank, (key, time, value) in enumerate(rows, start=1)
    ]
    df = make_df(spark, events, EVENT_SCHEMA)
    order_cols = ["action_time", "value"]
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    }
    with settings(spark, conf):
        assert_rows_equal(
            with_rank(df, ["key"], order_cols).select("key", "rk", *order_cols),
            expected,
        )
        assert_rows_equal(
            top_per_group(df, ["key"], order_cols, 5),
            [r for r in expected if r[1] <= 5],
        )


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        skew_join(
            make_df(spark, [(1,)], "k INT"), make_df(spark, [(1,)], "k BIGINT"), ["k"]
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti", "full"])
def test_skew_join_on_numeric_key_matches_regular_join(spark, how):
    keys = [None, 0, -1, 2**63 - 1, -(2**63), 7, 7]
    df = make_df(spark, enumerate(keys), "position INT, key BIGINT")
    lookup_df = make_df(
        spark, zip([None, -1, -(2**63), 7, 7, 8], "abcdef"), "key BIGINT, name STRING"
    )
    result = skew_join(df, lookup_df, ["key"], how)
    expected = df.join(lookup_df, "key", how)
    assert result.dtypes == expected.dtypes
    assert_rows_equal(result, map(tuple, expected.collect()))


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(9, n) for n in range(3, 10)],
        (20, 21),
        (21, 22),
        (22, 20),
    ]
    components = [range(100, 140), range(3, 10), range(20, 23)]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")),
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_solver_converges_quickly_on_tightly_coupled_four_block_system(spark):
    # The walk continues with probability 0.99, mostly to another block, so plain Jacobi needs over 2,000 iterations.
    rng = np.random.default_rng(6)
    matrix = rng.random((80, 80)) ** 4
    constants = rng.random((80, 130))
    matrix *= 0.99 / matrix.sum(axis=1, keepdims=True)

    def to_entries(array):
        return [(row, column, value) for (row, column), value in np.ndenumerate(array)]

    solution = solve(
        make_df(spark, to_entries(matrix), "node BIGINT, source BIGINT, weight DOUBLE"),
        make_df(
            spark, to_entries(constants), "node BIGINT, system BIGINT, value DOUBLE"
        ),
        nodes=80,
        systems=130,
        block_size=20,
    )
    assert_rows_equal(
        solution.values, to_entries(np.linalg.solve(np.eye(80) - matrix, constants))
    )
    assert solution.sweeps <= 20


def test_all_hot_keys_use_hot_key_transform_when_too_many_for_in_filter(spark):
    df = spark.range(1000).select((F.col("id") % 700).alias("key"))
    with settings(spark, {HOT_KEY_ROWS: "1"}):
        result = transform_with_hot_keys(
            df, ["key"], lambda cold_df: cold_df.limit(0), lambda hot_df, tasks: hot_df
        )
        assert_rows_equal(result, [(key,) for key in range(300)] * 2)
