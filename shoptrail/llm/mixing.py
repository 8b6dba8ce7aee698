"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

The documents of each source are shuffled into a queue. A document's virtual finish time is the
words of its queue up to and including it, divided by the source's target. Serving all queues in
the order of these times keeps every source near its share at every point of the mix, so the mix
is simply that order, cut off at the budget (Demers, Keshav and Shenker, 1989).

Every running total comes from a range sort across the cluster. No source meets in one task, and
not even the list of sources is collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.rows import join_results, build_row_key, get_unique_column_name
from shoptrail.plans.joins import skew_join
from shoptrail.plans.ranges import RANGE, SERIAL, range_partition_and_sort
from shoptrail.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    materialize_and_clean_up,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """How to mix.

    ``weights`` maps sources to their weights, and those that it leaves out get nothing. Or it is a
    sequence that is dealt over and over to the sources in code point order, with null last. The
    mix has ``scale`` times the words of the input, and no document occurs in it more than
    ``epochs`` times: what a source cannot supply is shared among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.scale < 0 or self.epochs < 1:
            raise ValueError(
                "need weights and a scale that are not negative, and an epoch"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row of ``docs``, what the mix takes of it.

    Gives ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken`` with repeats counted, and ``source``. The result depends on the rows and the seed
    alone, not on their order or partitioning: ties in time go by ``doc_id`` and content.

    Only ``doc_id``, ``source`` and ``text`` are read. Null is a source like any other. A text that
    is null or has no word has size 0 and is never taken; any other is taken whole or not at all.
    Rows that agree in all three columns, with or without an id, are queued together and taken
    equally often. An empty table gives no rows.
    """
    taken = (F.col("size") * F.array_size("positions")).alias("taken")
    rows = _build_schedule(docs, recipe).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    return rows.select("key.doc_id", "size", "source_size", "target", taken, "source")


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows of ``docs``, unchanged, as often as :func:`plan_mix` says and in the mix's order."""
    name = get_unique_column_name(docs, "position")
    positions = _build_schedule(docs, recipe).select(
        "key", F.col("positions").alias(name)
    )
    placed = join_results(
        docs, _key(), positions, {name: F.array().cast("array<bigint>")}
    )
    return placed.withColumn(name, F.explode(name)).orderBy(name).drop(name)


def _key() -> Column:
    return build_row_key("source", "text")


def _build_schedule(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """A stored row per distinct ``key``, with the ``positions`` in the mix at which it ends."""

    def schedule() -> DataFrame:
        size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        sized = docs.select(_key(), F.struct("source"), size).toDF(
            "key", "queue", "size"
        )
        words = F.col("size") * F.col("rows")
        items, total = materialize_with_aggregate(
            sized.groupBy(*sized.columns).agg(F.count("*").alias("rows")), F.sum(words)
        )
        budget = recipe.scale * (total or 0)
        sources = items.groupBy("queue").agg(F.sum(words).alias("source_size"))
        targets = _allocate_source_targets(
            _with_source_weights(sources, recipe.weights), budget, recipe.epochs
        )

        shuffled = [
            F.xxhash64("queue"),
            "queue",
            F.xxhash64(F.lit(recipe.seed), "key"),
            "key",
        ]
        queued = _with_running_totals(
            items, shuffled, {"queued": words}, within=["queue"]
        )
        queued = materialize(skew_join(queued, targets, ["queue"]))

        epoch = F.explode(F.sequence(F.lit(0), F.lit(recipe.epochs - 1)))
        finish = (F.col("epoch") * F.col("source_size") + F.col("queued")) / F.col(
            "target"
        )
        turns = (
            queued.filter((F.col("size") > 0) & (F.col("target") > 0))
            .withColumn("epoch", epoch)
            .select("key", words.alias("words"), finish.alias("finish"))
        )
        served = (
            _with_running_totals(turns, ["finish", "key"], {"position": F.col("words")})
            .filter(F.col("position") <= budget)
            .groupBy("key")
            .agg(F.collect_list("position").alias("positions"))
        )
        never = F.array().cast("array<bigint>")
        return queued.join(served, "key", "left").withColumns(
            {
                "positions": F.coalesce("positions", never),
                "source": F.col("queue.source"),
            }
        )

    return materialize_and_clean_up(docs.sparkSession, schedule)


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    """The sources with their ``weight``."""
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        table = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"),
            F.lit(list(named.values())).cast("array<double>"),
        )
        weight = F.when(source.isNull(), weights.get(None)).otherwise(table[source])
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = _with_running_totals(
        sources, [source.asc_nulls_last()], {"rank": F.lit(1)}
    )
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), turn)
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, epochs: int
) -> DataFrame:
    """Each source's ``target``: its weight times a common level, but at most its supply.

    Sources run out in the order of supply over weight. Whichever of them is the first not to run
    out, the level is the budget left by those before it over the weight of the others. A wrong
    choice gives too low a level, so the right one is the greatest.
    """
    weight = F.col("weight")
    supply = F.col("source_size") * epochs
    ordered = _with_running_totals(
        sources,
        [F.try_divide(supply, weight).desc_nulls_first(), "queue"],
        {"open_supply": F.when(weight > 0, supply).otherwise(0), "open_weight": weight},
    )
    ordered, all_supply = materialize_with_aggregate(
        ordered, F.coalesce(F.max("open_supply"), F.lit(0))
    )
    levels = F.try_divide(
        budget - all_supply + F.col("open_supply"), F.col("open_weight")
    )
    level = ordered.select(F.coalesce(F.max(levels), F.lit(0.0))).scalar()
    target = F.least(supply.cast("double"), weight * level)
    return materialize(ordered.select("queue", "source_size", target.alias("target")))


def _with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sums of ``values`` up to and including each row, anew for each key ``within``.

    A task sums up one range of the sorted rows. What came before it is known from a row per range.
    """
    ranged = range_partition_and_sort(rows, order)
    part = [*within, RANGE]
    earlier = (
        Window.partitionBy(*within)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = ranged.groupBy(*part).agg(
        *[F.sum(values[name]).alias(name) for name in values]
    )
    before = [
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}")
        for name in values
    ]
    so_far = (
        Window.partitionBy(*part)
        .orderBy(SERIAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = ranged.withColumns(
        {name: F.sum(value).over(so_far) for name, value in values.items()}
    )
    return local.join(totals.select(*part, *before), part).select(
        *rows.columns,
        *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in values],
    )
