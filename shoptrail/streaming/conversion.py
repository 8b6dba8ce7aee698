"""Streaming conversion rates that stay exact when a session's actions arrive out of order."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.conversion import (
    FLOW_COUNTS_SCHEMA,
    count_flows,
    compute_formatted_flow_rates,
    starts_flow,
    sum_flow_counts,
)
from shoptrail.operators.moves import MOVE_COLUMNS, SESSION_ORDER
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.storage.tables import VersionedTable
from shoptrail.streaming.job import StreamJob

# A slot is a 10-minute bucket keyed by a timestamp string prefix, so invalid times get one too.
_SLOT_PREFIX_LENGTH = len("yyyy-MM-dd HH:m")

# A task reduces its buffer to slot boundaries whenever it holds this many steps.
_MAX_BUFFERED_STEPS = 200_000

# Sessions with more boundaries than this stay buffered, as later steps may supersede many of them.
_SMALL_BOUNDARY_COUNT = 64


class LiveConversion(StreamJob):
    """Maintains cumulative conversion rates along a page path.

    A late action invalidates the page transition it falls within, so its adjacent actions must be
    looked up. The state store holds them under two kinds of key: a (session, slot) key holds the
    slot's distinct steps, and a session key holds the first and last step of each slot. A
    micro-batch counts the transitions of the affected keys with and without its own steps, and
    adds the delta to the stored counts. It reads no other history and never collects a whole
    session into a single state value.
    """

    def __init__(
        self, spark: SparkSession, location: str, path: PagePath = CHECKOUT_PATH
    ):
        super().__init__(spark, location, pages=path.pages, slot=_SLOT_PREFIX_LENGTH)
        self._path = path
        self._counts = VersionedTable(spark, f"{location}/counts", FLOW_COUNTS_SCHEMA)

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the transitions a micro-batch adds (``sign`` 1) and retracts (``sign`` -1)."""
        slot = F.substring("action_time", 1, _SLOT_PREFIX_LENGTH)
        steps = stream.select(*MOVE_COLUMNS, slot.alias("slot"))
        boundaries = _slot_boundaries(steps).withColumn(
            "key", F.lit(None).cast("string")
        )
        # This timestamp is constant within a micro-batch and unchanged when the batch is replayed.
        batch_ts = F.current_timestamp()
        state = (
            steps.withColumn("key", F.col("slot"))
            .unionByName(boundaries)
            .withColumn("batch", batch_ts)
            .groupBy("session_id", "key")
            .agg(F.collect_set(F.struct(*SESSION_ORDER, "batch")).alias("steps"))
            .withColumn("batch", batch_ts)
        )
        prior_steps = F.filter("steps", lambda step: step["batch"] != F.col("batch"))
        signed_steps = F.stack(
            F.lit(2), F.lit(1), "steps", F.lit(-1), prior_steps
        ).alias("sign", "steps")
        corrections = state.select("key", signed_steps).select(
            F.inline(_transition_corrections())
        )
        page_views = stream.where(starts_flow(self._path)).select(
            "page_id", "page_id", F.lit(1)
        )
        return corrections.union(page_views)

    def stage(self, batch_df: DataFrame) -> DataFrame:
        return super().stage(count_flows(batch_df, self._path, by=["sign"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = self._counts.latest(before=batch_id).withColumn("sign", F.lit(1))
        flows = batch_df.unionByName(prior_counts).groupBy("page_id", "flow")
        self._counts.publish(batch_id, flows.agg(*sum_flow_counts(F.col("sign"))))

    def result(self) -> DataFrame:
        return compute_formatted_flow_rates(self._counts.latest())


def _slot_boundaries(steps: DataFrame) -> DataFrame:
    """Return a small subset of ``steps`` that includes the first and last per session and slot.

    Extra steps do not affect the result, so each task emits boundaries incrementally. It buffers
    a bounded number of steps and sorts each step at most twice on average.
    """
    slot_key = ["session_id", "slot"]

    def select_boundaries(pdfs: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(pdfs, ignore_index=True).sort_values(list(SESSION_ORDER))
        return pdf[~(pdf.duplicated(slot_key) & pdf.duplicated(slot_key, keep="last"))]

    def process_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, buffer_size = [], 0
        for pdf in pdfs:
            buffer.append(pdf)
            buffer_size += len(pdf)
            if buffer_size >= _MAX_BUFFERED_STEPS:
                boundaries = select_boundaries(buffer)
                retain_mask = (
                    boundaries.groupby("session_id", dropna=False).transform("size")
                    > _SMALL_BOUNDARY_COUNT
                )
                retain_mask &= retain_mask.cumsum() <= _MAX_BUFFERED_STEPS // 2
                yield boundaries[~retain_mask]
                buffer = [boundaries[retain_mask]]
                buffer_size = retain_mask.sum()
        if buffer:
            yield select_boundaries(buffer)

    return steps.mapInPandas(process_partition, steps.schema)


def _signed_transition(
    page: Column, next_page: Column | None, sign: Column | int
) -> Column:
    next_page_id = F.lit(next_page).cast("bigint").alias("next_page_id")
    return F.struct(page.alias("page_id"), next_page_id, F.lit(sign).alias("sign"))


def _transition_corrections() -> Column:
    """Build corrections for a key's ``steps``, each a pair of transitions with opposite signs.

    Every action is initially counted as a self-transition, which is correct if a duplicate follows
    it. The slot-level correction redirects the last duplicate to the next step, or to null. The
    session-level correction then links the last step of each slot to the first step of the next.
    """
    sign = F.col("sign")

    def get_slot(step: Column) -> Column:
        return F.substring(step["action_time"], 1, _SLOT_PREFIX_LENGTH)

    def build_correction(step: Column, next_step: Column) -> Column:
        page = step["page_id"]
        is_slot_key = F.col("key").isNotNull()
        pair = _signed_transition(page, next_step["page_id"], sign), _signed_transition(
            page, F.when(is_slot_key, page), -sign
        )
        is_duplicate = (step["action_time"] == next_step["action_time"]) & (
            page == next_step["page_id"]
        )
        crosses_slot = get_slot(step) != get_slot(next_step)
        needs_correction = F.when(
            is_slot_key, ~is_duplicate.eqNullSafe(True)
        ).otherwise(crosses_slot)
        return F.when(needs_correction, F.array(*pair)).otherwise(F.array())

    sorted_steps = F.sort_array("steps")
    return F.flatten(
        F.zip_with(
            sorted_steps,
            F.slice(sorted_steps, 2, F.array_size("steps")),
            build_correction,
        )
    )
