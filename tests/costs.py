"""Helpers for measuring the cost of a workload from Spark stage metrics."""

import uuid

from pyspark.sql import functions as F

from shoptrail.plans.hot_keys import TASK_ROWS
from shoptrail.storage.scratch import materialize
from tests.helpers import make_action, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

LOG_ROWS = 24_000


def make_large_log(spark):
    """Generate a synthetic three-day log of short click sessions, each ending in an order."""
    row_id = F.col("id")
    session_id = F.floor(F.col("id") / 6)
    action_time = F.expr(
        "string(timestampadd(SECOND, 10 * id, timestamp_ntz'2025-06-01 00:00:00'))"
    )
    columns = {name: F.lit(value) for name, value in make_action().items()} | {
        "date": F.substring(action_time, 1, 10),
        "user_id": session_id,
        "session_id": session_id.cast("string"),
        "page_id": F.pmod(F.xxhash64(row_id), F.lit(20)),
        "action_time": action_time,
        "click_category_id": F.when(row_id % 6 == 5, -1).otherwise(row_id % 3),
        "click_product_id": row_id % 7,
        "order_category_ids": F.when(row_id % 6 == 5, "1").otherwise("null"),
        "city_id": F.lit(1).cast("bigint"),
    }
    return materialize(spark.range(0, LOG_ROWS, 1, 1).withColumns(columns).drop("id"))


def collect_stage_metrics(spark, workload, conf):
    """Run ``workload`` with the Spark settings in ``conf`` and return each stage's metrics."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with settings(spark, conf):
            workload()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def count_shuffled_rows(spark, workload):
    """Count the rows that ``workload`` shuffles with automatic broadcast joins disabled."""
    return sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, workload, NO_BROADCAST)
    )


def assert_small_tasks(spark, workload):
    """Assert that each stage's mean shuffle read per task is small, even with one partition."""
    conf = NO_BROADCAST | {
        "spark.sql.shuffle.partitions": "1",
        TASK_ROWS: LOG_ROWS // 6,
    }
    rows_per_task = [
        s.shuffleReadRecords() / max(1, s.numTasks())
        for s in collect_stage_metrics(spark, workload, conf)
    ]
    assert 0 < max(rows_per_task) < LOG_ROWS / 3
