"""Collect Spark input and shuffle metrics for a block of code."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Once the block has ended, the counter holds its `rows read` from files and `rows shuffled`.

    It also holds the `most rows fetched` from shuffles by one task.
    """
    context = spark.sparkContext
    job_group = uuid4().hex
    usage = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        metrics = store.lastStageAttempt(stage)
        usage.update(
            {
                "rows read": metrics.inputRecords(),
                "rows shuffled": metrics.shuffleWriteRecords(),
            }
        )
        if metrics.shuffleReadRecords() > usage["most rows fetched"]:
            tasks = store.taskList(stage, metrics.attemptId(), metrics.numTasks())
            for task_metrics in (
                tasks.apply(n).taskMetrics() for n in range(tasks.size())
            ):
                records_read = (
                    task_metrics.get().shuffleReadMetrics().recordsRead()
                    if task_metrics.isDefined()
                    else 0
                )
                usage["most rows fetched"] = max(
                    usage["most rows fetched"], records_read
                )
