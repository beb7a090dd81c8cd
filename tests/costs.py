"""Context managers that capture shuffle, task and input metrics for Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    bytes_written: int = 0


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure the shuffle bytes written by all tasks that run within the block."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = ShuffleMetrics()
    baseline_bytes = get_total_shuffle_bytes()
    yield metrics
    metrics.bytes_written = get_total_shuffle_bytes() - baseline_bytes


@dataclass
class WorkloadMetrics:
    tasks: int = 0
    rows_read: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Count the tasks completed within the block and the rows they read from files."""
    sc = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.tasks += stage.numCompleteTasks()
        metrics.rows_read += stage.inputRecords()
