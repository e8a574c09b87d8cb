"""Test helper for measuring Spark task parallelism."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty(_JOB_GROUP_KEY, job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]
