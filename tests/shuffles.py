"""Test helper for measuring the shuffle write size of a Spark job."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total shuffle bytes written across all its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    status_store = scala_context.statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )
