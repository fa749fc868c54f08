"""Helpers for creating Spark sessions with config overrides and collecting job input metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Force small tables through the large-data code paths: no broadcasts, many partitions, salted joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.roadtally.heavyKeyRows": "20",
    "spark.roadtally.broadcastBytes": "2000",
}


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs read from table and text files, using Spark's task metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
