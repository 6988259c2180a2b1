"""Helpers for inspecting Spark physical plans and task counts."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffled_columns = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        elif node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return shuffled_columns


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the tasks in all stages of the jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    return sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
