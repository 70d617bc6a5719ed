"""What Spark ran, to see how much a job moves and sorts."""

import re
import uuid


def plans_run(spark, job) -> list[list[str]]:
    """The operators of every plan that ran during a job, one list per plan, up to its first broadcast."""
    jvm = spark._jsparkSession
    known = lambda: (jvm.sparkContext().listenerBus().waitUntilEmpty(), jvm.sharedState().statusStore().executionsList())[1]
    before = known().size()
    job()
    runs = known()
    texts = [runs.apply(i).physicalPlanDescription() for i in range(before, runs.size())]
    trees = [text.rpartition("== Initial Plan ==")[2].partition("\n\n")[0] for text in texts]
    return [re.findall(r"(\w+)(?: [\w.]+)* *\(\d+\)", tree.partition("BroadcastExchange")[0]) for tree in trees]


def bytes_spilled(spark, job, rows: int = 100) -> int:
    """How much a job spills when a task may hold only so many rows to sort them."""
    context, setting, group = spark.sparkContext, "spark.shuffle.spill.numElementsForceSpillThreshold", uuid.uuid4().hex
    conf = context._jvm.org.apache.spark.SparkEnv.get().conf()
    context.setLocalProperty("spark.jobGroup.id", group)
    conf.set(setting, str(rows))
    try:
        job()
    finally:
        conf.remove(setting)
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = {stage for found in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(found).stageIds}
    return sum(context._jsc.sc().statusStore().lastStageAttempt(stage).memoryBytesSpilled() for stage in stages)
