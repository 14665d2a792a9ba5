"""Collect shuffle, I/O and result size metrics for the Spark jobs run in a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

IO_METRICS = (
    "shuffleWriteRecords",
    "shuffleWriteBytes",
    "outputRecords",
    "outputBytes",
    "inputRecords",
    "resultSize",
)


@contextmanager
def traffic(spark) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``IO_METRICS`` summed over the block's stages."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group_id)
    # Long-running sessions evict skipped stages, which did no I/O. Every completed stage must still be in the store.
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    assert len(stages) >= sum(store.job(job).numCompletedStages() for job in jobs)
    for stage in stages:
        attempt = store.lastStageAttempt(stage)
        totals.update({metric: getattr(attempt, metric)() for metric in IO_METRICS})
