"""Helpers for measuring Spark shuffle cost and generating test graphs."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager

from biograph.session import create_literal_df
from biograph.storage.scratch import materialize


@contextmanager
def measured(spark):
    """Yield a Counter populated on exit with the block's shuffle write ``rows`` and ``bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
    assert metrics["rows"] > 0


def random_edges(num_nodes, num_edges):
    """Generate up to ``num_edges`` distinct random edges (a, b) with a < b."""
    rng = random.Random(num_nodes)
    return sorted(
        {tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(num_edges)}
    )


def stored(spark, rows, schema="a bigint, b bigint"):
    return materialize(create_literal_df(spark, rows, schema))
