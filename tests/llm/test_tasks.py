"""Steps over small tables start few tasks, however many shuffle partitions are set."""

from __future__ import annotations

import uuid

import pytest

from eventlens.llm import components, line_dedup, mixing
from tests.llm.corpus import frame

PARTITIONS = 64


def _chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    return lambda: components.connected_components(links)


def _mix(spark):
    docs = frame(spark)
    return lambda: mixing.mix_copies(docs)


def _lines(spark):
    docs = frame(spark)
    return lambda: line_dedup.drop_repeated_lines(docs)


@pytest.mark.parametrize("job, most", [(_chain, 2), (_mix, 8), (_lines, 10)])
def test_loops_over_small_tables_start_few_tasks(spark, job, most):
    """Only what reads all rows may take a task for every shuffle partition."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    settings = {"spark.sql.shuffle.partitions": str(PARTITIONS),
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    run = job(spark)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup(group, "small tables")
        assert run().count() > 0
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds}
    done = [info for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    full = sum(info.numCompletedTasks >= PARTITIONS for info in done)
    assert 0 < full <= most, f"{full} of {len(done)} stages"
