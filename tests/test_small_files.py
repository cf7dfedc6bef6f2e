"""Tests that reading many small landing files does not launch one task per file."""

import json
from uuid import uuid4

import pytest

from eventlayers.sources import landing
from tests.rows import record

FILE_COUNT = 600


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for number in range(FILE_COUNT):
        (tmp_path / "in" / f"{number}.json").write_text(
            json.dumps(record(f"u{number}"))
        )
    return str(tmp_path / "in")


def _count_tasks(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return sum(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_batch_read_of_small_files_has_bounded_task_count(spark, folder):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
    try:
        documents_df = landing.read_documents(spark, folder)
        assert len({row.text for row in documents_df.collect()}) == FILE_COUNT
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert documents_df.sparkSession is spark
    assert (
        0 < _count_tasks(spark, job_group) <= 6 * spark.sparkContext.defaultParallelism
    )


def test_streaming_read_of_small_files_has_bounded_task_count(spark, folder, tmp_path):
    documents_df = landing.stream_documents(spark, folder)
    writer = documents_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    query = writer.start(str(tmp_path / "out"), "parquet")
    query.awaitTermination()
    assert documents_df.sparkSession is spark
    assert spark.read.parquet(str(tmp_path / "out")).count() == FILE_COUNT
    assert (
        0
        < _count_tasks(spark, str(query.runId))
        <= 2 * spark.sparkContext.defaultParallelism
    )
