"""Tests that data read from landing directories and databases matches what was written."""

import hashlib
import re
import uuid
from dataclasses import replace

import pytest
from schedule_audit.lines import AUTO
from schedule_audit.plans.publishing.audit import snapshot_landed_documents
from tests.records import make_export_file, vehicle
from tests.support import settings, to_sorted_tuples


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    num_downloads = 100 * max(spark.sparkContext.defaultParallelism, 8)
    for download_id in range(num_downloads):
        page_dir = (
            tmp_path
            / "as_of=2024-06-30"
            / f"download_id={download_id}"
            / "page=current"
        )
        page_dir.mkdir(parents=True)
        (page_dir.parent / "Buildings.xls").write_text("x" * (download_id % 3))
        (page_dir / "summary.html").write_text(f"page {download_id}")
    original_conf = spark.conf.getAll
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        files_df, pages_df = snapshot_landed_documents(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        s
        for job_id in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job_id).stageIds
    }
    num_tasks = sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
    assert 0 < num_tasks < num_downloads / 8
    assert to_sorted_tuples(files_df, "download_id", "html") == [
        (n, "x" * (n % 3)) for n in range(num_downloads)
    ]
    assert to_sorted_tuples(pages_df, "download_id", "html") == [
        (n, f"page {n}") for n in range(num_downloads)
    ]
    assert spark.conf.getAll == original_conf


def test_large_page_is_not_split_and_temp_file_is_ignored(spark, tmp_path):
    html = make_export_file(AUTO, [vehicle()] * 1500)["html"]
    for download_id, file_name in enumerate(["summary.html", "summary.html.tmp"]):
        page_dir = (
            tmp_path
            / "as_of=2024-06-30"
            / f"download_id={download_id}"
            / "page=current"
        )
        page_dir.mkdir(parents=True)
        (page_dir / file_name).write_text(html)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        files_df, pages_df = snapshot_landed_documents(spark, str(tmp_path))
    assert files_df.collect() == []
    assert to_sorted_tuples(pages_df, "download_id", "html") == [(0, html)]
