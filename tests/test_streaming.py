"""Tests that streaming jobs match batch results with out-of-order rows and a restart after each batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from schedule_audit.catalog import duckdb_sql
from schedule_audit.lines import AUTO, LINES, PROPERTY
from schedule_audit.operators.cleaning import clean_rows
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming import monitors
from schedule_audit.streaming.batches import BatchLog
from schedule_audit.streaming.errors import StreamingErrorsJob
from schedule_audit.streaming.ingest import StreamingExportsJob, stream_export_ingest
from schedule_audit.streaming.replay import process_available_data
from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_sql

NUM_BATCHES = 3


class HashBatchSplitter:
    """Split each table into micro-batches by hash, so that each key spans multiple batches."""

    def __init__(self, spark, data_folder, scratch_dir):
        self.spark = spark
        self.scratch = scratch_dir
        self.inboxes = {}
        self.tables = Tables(spark, data_folder)
        self.out = str(scratch_dir / "job")

    def stream(self, df):
        input_dir = self.scratch / f"inbox{len(self.inboxes)}"
        input_dir.mkdir()
        self.inboxes[str(input_dir)] = df
        return self.spark.readStream.schema(df.schema).parquet(str(input_dir))

    def deliver(self, batch_id):
        for input_dir, df in self.inboxes.items():
            batch_df = df.filter(pmod(F.hash(df.columns[0]), NUM_BATCHES) == batch_id)
            batch_df.write.parquet(input_dir, mode="append")

    def run(self, job, first_batch=0):
        for batch_id in range(first_batch, NUM_BATCHES):
            self.deliver(batch_id)
            process_available_data(job)
        return job.read()

    def expected(self, query_name):
        return run_sql(self.tables.folder, duckdb_sql(query_name))


@pytest.fixture
def feed(spark, odd_folder, tmp_path):
    return HashBatchSplitter(spark, odd_folder, tmp_path)


def test_errors_are_appended_exactly_once(feed):
    buildings_df = clean_rows(
        feed.stream(feed.tables.archived_rows(PROPERTY)), PROPERTY.layout
    )
    job = StreamingErrorsJob(buildings_df, PROPERTY.rules, feed.out)
    assert_same_rows(feed.run(job), feed.expected("stream_building_errors"))


def test_duplicate_vehicle_ids(feed):
    job = monitors.track_duplicate_vehicle_ids(
        feed.stream(feed.tables.archived_rows(AUTO)), feed.out
    )
    assert job.read().collect() == []
    assert_same_rows(feed.run(job), feed.expected("stream_vehicle_id_duplicates"))


def test_hourly_landings(feed):
    job = monitors.track_hourly_landings(
        feed.stream(feed.tables.archived_rows(PROPERTY)), feed.out
    )
    assert_same_rows(feed.run(job), feed.expected("stream_landing_windows"))


def test_snapshot_compacts_earlier_updates(feed):
    job = monitors.track_duplicate_vehicle_ids(
        feed.stream(feed.tables.archived_rows(AUTO)), feed.out
    )
    job.batches_per_snapshot = 2
    assert_same_rows(feed.run(job), feed.expected("stream_vehicle_id_duplicates"))
    assert job.snapshots.last_complete() == 1


def test_vehicle_count_variance(feed):
    vehicles_df = feed.tables.archived_rows(AUTO)
    pages_df = feed.tables.summary_pages()
    job = monitors.track_vehicle_count_variance(
        feed.stream(vehicles_df), feed.stream(pages_df), feed.out
    )
    assert_same_rows(feed.run(job), feed.expected("stream_control_variance"))


def test_crash_between_write_and_checkpoint_commit_creates_no_duplicates(
    feed, monkeypatch
):
    job = monitors.track_member_totals(
        feed.stream(feed.tables.archived_rows(PROPERTY)), feed.out
    )
    original_write = BatchLog.write

    def write_then_crash(*args):
        original_write(*args)
        raise ConnectionError

    feed.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", write_then_crash)
        process_available_data(job)
    status_df = monitors.compute_coverage_status(
        feed.run(job, first_batch=1), feed.tables.roster(PROPERTY)
    )
    assert_same_rows(status_df, feed.expected("stream_coverage_status"))


def test_latest_landing_is_kept_regardless_of_arrival_order(feed):
    job = StreamingExportsJob(feed.stream(feed.tables.export_files()), feed.out)
    feed.run(job)
    latest_landings = brute_force.get_current_landings(
        read_rows(feed.tables.folder, "export_files")
    )
    for line in LINES:
        assert_same_rows(
            job.rows(line).drop("unreadable"),
            brute_force.export_rows(latest_landings, line),
        )


def test_export_ingest_reports_latest_file_and_counts_per_export(spark, folder):
    key_cols = "as_of", "download_id", "file_name"
    landings_by_key = brute_force.group(
        read_rows(folder, "export_files"), lambda f: tuple(map(f.get, key_cols))
    )
    expected = []
    for landings in landings_by_key.values():
        (latest_landing,) = brute_force.get_current_landings(landings)
        for line in LINES:
            if latest_landing["file_name"] == line.export_name:
                member_ids = [
                    row["member_id"]
                    for row in brute_force.export_rows([latest_landing], line)
                ]
                counts = len(landings), len(member_ids), len(set(member_ids) - {None})
                expected.append(
                    {name: latest_landing[name] for name in (*key_cols, "file_id")}
                    | dict(zip(["landings", "row_count", "members"], counts))
                )
    assert_same_rows(stream_export_ingest(spark, folder), expected)
