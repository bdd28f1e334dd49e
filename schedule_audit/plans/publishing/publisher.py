"""Publish a feed as date-partitioned snapshots for history and a current CSV for the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from schedule_audit.catalog import query
from schedule_audit.cluster import new_scratch_path
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import ALARM_COLUMNS, MEMBER_KEY
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.operators.reshape import pack_columns_into_array
from schedule_audit.operators.runs import filter_to_runs, get_run_dates
from schedule_audit.plans.publishing.feeds import (
    FEED_HEADERS,
    build_building_feed,
    build_vehicle_feed,
)
from schedule_audit.plans.reconciliation.gate import BlockPolicy, compute_gate_decisions
from schedule_audit.sinks.csv_feed import LatestCsvFeed
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.exports import (
    current_files,
    export_rows,
    is_export_of,
    original_files,
)
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)


class Publisher:
    """Writes a line's warehouse-format `feed` to `<out>/<asset>_snapshot` and `<out>/<asset>_csv`.

    With `resume`, skips outputs completed by an earlier publisher that also had `resume` set.
    """

    def __init__(
        self, feed: DataFrame, line: Line, out: str, *, resume: bool = False
    ) -> None:
        self.snapshot_name = f"{line.asset}_snapshot"
        self.csv_name = f"{line.asset}_csv"
        self.snapshots = DatePartitionedTable(
            feed.sparkSession, f"{out}/{self.snapshot_name}", resume
        )
        self.csv = LatestCsvFeed(feed.sparkSession, f"{out}/{self.csv_name}")
        self._names = feed.drop("as_of").columns
        headers = [FEED_HEADERS[line][name] for name in self._names]
        self._rows = feed.select(*self._names, "as_of").toDF(*headers, "as_of")

    def publish(self, runs: Sequence[date]) -> dict[date, int]:
        """Archive `runs`, update the CSV if they include the latest, and return row counts by run."""
        row_counts = self.archive(runs)
        if self.reaches_newest(runs):
            self.make_current(max(runs))
        return row_counts

    def archive(self, runs: Sequence[date]) -> dict[date, int]:
        """Overwrite only the snapshot partitions for `runs`, and return row counts by run."""
        return self.snapshots.replace(self._rows, runs)

    def reaches_newest(self, runs: Sequence[date]) -> bool:
        """Return whether `runs` includes the latest snapshot. Older reruns must not touch the CSV."""
        return max(self.snapshots.runs(), default=None) in runs

    def make_current(self, run: date) -> None:
        """Overwrite the CSV from a run's stored snapshot, so the two stay consistent."""
        snapshot_df = filter_to_runs(
            self.snapshots.read(self._rows.schema), [run]
        ).drop("as_of")
        if self.snapshots.resume:
            self.csv.replace_once(snapshot_df, run.isoformat())
        else:
            self.csv.replace(snapshot_df)

    def read_archive(self) -> DataFrame:
        """Read all snapshots, using internal column names."""
        return self.snapshots.read(self._rows.schema).toDF(*self._names, "as_of")

    def read_current(self) -> DataFrame:
        """Read the CSV with the feed's types and internal column names; empty if never published."""
        return self.csv.read(self._rows.drop("as_of").schema).toDF(*self._names)


def get_unblocked_runs(line: Line, blocked_by_run: Mapping[date, bool]) -> list[date]:
    """Return the runs that pass the gate, oldest first, and log the blocked ones."""
    blocked_runs = sorted(
        run.isoformat() for run in blocked_by_run if blocked_by_run[run]
    )
    if blocked_runs:
        log.warning(
            "coverage mismatches block the %s feed of %s",
            line.asset,
            ", ".join(blocked_runs),
        )
    return sorted(run for run in blocked_by_run if not blocked_by_run[run])


def _publish_archive(tables: Tables, line: Line, feed: DataFrame) -> DataFrame:
    blocked_by_run = compute_gate_decisions(
        tables.schedule(line), tables.roster(line), BlockPolicy.BOTH
    )
    publisher = Publisher(feed, line, new_scratch_path(tables.spark, "feeds"))
    publisher.publish(get_unblocked_runs(line, blocked_by_run))
    return publisher.read_current()


@query
def publish_building_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the building feed for every run that passes the gate, and return the current CSV."""
    tables = Tables(spark, folder)
    feed = build_building_feed(tables.buildings(), tables.territory())
    return pack_columns_into_array(
        _publish_archive(tables, PROPERTY, feed), ALARM_COLUMNS, "alarms"
    )


@query
def publish_vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the vehicle feed for every run that passes the gate, and return the current CSV."""
    tables = Tables(spark, folder)
    return _publish_archive(tables, AUTO, build_vehicle_feed(tables.vehicles()))


@query
def snapshot_same_day_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the original vehicle exports, then reprocess the latest run from its new downloads.

    Returns the archive's row count and total purchase price per run and member.
    """
    files = Tables(spark, folder).export_files().filter(is_export_of(AUTO))
    runs = get_run_dates(files)
    out = new_scratch_path(spark, "rerun")

    initial_publisher = Publisher(
        build_vehicle_feed(export_rows(original_files(files), AUTO)), AUTO, out
    )
    initial_publisher.archive(runs)

    rerun_files = current_files(filter_to_runs(files, runs[-1:]))
    rerun_publisher = Publisher(
        build_vehicle_feed(export_rows(rerun_files, AUTO)), AUTO, out
    )
    rerun_publisher.archive(runs[-1:])

    return (
        rerun_publisher.read_archive()
        .groupBy(*MEMBER_KEY)
        .agg(
            count("*").alias("row_count"),
            total("purchase_price").alias("total_purchase_price"),
        )
    )
