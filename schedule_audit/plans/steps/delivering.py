"""Queries that run each building feed transformation and each sink in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.catalog import query
from schedule_audit.cluster import new_scratch_path
from schedule_audit.lines import AUTO
from schedule_audit.operators import reshape
from schedule_audit.operators.runs import get_run_dates
from schedule_audit.plans.publishing import feeds
from schedule_audit.plans.publishing.publisher import Publisher
from schedule_audit.plans.publishing.report import write_archive_report
from schedule_audit.plans.reconciliation.totals import METRIC_TYPES
from schedule_audit.sinks.csv_feed import LatestCsvFeed
from schedule_audit.sources.tables import Tables


@query
def enrich_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Join buildings to the territory lookup, returning one row per feed row."""
    tables = Tables(spark, folder)
    joined_df = feeds.join_territory(tables.buildings(), tables.territory())
    return joined_df.select("row_id", "as_of", "member_id", "county", "wind_territory")


@query
def stamp_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Prepend the feed's as-of date column to the cleaned buildings."""
    return reshape.stamp_as_of(_load_building_records(spark, folder))


@query
def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the cleaned building columns that are not in the warehouse schema."""
    return reshape.drop_columns(
        _load_building_records(spark, folder), feeds.DROPPED_COLUMNS
    )


@query
def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the cleaned building columns to match the warehouse schema."""
    return reshape.rename_columns(
        _load_building_records(spark, folder), feeds.RENAMED_COLUMNS
    )


@query
def add_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Add placeholders to the cleaned buildings for columns that no export populates."""
    return reshape.add_constants(
        _load_building_records(spark, folder), feeds.PLACEHOLDERS
    )


@query
def place_column(spark: SparkSession, folder: str) -> DataFrame:
    """Move the cleaned buildings' address id to the last column, as the warehouse expects."""
    buildings_df = _load_building_records(spark, folder)
    return reshape.place_column(
        buildings_df, "address_id", len(buildings_df.columns) - 1
    )


@query
def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the error report for all archived runs and read back its comparison section."""
    report = write_archive_report(
        Tables(spark, folder), new_scratch_path(spark, "report")
    )
    metrics_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()
    )
    return report.sections["compare"].read(f"as_of date, {metrics_ddl}")


@query
def snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot each run's vehicle feed, bypassing the quality gate, and read all snapshots back."""
    vehicles_df = Tables(spark, folder).vehicles()
    publisher = Publisher(
        feeds.build_vehicle_feed(vehicles_df), AUTO, new_scratch_path(spark, "feeds")
    )
    publisher.archive(get_run_dates(vehicles_df))
    return publisher.read_archive()


@query
def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vehicle feeds of all runs as one CSV dataset and read it back."""
    feed_df = feeds.vehicle_feed(spark, folder)
    sink = LatestCsvFeed(spark, new_scratch_path(spark, "csv"))
    sink.replace(feed_df)
    return sink.read(feed_df.schema)


def _load_building_records(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).buildings().drop("download_id", "landed_at")
