"""Running totals over streams of raw rows and summary pages.

Each monitor is a single streaming aggregation. Partial aggregation runs before the shuffle, so a
hot key uses one state row like any other key. Results do not depend on row order or batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import insurable_value, parse_count_label, total
from schedule_audit.functions.text import clean_identifier
from schedule_audit.layouts import DOWNLOAD_KEY, MEMBER_KEY, TOTAL_TYPE, VALUE_COLUMNS
from schedule_audit.lines import AUTO, PROPERTY
from schedule_audit.operators.cleaning import clean_identifiers
from schedule_audit.operators.reshape import union_labelled
from schedule_audit.operators.runs import filter_to_runs_of
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming.batches import StreamingAggregate
from schedule_audit.streaming.replay import Replay

_SECONDS_PER_DAY = 86_400


def track_duplicate_vehicle_ids(vehicles: DataFrame, folder: str) -> StreamingAggregate:
    """Track duplicate vehicle ids per run, with the first occurrence of each in file order."""
    keys = ["as_of", "vehicle_id"]
    counts = (
        _with_new_download_markers(vehicles, keys)
        .groupBy(*keys)
        .agg(
            count_if("is_row").alias("occurrences"),
            count_if(~col("is_row")).alias("downloads"),
            F.min("row_id").alias("first_row_id"),
            clean_identifier(min_by("member_id", "row_id")).alias("first_member_id"),
        )
    )
    return StreamingAggregate(counts.filter("occurrences > 1"), keys, folder)


def track_hourly_landings(buildings: DataFrame, folder: str) -> StreamingAggregate:
    """Track rows, downloads and insurable value per run and UTC hour, flagging late windows."""
    keys = ["as_of", "window_start"]
    hourly_totals = (
        buildings.withColumn("window_start", window("landed_at", "1 hour")["start"])
        .transform(_with_new_download_markers, keys)
        .groupBy(*keys)
        .agg(
            count_if("is_row").alias("row_count"),
            count_if(~col("is_row")).alias("downloads"),
            total(insurable_value()).alias("insurable_value"),
        )
    )
    utc_day = floor(unix_seconds("window_start") / _SECONDS_PER_DAY)
    return StreamingAggregate(
        hourly_totals.withColumn("late", utc_day > unix_date("as_of")), keys, folder
    )


def track_vehicle_count_variance(
    vehicles: DataFrame, pages: DataFrame, folder: str
) -> StreamingAggregate:
    """Track each download's vehicle count minus the control count on its latest summary page.

    The streams are unioned to avoid the buffering that a stream-stream join would require.
    """
    is_row = col("is_row")
    page = struct(
        "saved_at", "page_id", parse_count_label("count_label").alias("count")
    )
    status = (
        when(bool_and(is_row), "awaiting_page")
        .when(~bool_or(is_row), "awaiting_rows")
        .otherwise("paired")
    )
    computed_count = count("vehicle_id")
    control_count = F.max(when(~is_row, page))["count"]
    variance = (
        union_labelled("is_row", {True: vehicles, False: pages})
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            computed_count.alias("computed_count"),
            control_count.alias("control_count"),
            (computed_count - control_count).alias("variance"),
            status.alias("status"),
        )
    )
    return StreamingAggregate(variance, DOWNLOAD_KEY, folder)


def track_member_totals(buildings: DataFrame, folder: str) -> StreamingAggregate:
    """Track the building count and total insurable value per run and member."""
    totals = (
        clean_identifiers(buildings, ["member_id"])
        .groupBy(*MEMBER_KEY)
        .agg(
            count("*").alias("buildings"),
            total(insurable_value()).alias("insurable_value"),
        )
    )
    return StreamingAggregate(totals, MEMBER_KEY, folder)


def compute_coverage_status(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Reconcile stored `track_member_totals` output with the roster, for runs that have data."""
    in_force = (
        filter_to_runs_of(roster, totals)
        .select(*MEMBER_KEY, lit(True).alias("in_force"))
        .distinct()
    )
    status = (
        when(isnull("buildings"), "missing")
        .when(isnull("in_force"), "uncovered")
        .otherwise("covered")
    )
    return totals.join(in_force, list(MEMBER_KEY), "full").select(
        *MEMBER_KEY,
        status.alias("status"),
        zeroifnull("buildings").alias("buildings"),
        zeroifnull("insurable_value").cast(TOTAL_TYPE).alias("insurable_value"),
    )


class StreamingCoverageJob:
    """Tracks member totals and computes coverage status against a static roster at read time."""

    def __init__(self, buildings: DataFrame, roster: DataFrame, folder: str) -> None:
        self.totals = track_member_totals(buildings, folder)
        self.roster = roster

    def writer(self) -> DataStreamWriter:
        return self.totals.writer()

    def read(self) -> DataFrame:
        return compute_coverage_status(self.totals.read(), self.roster)


def _with_new_download_markers(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the rows (`is_row` true) with one marker (`is_row` false) per key and download.

    Streaming aggregations do not support distinct counts, but counting the markers gives the
    exact number of distinct downloads.
    """
    markers = rows.select(*keys, "download_id").dropDuplicates()
    return union_labelled("is_row", {True: rows, False: markers})


@query
def stream_vehicle_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all vehicle rows and return the ids that are duplicated within a run."""
    archive = Tables(spark, folder).archived_rows(AUTO)
    replay = Replay(spark)
    vehicles = replay.stream(
        archive, "landed_at", [*DOWNLOAD_KEY, "row_id", "vehicle_id", "member_id"]
    )
    return replay.run(track_duplicate_vehicle_ids(vehicles, replay.folder))


@query
def stream_landing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly ingestion progress per run, flagging data that arrived after the run date."""
    archive = Tables(spark, folder).archived_rows(PROPERTY)
    replay = Replay(spark)
    buildings = replay.stream(
        archive, "landed_at", [*DOWNLOAD_KEY, "landed_at", *VALUE_COLUMNS]
    )
    return replay.run(track_hourly_landings(buildings, replay.folder))


@query
def stream_control_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each download's vehicle count variance, updated as rows and summary pages arrive."""
    tables = Tables(spark, folder)
    replay = Replay(spark)
    vehicles = replay.stream(
        tables.archived_rows(AUTO), "landed_at", [*DOWNLOAD_KEY, "vehicle_id"]
    )
    pages = replay.stream(
        tables.summary_pages(),
        "saved_at",
        [*DOWNLOAD_KEY, "page_id", "saved_at", "count_label"],
    )
    return replay.run(track_vehicle_count_variance(vehicles, pages, replay.folder))


@query
def stream_coverage_status(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each member's buildings with the roster to detect mismatches before a run ends."""
    tables = Tables(spark, folder)
    replay = Replay(spark)
    archive = tables.archived_rows(PROPERTY)
    buildings = replay.stream(archive, "landed_at", [*MEMBER_KEY, *VALUE_COLUMNS])
    return replay.run(
        StreamingCoverageJob(buildings, tables.roster(PROPERTY), replay.folder)
    )
