"""Two-way reconciliation of a schedule against its roster.

Within each run, the schedule's cleaned member id must equal the roster's id as stored. Null ids
never match, so they are always reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.operators.duplicates import distinct_rows
from schedule_audit.operators.joins import lookup_join, sparse_join
from schedule_audit.operators.reshape import union_labelled
from schedule_audit.sources.tables import Tables

# Error report labels for the two mismatch types.
MISSING_LABEL = "In Force but not in Download"
UNCOVERED_LABEL = "In Download but not In Force"


def compute_member_coverage(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per run and member id in either input, reading only the key columns.

    Each row has the member's `asset_rows` count and the flags `uncovered` (assets but no roster
    row) and `missing` (a roster row but no assets). Both flags can be true for a null id.
    """
    keys_by_source = {
        True: schedule.select(*MEMBER_KEY),
        False: roster.select(*MEMBER_KEY),
    }
    return (
        union_labelled("is_asset", keys_by_source)
        .groupBy(*MEMBER_KEY)
        .agg(
            count_if("is_asset").alias("asset_rows"),
            expr("any(NOT is_asset) AS listed"),
        )
        .withColumn(
            "matched", expr("asset_rows > 0 AND listed AND member_id IS NOT NULL")
        )
        .selectExpr(
            *MEMBER_KEY,
            "asset_rows",
            "asset_rows > 0 AND NOT matched AS uncovered",
            "listed AND NOT matched AS missing",
        )
    )


def find_mismatched_members(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the uncovered or missing rows of `compute_member_coverage`, materialized for reuse."""
    return materialize(
        compute_member_coverage(schedule, roster).filter("uncovered OR missing")
    )


def find_members_without_assets(
    roster: DataFrame, member_coverage: DataFrame
) -> DataFrame:
    """Return the distinct roster rows, with all columns, for members flagged as `missing`."""
    missing_keys = member_coverage.filter("missing").select(*MEMBER_KEY)
    members = lookup_join(roster, missing_keys, MEMBER_KEY, "inner", match_nulls=True)
    distinct_members = distinct_rows(
        members, [*MEMBER_KEY, *roster.drop(*MEMBER_KEY).columns]
    )
    return distinct_members.withColumn("error_type", lit(MISSING_LABEL))


def uncovered_rows(schedule: DataFrame, member_coverage: DataFrame) -> DataFrame:
    """Return the rows of members flagged as `uncovered`, without shuffling other members' rows."""
    uncovered_keys = member_coverage.filter("uncovered").select(*MEMBER_KEY)
    return sparse_join(schedule, uncovered_keys, MEMBER_KEY, "inner", match_nulls=True)


def find_assets_without_coverage(
    schedule: DataFrame, member_coverage: DataFrame, line: Line
) -> DataFrame:
    """Return the distinct records from `uncovered_rows`, ignoring lineage columns."""
    records = distinct_rows(
        uncovered_rows(schedule, member_coverage),
        ["as_of", *line.record_columns(schedule)],
    )
    return records.withColumn("error_type", lit(UNCOVERED_LABEL))


def _query_members_without_assets(tables: Tables, line: Line) -> DataFrame:
    roster = tables.archived_roster(line)
    return find_members_without_assets(
        roster, compute_member_coverage(tables.schedule(line), roster)
    )


def _query_assets_without_coverage(tables: Tables, line: Line) -> DataFrame:
    schedule = tables.schedule(line)
    return find_assets_without_coverage(
        schedule, compute_member_coverage(schedule, tables.roster(line)), line
    )


@query
def members_without_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """List members with property coverage in force but no building in the run's exports."""
    return _query_members_without_assets(Tables(spark, folder), PROPERTY)


@query
def members_without_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """List members with auto coverage in force but no vehicle in the run's exports."""
    return _query_members_without_assets(Tables(spark, folder), AUTO)


@query
def buildings_without_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List exported buildings whose member has no property coverage in force."""
    return _query_assets_without_coverage(Tables(spark, folder), PROPERTY)


@query
def vehicles_without_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List exported vehicles whose member has no auto coverage in force."""
    return _query_assets_without_coverage(Tables(spark, folder), AUTO)
