"""Transform the building and vehicle schedules into the warehouse feed schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.catalog import query
from schedule_audit.layouts import (
    ALARM_COLUMNS,
    BUILDING_EXPORT_LAYOUT,
    UNDECLARED_COLUMN,
    VEHICLE_EXPORT_LAYOUT,
)
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.operators.joins import lookup_join
from schedule_audit.operators.reshape import (
    add_constants,
    pack_columns_into_array,
    drop_columns,
    place_column,
    rename_columns,
    select_columns,
    stamp_as_of,
)
from schedule_audit.sources.tables import Tables

# Mapping to the warehouse's building schema: columns to drop and rename, placeholders for columns
# no export populates, and the zero-based position of the first placeholder. The address ID is last.
DROPPED_COLUMNS = ("region_code", "roof_age")
RENAMED_COLUMNS = {
    "group_id": "expr1",
    "contract_id": "expr2",
    "contract_name": "expr3",
}
PLACEHOLDERS = {
    "original_id": 0,
    "previous_crn": "999999",
    "schedule_date": "1/1/1900",
    "campus_type": "None",
}
ORIGINAL_ID_POSITION = 56

# Maps each column name to its header in the published files.
FEED_HEADERS = {
    PROPERTY: {
        **BUILDING_EXPORT_LAYOUT.headers,
        "asof_date": "AsofDate",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "expr1": "Expr1",
        "expr2": "Expr2",
        "expr3": "Expr3",
        "county": "County",
        "original_id": "Original_ID",
        "wind_territory": "Wind Territory",
        "previous_crn": "Previous_CRN",
        "schedule_date": "Schedule_Date",
        "campus_type": "Campus_Type",
        UNDECLARED_COLUMN: "Undeclared",
    },
    AUTO: {
        **VEHICLE_EXPORT_LAYOUT.headers,
        "asof_date": "AsofDate",
        UNDECLARED_COLUMN: "Undeclared",
    },
}


def join_territory(buildings: DataFrame, territory: DataFrame) -> DataFrame:
    """Inner join buildings to the territory lookup, which may have zero or many rows per member."""
    lookup_df = select_columns(territory, ["member_id", "county", "wind_territory"])
    return lookup_join(buildings, lookup_df, ["member_id"], "inner")


def build_building_feed(buildings: DataFrame, territory: DataFrame) -> DataFrame:
    """Build the 62-column building feed, plus any undeclared cells and the `as_of` partition key."""
    feed = (
        select_columns(buildings, [*PROPERTY.record_columns(buildings), "as_of"])
        .transform(join_territory, territory)
        .transform(stamp_as_of)
        .transform(drop_columns, DROPPED_COLUMNS)
        .transform(rename_columns, RENAMED_COLUMNS)
        .transform(add_constants, PLACEHOLDERS)
    )
    for name in ("address_id", UNDECLARED_COLUMN, "as_of"):
        if name in feed.columns:
            feed = place_column(feed, name, len(feed.columns) - 1)
    return place_column(feed, "original_id", ORIGINAL_ID_POSITION)


def build_vehicle_feed(vehicles: DataFrame) -> DataFrame:
    """Build the 12-column vehicle feed, plus any undeclared cells and the `as_of` partition key."""
    return (
        select_columns(vehicles, [*AUTO.record_columns(vehicles), "as_of"])
        .transform(stamp_as_of)
        .transform(drop_columns, ["site_id"])
    )


def build_feeds(
    schedules: Mapping[Line, DataFrame], territory: DataFrame
) -> dict[Line, DataFrame]:
    """Build the feed for each coverage line."""
    return {
        PROPERTY: build_building_feed(schedules[PROPERTY], territory),
        AUTO: build_vehicle_feed(schedules[AUTO]),
    }


@query
def building_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every run's buildings in the warehouse schema, without applying the gate."""
    tables = Tables(spark, folder)
    feed = build_building_feed(tables.buildings(), tables.territory())
    return pack_columns_into_array(feed, ALARM_COLUMNS, "alarms").drop("as_of")


@query
def vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every run's vehicles in the warehouse schema, without applying the gate."""
    return build_vehicle_feed(Tables(spark, folder).vehicles()).drop("as_of")
