"""Geographic concentration of insured value: building locations and single-event exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from schedule_audit.catalog import query
from schedule_audit.functions.coordinates import latitude_degrees, longitude_degrees
from schedule_audit.functions.numbers import insurable_value, total
from schedule_audit.layouts import MEMBER_KEY, TOTAL_TYPE
from schedule_audit.operators.proximity import (
    cluster_by_distance,
    aggregate_within_radius,
    with_cartesian_position,
)
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.rules.buildings import OUT_OF_STATE_RULES
from schedule_audit.sources.tables import Tables

BLAST_RADIUS_METRES = 200
FIRE_GAP_METRES = 50

# Bounding box of the insured state, which the coordinate rules approximate with text patterns.
_IN_BOUNDS = "lat_degrees >= 25 AND lat_degrees < 37 AND lon_degrees <= -93 AND lon_degrees > -107"


def with_decimal_degrees(buildings: DataFrame) -> DataFrame:
    """Add `lat_degrees` and `lon_degrees`, each null if its source text cannot be parsed."""
    return buildings.withColumns(
        {
            "lat_degrees": latitude_degrees(col("latitude")),
            "lon_degrees": longitude_degrees(col("longitude")),
        }
    )


def compute_nearby_exposure(
    buildings: DataFrame, radius_metres: float = BLAST_RADIUS_METRES
) -> DataFrame:
    """Aggregate rows, value and members within `radius_metres` of each geolocated building, per run."""
    nearby = aggregate_within_radius(
        _get_geolocated_buildings(buildings),
        ["as_of"],
        radius_metres,
        "value",
        "member_id",
    )
    return nearby.select(
        "row_id",
        "as_of",
        "nearby_rows",
        col("nearby_amount").cast(TOTAL_TYPE).alias("nearby_value"),
        col("nearby_owners").alias("nearby_members"),
    )


def compute_zone_totals(
    buildings: DataFrame, max_gap_metres: float = FIRE_GAP_METRES
) -> DataFrame:
    """Cluster each run's geolocated buildings into zones and return the totals per zone.

    Buildings within `max_gap_metres` of each other belong to the same zone, transitively.
    """
    return (
        cluster_by_distance(
            _get_geolocated_buildings(buildings), ["as_of"], max_gap_metres
        )
        .groupBy("as_of", "component")
        .agg(
            F.min("row_id").alias("zone_id"),
            count("*").alias("buildings"),
            count_distinct("member_id").alias("members"),
            total("value").alias("insurable_value"),
        )
        .select("zone_id", "as_of", "buildings", "members", "insurable_value")
    )


def _get_geolocated_buildings(buildings: DataFrame) -> DataFrame:
    coordinate_columns = ("lat_degrees", "lon_degrees")
    value = insurable_value().alias("value")
    df = with_decimal_degrees(buildings).select(
        "row_id", *MEMBER_KEY, value, *coordinate_columns
    )
    return with_cartesian_position(df, *coordinate_columns)


@query
def coordinate_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each building's decimal degrees with its bounding-box and text-pattern check results."""
    buildings = with_failed_rules(Tables(spark, folder).buildings(), OUT_OF_STATE_RULES)
    return with_decimal_degrees(buildings).selectExpr(
        "row_id",
        "as_of",
        "lat_degrees",
        "lon_degrees",
        f"if(lat_degrees IS NULL OR lon_degrees IS NULL, NULL, {_IN_BOUNDS}) AS in_bounds",
        "size(failed_rules) > 0 AS pattern_denied",
    )


@query
def exposure_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insured value within 200 metres of each building."""
    return compute_nearby_exposure(Tables(spark, folder).buildings())


@query
def fire_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of buildings close enough for a fire to spread, with the value of each."""
    return compute_zone_totals(Tables(spark, folder).buildings())
