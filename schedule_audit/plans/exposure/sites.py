"""Location outlier detection: buildings whose coordinates are far from the rest of their site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.coordinates import great_circle_distance
from schedule_audit.layouts import SITE_KEY
from schedule_audit.operators.joins import lookup_join
from schedule_audit.operators.ranking import compute_group_medians
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.plans.exposure.concentration import with_decimal_degrees
from schedule_audit.rules.buildings import OUT_OF_STATE_RULES
from schedule_audit.sources.tables import Tables

SITE_RADIUS_METRES = 1000

# With only two buildings, there is no way to tell which one is the outlier.
_MIN_SITE_ROWS = 3


def find_location_outliers(
    buildings: DataFrame, radius_metres: float = SITE_RADIUS_METRES
) -> DataFrame:
    """Return geolocated rows more than `radius_metres` from their site's centre in the same run.

    The centre is the median latitude and longitude, which is robust to the outliers themselves.
    `pattern_denied` indicates whether the coordinate rules already flag the row.
    """
    coordinate_columns = ["lat_degrees", "lon_degrees"]
    geolocated = materialize(
        with_decimal_degrees(with_failed_rules(buildings, OUT_OF_STATE_RULES))
        .filter("member_id <> '' AND site_id <> ''")
        .dropna(subset=coordinate_columns)
        .selectExpr(
            "row_id",
            *SITE_KEY,
            *coordinate_columns,
            "size(failed_rules) > 0 AS pattern_denied",
        )
    )
    site_centres = (
        compute_group_medians(
            geolocated.unpivot(SITE_KEY, coordinate_columns, "axis", "value"),
            [*SITE_KEY, "axis"],
            "value",
        )
        .filter(col("size") >= _MIN_SITE_ROWS)
        .groupBy(*SITE_KEY)
        .agg(
            F.max("size").alias("site_rows"),
            expr("max(median) FILTER (WHERE axis = 'lat_degrees') AS centre_lat"),
            expr("max(median) FILTER (WHERE axis = 'lon_degrees') AS centre_lon"),
        )
    )
    distance = great_circle_distance(
        *coordinate_columns, "centre_lat", "centre_lon"
    ).alias("distance_metres")
    return (
        lookup_join(geolocated, site_centres, SITE_KEY, "inner")
        .select("row_id", *site_centres.columns, distance, "pattern_denied")
        .filter(col("distance_metres") > radius_metres)
    )


@query
def misplaced_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Find buildings over 1 km from their site's centre, which the state bounds check can miss."""
    return find_location_outliers(Tables(spark, folder).buildings())
