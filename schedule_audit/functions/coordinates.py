"""Expressions for coordinates in hemisphere, degrees and minutes format, such as `N 30 15.250`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    radians,
    sin,
    sqrt,
    substring_index,
    when,
)

# In metres.
EARTH_RADIUS = 6_371_000

_MINUTES_PATTERN = r"[0-5]?\d(?:\.\d+)?"
_ZERO_MINUTES_PATTERN = r"0?0(?:\.0+)?"
_LATITUDE_PATTERN = (
    rf"\A[NS] (?:0?[0-8]?\d {_MINUTES_PATTERN}|0?90 {_ZERO_MINUTES_PATTERN})\z"
)
_LONGITUDE_PATTERN = (
    rf"\A[EW] (?:(?:0?\d?\d|1[0-7]\d) {_MINUTES_PATTERN}|180 {_ZERO_MINUTES_PATTERN})\z"
)


def latitude_degrees(text: Column) -> Column:
    """Parse a latitude into decimal degrees (south is negative); null if the text is invalid."""
    return when(text.rlike(_LATITUDE_PATTERN), _to_decimal_degrees(text, negative="S"))


def longitude_degrees(text: Column) -> Column:
    """Parse a longitude into decimal degrees (west is negative); null if the text is invalid."""
    return when(text.rlike(_LONGITUDE_PATTERN), _to_decimal_degrees(text, negative="W"))


def great_circle_distance(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance in metres between two points given in decimal degrees."""

    def haversine(left_col: str, right_col: str) -> Column:
        return sin(radians(col(left_col) - col(right_col)) / 2) ** 2

    cos_product = cos(radians(lat)) * cos(radians(other_lat))
    half_chord = sqrt(
        haversine(lat, other_lat) + cos_product * haversine(lon, other_lon)
    )
    return 2 * EARTH_RADIUS * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def _to_decimal_degrees(text: Column, negative: str) -> Column:
    degrees = substring_index(substring_index(text, " ", 2), " ", -1).try_cast("int")
    magnitude = degrees + substring_index(text, " ", -1).try_cast("double") / 60
    return when(text.startswith(negative), 0 - magnitude).otherwise(magnitude)
