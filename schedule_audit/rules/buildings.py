"""The 15 built-in validation rules for buildings.

Error report users filter on the labels, so their irregular spelling must be preserved.
"""

from __future__ import annotations

from schedule_audit.layouts import ALARM_COLUMNS
from schedule_audit.rules.checks import (
    NotMatches,
    InRange,
    Matches,
    OneOf,
    Required,
    Rule,
    Unique,
    sort_rules_by_number,
)

EARLIEST_YEAR_BUILT = 1846
CONSTRUCTION_COLUMNS = (
    "wall_type",
    "heating",
    "cooling",
    "roof_material",
    "roof_pitch",
)

# The insured state, its ZIP codes, and patterns for out-of-state coordinates: latitudes outside
# N 25 to 36 and longitudes outside W 093 to 106. These match strings, not numeric values.
HOME_STATE_CODE = "TX"
HOME_ZIP_PATTERN = "^7[0-9]{4}"
DENIED_LATITUDE_PATTERN = "N (23|(2[0124]|3[7-9]|[14-9]).)"
DENIED_LONGITUDE_PATTERN = "W (0[0-8]|09[0-2]|10[7-9]|1[1-9]|[2-9])."

# SQL predicates for conditionally required fields, and the columns they reference.
CONDITION_COLUMNS = ("inspected_on", "building_value", "building_name")
_IS_INSPECTED = "inspected_on IS NOT NULL"
_IS_RECENTLY_INSPECTED = "inspected_on > DATE '2008-01-01'"
_HAS_VALUE = "building_value IS DISTINCT FROM 0"
_IS_STRUCTURE = "(building_name RLIKE '(?i)land improvement') IS NOT TRUE"

SCOPE_RULE = Rule(
    1, "building_scope_missing", "Property-Scope of Service", Required(["scope"])
)

RANGE_RULES = (
    Rule(
        2,
        "building_year_range",
        "Property-Year Built",
        InRange("year_built", EARLIEST_YEAR_BUILT, "year(as_of)"),
    ),
    Rule(
        4,
        "building_protection_range",
        "Property-Protection Class Error",
        InRange("protection_class", 1, 10),
    ),
)

INSPECTION_RULES = (
    Rule(
        3,
        "building_alarm_missing",
        "Property-Alarm Error",
        Required(ALARM_COLUMNS),
        when=f"{_IS_INSPECTED} AND {_IS_STRUCTURE}",
    ),
    Rule(
        5,
        "building_iso_missing",
        "ISOClass Error",
        Required(["iso_class"]),
        when=f"{_IS_RECENTLY_INSPECTED} AND {_HAS_VALUE} AND {_IS_STRUCTURE}",
    ),
    Rule(
        6,
        "building_construction_missing",
        "Alarm Error, Error,WallType Error,Heating Error, Cooling Error, RoofMaterial Error, or RoofPitch Error",
        Required(CONSTRUCTION_COLUMNS),
        when=f"{_IS_RECENTLY_INSPECTED} AND {_IS_STRUCTURE}",
    ),
)

ADDRESS_RULES = (
    Rule(
        7,
        "building_address_missing",
        "Property-BuildingAddress1",
        Required(["address1"]),
    ),
    Rule(8, "building_city_missing", "Property-BuildingCity", Required(["city"])),
    Rule(
        9,
        "building_state_invalid",
        "Property-BuildingState",
        OneOf("state", [HOME_STATE_CODE], null_fails=True),
    ),
    Rule(
        10,
        "building_zip_invalid",
        "Property-BuildingZip",
        Matches("zip", HOME_ZIP_PATTERN, null_fails=True),
    ),
)

MISSING_COORDINATE_RULES = (
    Rule(
        11,
        "building_latitude_missing",
        "Property-Latitude Null Error",
        Required(["latitude"]),
        when=f"{_IS_RECENTLY_INSPECTED} AND {_HAS_VALUE}",
    ),
    Rule(
        13,
        "building_longitude_missing",
        "Property-Longitude Null Error",
        Required(["longitude"]),
        when=f"{_IS_RECENTLY_INSPECTED} AND {_HAS_VALUE}",
    ),
)

OUT_OF_STATE_RULES = (
    Rule(
        12,
        "building_latitude_bounds",
        "Property-Latitude Out of Bounds Error",
        NotMatches("latitude", DENIED_LATITUDE_PATTERN),
    ),
    Rule(
        14,
        "building_longitude_bounds",
        "Property-Longitude Out of Bounds Error",
        NotMatches("longitude", DENIED_LONGITUDE_PATTERN),
    ),
)

ASSET_ID_RULE = Rule(
    15,
    "building_id_duplicate",
    "Property-Asset ID Duplicate",
    Unique(["asset_id"], nulls="fail"),
)

BASIC_RULES = (SCOPE_RULE, *RANGE_RULES)
COORDINATE_RULES = sort_rules_by_number(*MISSING_COORDINATE_RULES, *OUT_OF_STATE_RULES)
BUILDING_RULES = sort_rules_by_number(
    *BASIC_RULES, *INSPECTION_RULES, *ADDRESS_RULES, *COORDINATE_RULES, ASSET_ID_RULE
)
