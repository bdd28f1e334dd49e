"""The five built-in validation rules for vehicles."""

from __future__ import annotations

from datetime import date

from schedule_audit.rules.checks import (
    ContainsAny,
    InRange,
    Rule,
    Unique,
    sort_rules_by_number,
)

# The publisher's vehicle classes and their descriptions. TT3 has two spellings.
CLASS_CODES = ("BB1", "BB2", "CC1", "EV1", "MM1", "TT1", "TT2", "TT3")
CLASS_DESCRIPTIONS = (
    "BB1 - BUS SEATING 1 - 20",
    "BB2 - BUS SEATING 21+",
    "CC1 - CAR / SUV",
    "EV1 - EMERGENCY OR HIGHLY MODIFIED SERVICE VEHICLE",
    "MM1 - MOBILE EQUIPMENT",
    "TT1 - TRUCK / VAN (0 - 5 TON)",
    "TT2 - LARGE TRUCK 5+ TONS",
    "TT3 - TRAILER / MOTORCYCLE",
    "TT3 - TRAILER /MOTORCYCLE",
)

# Models go on sale up to two years early, and 1900-01-01 is the sentinel for an unknown date.
PLAUSIBLE_MODEL_YEAR = InRange("model_year", 1937, "year(as_of) + 2")
PLAUSIBLE_ACQUISITION = InRange(
    "acquired_on", date(1957, 1, 1), "as_of", exempt=[date(1900, 1, 1)]
)

CLASS_RULES = (
    Rule(
        1,
        "vehicle_description_invalid",
        "Vehicle- Description Error",
        ContainsAny("description", CLASS_DESCRIPTIONS, null_fails=True),
    ),
    Rule(
        4,
        "vehicle_type_invalid",
        "Vehicle- Type Error",
        ContainsAny("vehicle_type", CLASS_CODES),
    ),
)

DATE_RULES = (
    Rule(2, "vehicle_year_range", "Vehicle- Year Error", PLAUSIBLE_MODEL_YEAR),
    Rule(
        3,
        "vehicle_acquired_range",
        "Vehicle- Date Acquired Error",
        PLAUSIBLE_ACQUISITION,
    ),
)

VEHICLE_ID_RULE = Rule(
    5,
    "vehicle_id_duplicate",
    "Vehicle-Vehicle ID Duplicate",
    Unique(["vehicle_id"], nulls="match"),
)

VEHICLE_RULES = sort_rules_by_number(*CLASS_RULES, *DATE_RULES, VEHICLE_ID_RULE)
