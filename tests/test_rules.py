import json

import pytest
from pyspark.sql.functions import length

from schedule_audit.layouts import EXPORT_ORDER
from schedule_audit.lines import AUTO, PROPERTY
from schedule_audit.operators.validation import tag_violations, with_failed_rules
from schedule_audit.plans.validation.errors import custom_rule_errors
from schedule_audit.rules.checks import FailsWhen, Rule, get_row_level_rules
from schedule_audit.rules.config import UNDERWRITING_RULES_FILE, parse_rules
from schedule_audit.sources.tables import Tables
from tests.records import MAY, building, vehicle
from tests.support import assert_same_rows, to_sorted_tuples

LAND_FIELDS = {"building_name": "Site LAND Improvements"}

# Each case is (field overrides for a valid row, numbers of the rules expected to fail).
BUILDING_CASES = [
    ({}, []),
    ({"scope": None}, [1]),
    ({"scope": ""}, []),
    *(({"year_built": year}, []) for year in (1846, 2024, None)),
    *(({"year_built": year}, [2]) for year in (1845, 2025)),
    ({"sprinkler": None, "inspected_on": None}, []),
    ({"sprinkler": None, "inspected_on": "pending"}, []),
    ({"sprinkler": None, "inspected_on": "1/1/1999"}, [3]),
    ({"entry_alarm": None, "manual_fire_alarm": None}, [3]),
    ({"auto_fire_alarm": None, **LAND_FIELDS}, []),
    ({"auto_fire_alarm": None, "building_name": None}, [3]),
    *(({"protection_class": grade}, []) for grade in (1, 10, None)),
    *(({"protection_class": grade}, [4]) for grade in (0, 11)),
    ({"iso_class": None, "building_value": 0}, []),
    *(({"iso_class": None, "building_value": value}, [5]) for value in (100, -1, None)),
    ({"iso_class": None, "inspected_on": "1/1/2008 11:00:00 PM"}, []),
    ({"iso_class": None, "inspected_on": "1/2/2008"}, [5]),
    ({"iso_class": None, **LAND_FIELDS}, []),
    ({"heating": None, "inspected_on": "1/1/2008"}, []),
    ({"roof_pitch": None, "building_value": 0}, [6]),
    ({"cooling": "None"}, []),
    ({"cooling": None, **LAND_FIELDS}, []),
    ({"address1": None, "city": None}, [7, 8]),
    *(({"state": state}, [9]) for state in ("tx", "OK", None)),
    *(({"zip": code}, []) for code in ("78701-1234", "787011")),
    *(({"zip": code}, [10]) for code in ("7870", "68701", " 78701", None)),
    ({"latitude": None, "longitude": None, "building_value": 0}, []),
    ({"latitude": None, "longitude": None, "inspected_on": "1/1/2008"}, []),
    ({"latitude": None, "longitude": None, **LAND_FIELDS}, [11, 13]),
    *(
        ({"latitude": text}, [])
        for text in ("N 25 00", "N 36 59", "N 24", "N 05 10", "S 30 15")
    ),
    *(
        ({"latitude": text}, [12])
        for text in ("N 24 59", "N 37 00", "N 23", "N 19 00", "N 24\r")
    ),
    *(
        ({"longitude": text}, [])
        for text in ("W 093 00", "W 106 59", "W 107", "E 120 00", "junk")
    ),
    *(({"longitude": text}, [14]) for text in ("W 092 59", "W 107 00", "W 97 44")),
]
VEHICLE_CASES = [
    ({}, []),
    ({"description": " CC1 - CAR / SUV "}, []),
    ({"description": "OLD BB2 - BUS SEATING 21+ X"}, []),
    ({"description": "TT1 - TRUCK / VAN (0 - 5 TON)"}, []),
    ({"description": "TT3 - TRAILER /MOTORCYCLE"}, []),
    *(
        ({"description": text}, [1])
        for text in ("cc1 - car / suv", "BB2 - BUS SEATING 21", None)
    ),
    *(({"model_year": year}, []) for year in (1937, 2026, None)),
    *(({"model_year": year}, [2]) for year in (1936, 2027)),
    *(
        ({"acquired_on": day}, [])
        for day in ("1/1/1900", "1/1/1957", "6/30/2024", "soon", None)
    ),
    *(({"acquired_on": day}, [3]) for day in ("1/2/1900", "12/31/1956", "7/1/2024")),
    *(({"vehicle_type": code}, []) for code in ("EV1", "XTT1X", None)),
    *(({"vehicle_type": code}, [4]) for code in ("TT4", "cc1")),
]


@pytest.mark.parametrize(
    ("line", "valid", "cases"),
    [(PROPERTY, building, BUILDING_CASES), (AUTO, vehicle, VEHICLE_CASES)],
    ids=["buildings", "vehicles"],
)
def test_boundary_cases(tables_of, line, valid, cases):
    tables = tables_of(
        **{f"{line.asset}_rows": [valid(**overrides) for overrides, _ in cases]}
    )
    validated_df = with_failed_rules(
        tables.schedule(line), get_row_level_rules(line.rules)
    )
    failed_rules = dict(to_sorted_tuples(validated_df, "row_id", "failed_rules"))
    assert [
        (overrides, failed_rules[row_id])
        for row_id, (overrides, _) in enumerate(cases, 1)
    ] == cases


def test_all_null_asset_ids_fail_but_first_null_vehicle_id_passes(tables_of):
    ids = ["a", "a", None, None, "b"]
    tables = tables_of(
        building_rows=[
            *(building(asset_id=i) for i in ids),
            building(asset_id="a", as_of=MAY),
        ],
        vehicle_rows=[
            *(vehicle(vehicle_id=i) for i in ids),
            vehicle(vehicle_id=None, as_of=MAY),
        ],
    )
    building_violations_df = tag_violations(tables.buildings(), PROPERTY.rules)
    vehicle_violations_df = tag_violations(tables.vehicles(), AUTO.rules)
    assert to_sorted_tuples(building_violations_df, "row_id", "rule_no") == [
        (2, 15),
        (3, 15),
        (4, 15),
    ]
    assert to_sorted_tuples(vehicle_violations_df, "row_id", "rule_no") == [
        (2, 5),
        (4, 5),
    ]


def test_file_order_determines_first_occurrence_of_duplicate(tables_of):
    df = tables_of(
        vehicle_rows=[vehicle(download_id=2), vehicle(), vehicle()]
    ).vehicles()
    violations_df = tag_violations(
        df.withColumnRenamed("row_id", "src_row"), AUTO.rules, EXPORT_ORDER
    )
    assert to_sorted_tuples(violations_df, "download_id", "src_row") == [(1, 3), (2, 1)]


def test_rule_accepts_any_boolean_column_expression(tables_of):
    df = tables_of(
        vehicle_rows=[vehicle(make="Acme"), vehicle(make="Z"), vehicle()]
    ).vehicles()
    rule = Rule(1, "short_make", "Make is one letter", FailsWhen(length("make") == 1))
    assert to_sorted_tuples(tag_violations(df, [rule]), "row_id", "error_type") == [
        (2, rule.label)
    ]


def test_conditional_unique_rule_ignores_rows_outside_condition(tables_of):
    df = tables_of(vehicle_rows=[vehicle(make=make) for make in "ABB"]).vehicles()
    entry = {
        "name": "twice",
        "kind": "unique",
        "columns": ["vin"],
        "when": "make = 'B'",
    }
    assert to_sorted_tuples(tag_violations(df, parse_rules([entry])), "row_id") == [
        (3,)
    ]


def test_empty_rule_list_produces_no_violations(tables_of):
    df = tables_of(vehicle_rows=[vehicle()]).vehicles()
    assert tag_violations(df, []).collect() == []
    assert to_sorted_tuples(with_failed_rules(df, []), "failed_rules") == [([],)]


def test_violations_are_independent_of_rule_order_and_added_rules(
    spark, odd_folder, tmp_path
):
    entries = json.loads(UNDERWRITING_RULES_FILE.read_text())[::-1]
    entries.insert(
        2, {"name": "extra", "kind": "unique", "columns": ["zip"], "nulls": "match"}
    )
    (tmp_path / "rules.json").write_text(json.dumps(entries))
    errors_df = custom_rule_errors(spark, odd_folder, tmp_path / "rules.json")
    assert_same_rows(
        errors_df.filter("rule_name <> 'extra'"), custom_rule_errors(spark, odd_folder)
    )


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"kind": "required", "columns": ["colour"]}, "unknown columns: colour"),
        ({"kind": "required", "columns": ["zip"], "when": "colour = 'red'"}, "colour"),
        ({"kind": "unique", "columns": ["zip"], "when": "colour = 'red'"}, "colour"),
        ({"kind": "fails_when", "condition": "colour = 'red'"}, "colour"),
        ({"kind": "required", "columns": "zip"}, "must be a list"),
        ({"kind": "in_range", "column": "year_built", "low": 1}, "high"),
        ({"kind": "unique", "columns": ["zip"], "nulls": "skip"}, "nulls must be"),
        ({"kind": "spelling", "column": "city"}, "one of the kinds"),
    ],
)
def test_invalid_rule_is_rejected_before_validating_rows(
    spark, empty_folder, entry, complaint
):
    buildings_df = Tables(spark, empty_folder).buildings()
    with pytest.raises(ValueError, match=complaint):
        tag_violations(buildings_df, parse_rules([{"name": "r", **entry}]))


def test_duplicate_rule_names_are_rejected(spark, empty_folder):
    rules = parse_rules(2 * [{"name": "r", "kind": "required", "columns": ["zip"]}])
    with pytest.raises(ValueError, match="name of its own"):
        tag_violations(Tables(spark, empty_folder).buildings(), rules)
