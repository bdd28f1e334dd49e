"""One query per built-in rule, named after it. Each reads only the columns that its rule needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.catalog import Query, query
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.plans.validation.errors import build_error_details
from schedule_audit.sources.tables import Tables


def _build_rule_failures_query(line: Line, number: int) -> Query:
    (rule,) = (rule for rule in line.rules if rule.number == number)

    def failures(spark: SparkSession, folder: str) -> DataFrame:
        return build_error_details(
            Tables(spark, folder).schedule(line), [rule], *rule.check.columns
        )

    failures.__name__ = failures.__qualname__ = rule.name
    failures.__doc__ = (
        f"The failures of {line.asset} rule {number}, with the fields that it tests."
    )
    return query(failures)


building_scope_missing = _build_rule_failures_query(PROPERTY, 1)
building_year_range = _build_rule_failures_query(PROPERTY, 2)
building_alarm_missing = _build_rule_failures_query(PROPERTY, 3)
building_protection_range = _build_rule_failures_query(PROPERTY, 4)
building_iso_missing = _build_rule_failures_query(PROPERTY, 5)
building_construction_missing = _build_rule_failures_query(PROPERTY, 6)
building_address_missing = _build_rule_failures_query(PROPERTY, 7)
building_city_missing = _build_rule_failures_query(PROPERTY, 8)
building_state_invalid = _build_rule_failures_query(PROPERTY, 9)
building_zip_invalid = _build_rule_failures_query(PROPERTY, 10)
building_latitude_missing = _build_rule_failures_query(PROPERTY, 11)
building_latitude_bounds = _build_rule_failures_query(PROPERTY, 12)
building_longitude_missing = _build_rule_failures_query(PROPERTY, 13)
building_longitude_bounds = _build_rule_failures_query(PROPERTY, 14)
building_id_duplicate = _build_rule_failures_query(PROPERTY, 15)

vehicle_description_invalid = _build_rule_failures_query(AUTO, 1)
vehicle_year_range = _build_rule_failures_query(AUTO, 2)
vehicle_acquired_range = _build_rule_failures_query(AUTO, 3)
vehicle_type_invalid = _build_rule_failures_query(AUTO, 4)
vehicle_id_duplicate = _build_rule_failures_query(AUTO, 5)
