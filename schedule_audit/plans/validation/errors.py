"""Rule failure queries: all failures with full records, or one rule group with detail columns."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from schedule_audit.catalog import query
from schedule_audit.layouts import ALARM_COLUMNS, ARCHIVE_ORDER
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.operators.reshape import pack_columns_into_array
from schedule_audit.operators.validation import (
    null_fields,
    get_failed_rule_value,
    tag_violations,
    tested_value,
)
from schedule_audit.rules import buildings, vehicles
from schedule_audit.rules.checks import Rule
from schedule_audit.rules.config import UNDERWRITING_RULES_FILE, load_rules
from schedule_audit.sources.tables import Tables


def build_error_records(
    df: DataFrame,
    line: Line,
    rules: Sequence[Rule],
    order_cols: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return one row per cleaned input row and failed rule, with the line's full record."""
    failures_df = tag_violations(df, rules, order_cols)
    record_cols = line.record_columns(df)
    errors_df = failures_df.selectExpr(
        *order_cols, "rule_no", "as_of", *record_cols, "error_type"
    )
    return (
        pack_columns_into_array(errors_df, ALARM_COLUMNS, "alarms")
        if line is PROPERTY
        else errors_df
    )


def build_error_details(
    df: DataFrame, rules: Sequence[Rule], *detail_cols: Column | str
) -> DataFrame:
    """Return one row per cleaned input row and failed rule, with identifiers and `detail_cols`."""
    failures_df = tag_violations(df, rules)
    return failures_df.select(
        "row_id", "rule_no", "as_of", "member_id", "error_type", *detail_cols
    )


def _with_bad_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return build_error_details(
        df, rules, get_failed_rule_value(rules, tested_value).alias("bad_value")
    )


@query
def building_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all failures of the 15 building rules, with the full record."""
    return build_error_records(
        Tables(spark, folder).buildings(), PROPERTY, PROPERTY.rules
    )


@query
def vehicle_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all failures of the five vehicle rules, with the full record."""
    return build_error_records(Tables(spark, folder).vehicles(), AUTO, AUTO.rules)


@query
def building_basic_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return buildings with no scope of service, or an out-of-range year or protection class."""
    bad_value = get_failed_rule_value(buildings.RANGE_RULES, tested_value).alias(
        "bad_value"
    )
    return build_error_details(
        Tables(spark, folder).buildings(), buildings.BASIC_RULES, bad_value
    )


@query
def building_survey_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return inspected buildings with null alarm or construction fields, listing those fields."""
    rules = buildings.INSPECTION_RULES
    missing_fields = get_failed_rule_value(rules, null_fields).alias("missing_fields")
    return build_error_details(Tables(spark, folder).buildings(), rules, missing_fields)


@query
def building_address_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return buildings with a missing street or city, or an invalid state or ZIP code."""
    return _with_bad_values(Tables(spark, folder).buildings(), buildings.ADDRESS_RULES)


@query
def building_coordinate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return buildings whose coordinates are required but null, or match out-of-state patterns."""
    return _with_bad_values(
        Tables(spark, folder).buildings(), buildings.COORDINATE_RULES
    )


@query
def vehicle_class_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicles whose description or type matches no known vehicle class."""
    return _with_bad_values(Tables(spark, folder).vehicles(), vehicles.CLASS_RULES)


@query
def vehicle_date_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicles with an out-of-range model year or acquisition date."""
    vehicles_df = Tables(spark, folder).vehicles()
    return build_error_details(
        vehicles_df, vehicles.DATE_RULES, "model_year", "acquired_on"
    )


@query
def custom_rule_errors(
    spark: SparkSession,
    folder: str,
    rules_file: Path | Traversable = UNDERWRITING_RULES_FILE,
) -> DataFrame:
    """Validate buildings against a rule set loaded from a JSON file and return the failures."""
    failures_df = tag_violations(
        Tables(spark, folder).buildings(), load_rules(rules_file)
    )
    return failures_df.select("row_id", "rule_name", "as_of")
