"""Duplicate id analysis: exact duplicates can be dropped, but conflicts need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from schedule_audit.catalog import query
from schedule_audit.layouts import BUILDING_EXPORT_LAYOUT, VEHICLE_EXPORT_LAYOUT, Layout
from schedule_audit.operators.duplicates import find_duplicate_rows
from schedule_audit.operators.reshape import union_all
from schedule_audit.rules.buildings import ASSET_ID_RULE
from schedule_audit.rules.checks import Rule, any_null
from schedule_audit.rules.vehicles import VEHICLE_ID_RULE
from schedule_audit.sources.tables import Tables


def explain_duplicates(df: DataFrame, rule: Rule, layout: Layout) -> DataFrame:
    """Compare each failure of a `Unique` rule with the first occurrence of its key in the run.

    A row that fails only because its key is null has no first occurrence, so its comparison
    columns are null.
    """
    key_cols = rule.check.columns
    null_policy = rule.check.nulls
    candidates_df = df if null_policy == "match" else df.filter(~any_null(key_cols))
    failures_df = find_duplicate_rows(
        candidates_df, ["as_of", *key_cols], "row_id", layout.names, ["member_id"]
    )
    if null_policy == "fail":
        null_key_df = df.filter(any_null(key_cols)).select(
            "row_id", "as_of", "member_id", *key_cols
        )
        failures_df = union_all([failures_df, null_key_df])
    return failures_df.select(
        "row_id",
        "as_of",
        "member_id",
        *key_cols,
        lit(rule.label).alias("error_type"),
        "occurrence",
        "first_row_id",
        "same_record",
    )


@query
def building_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return buildings whose asset id is null or duplicates an earlier row in the run."""
    return explain_duplicates(
        Tables(spark, folder).buildings(), ASSET_ID_RULE, BUILDING_EXPORT_LAYOUT
    )


@query
def vehicle_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicles whose id duplicates an earlier row in the run, treating nulls as equal."""
    return explain_duplicates(
        Tables(spark, folder).vehicles(), VEHICLE_ID_RULE, VEHICLE_EXPORT_LAYOUT
    )
