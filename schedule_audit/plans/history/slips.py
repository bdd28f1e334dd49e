"""Errors detectable only across runs: rows missing from a download and misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, log10

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import insurable_value
from schedule_audit.layouts import TOTAL_TYPE, VALUE_COLUMNS
from schedule_audit.plans.history.timeline import (
    build_asset_timeline,
    build_asset_transitions,
)
from schedule_audit.sources.tables import Tables

# Relative tolerance, since a value may be revalued in the same run that shifts its decimal point.
REVALUATION_TOLERANCE = 0.15


def find_asset_gaps(buildings: DataFrame) -> DataFrame:
    """Return one row per gap in which an asset was missing from some runs and then reappeared.

    Each row has the member and insurable value as of `last_seen`, which the feeds omitted during
    the gap.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("run_no")
    return (
        build_asset_timeline(buildings)
        .select(
            "asset_id",
            col("as_of").alias("last_seen"),
            lead("as_of").over(asset_window).alias("back_on"),
            (lead("run_no").over(asset_window) - col("run_no") - 1).alias(
                "runs_missed"
            ),
            "member_id",
            insurable_value().cast(TOTAL_TYPE).alias("insurable_value"),
        )
        .filter("runs_missed > 0")
    )


def find_magnitude_errors(
    buildings: DataFrame, tolerance: float = REVALUATION_TOLERANCE
) -> DataFrame:
    """Find positive values scaled by a power of ten between runs, within a relative `tolerance`.

    `digits` is the exponent, negative for a decrease. Both an error and its later correction are
    reported.
    """
    stack_args = ", ".join(
        f"'{name}', before.{name}, after.{name}" for name in VALUE_COLUMNS
    )
    # log10 returns null for non-positive values.
    log_ratio = log10("new_value") - log10("old_value")
    return (
        build_asset_transitions(buildings, "member_id", *VALUE_COLUMNS)
        .selectExpr(
            "as_of",
            "asset_id",
            "after.member_id",
            f"stack({len(VALUE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .withColumn("digits", F.round(log_ratio).cast("int"))
        .filter("digits <> 0")
        .filter(F.abs(F.pow(10, log_ratio - col("digits")) - 1) <= tolerance)
    )


@query
def lost_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Find buildings that reappeared after missing some runs, and so were likely omitted in error."""
    return find_asset_gaps(Tables(spark, folder).buildings())


@query
def value_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Find building values that changed by a power of ten between consecutive runs."""
    return find_magnitude_errors(Tables(spark, folder).buildings())
