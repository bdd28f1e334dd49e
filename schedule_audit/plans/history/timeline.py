"""Helpers for building and querying a timeline of all runs per `asset_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lag, lead, struct, when

from schedule_audit.layouts import ARCHIVE_ORDER
from schedule_audit.operators.duplicates import deduplicate_keep_first
from schedule_audit.operators.runs import with_run_calendar


def build_asset_timeline(df: DataFrame) -> DataFrame:
    """Deduplicate to each asset's first row per run and add the `with_run_calendar` columns.

    Rows with a null asset id cannot be tracked and are dropped. With at most one row per asset and
    run, window partitions stay small even if an id is heavily duplicated.
    """
    identified = df.filter("asset_id IS NOT NULL")
    deduplicated = deduplicate_keep_first(
        identified, ["as_of", "asset_id"], ARCHIVE_ORDER
    )
    return with_run_calendar(deduplicated, df)


def get_previous_run_value(column: Column | str) -> Column:
    """Return a timeline's `column` from the previous run, or null if the asset was not in it."""
    asset_window = Window.partitionBy("asset_id").orderBy("run_no")
    return when(
        lag("run_no").over(asset_window) == col("run_no") - 1,
        lag(column).over(asset_window),
    )


def is_missing_in_next_run() -> Column:
    """Return whether a timeline row has a next run and the asset is missing from it."""
    next_seen = lead("as_of").over(Window.partitionBy("asset_id").orderBy("run_no"))
    return ~next_seen.eqNullSafe(col("next_run"))


def build_asset_transitions(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each asset's `columns` as `before` and `after` structs for every run but the first.

    `before` is null if the asset is missing from the previous run, and `after` is null if it is
    missing from the current one.
    """
    return (
        build_asset_timeline(df)
        .select(
            "asset_id", "as_of", "run_no", "next_run", struct(*columns).alias("state")
        )
        .withColumns(
            {
                "earlier": get_previous_run_value("state"),
                "leaves": is_missing_in_next_run(),
            }
        )
        .withColumn(
            "is_exit", explode(expr("if(leaves, array(false, true), array(false))"))
        )
        .filter("is_exit OR run_no > 0")
        .selectExpr(
            "if(is_exit, next_run, as_of) AS as_of",
            "asset_id",
            "if(is_exit, state, earlier) AS before",
            "if(is_exit, NULL, state) AS after",
        )
    )
