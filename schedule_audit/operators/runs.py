"""Operators for a table's run calendar and for streaks of consecutive runs.

A run is one full snapshot, dated by `as_of`. A table has at most one run per calendar day
regardless of its size, so its run dates are safe to collect and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, max_by, sort_array


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct run dates, oldest first."""
    return sorted(row.as_of for row in df.select("as_of").distinct().collect())


def filter_to_runs(df: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Keep the rows whose `as_of` is in `run_dates`."""
    return df.filter(col("as_of").isin(list(run_dates)))


def filter_to_runs_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose run date appears in `reference_df`."""
    run_dates = reference_df.selectExpr("as_of AS _run").distinct()
    return df.join(broadcast(run_dates), col("as_of") == col("_run"), "left_semi")


def with_run_calendar(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Join each row to the run calendar of `reference_df`, dropping rows with other dates.

    Adds the 0-based `run_no` and the dates `previous_run` and `next_run`, which are null for the
    first and last run respectively.
    """
    calendar = (
        reference_df.agg(sort_array(collect_set("as_of")).alias("runs"))
        .selectExpr("runs", "posexplode(runs) AS (run_no, as_of)")
        .selectExpr(
            "as_of",
            "run_no",
            "get(runs, run_no - 1) AS previous_run",
            "get(runs, run_no + 1) AS next_run",
        )
    )
    return df.join(broadcast(calendar), "as_of")


def stretches(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Collapse each streak of consecutive runs with the same keys into one row (gaps and islands).

    `df` must come from `with_run_calendar` and have at most one row per key and run, which bounds
    the window size. Returns the keys, `first_as_of`, `last_as_of`, `run_count`, the `next_run`
    after the streak, and `aggregates` computed over the streak.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("run_no"))
    return (
        df.withColumn("_runs_missed", col("run_no") - row_number)
        .groupBy(*keys, "_runs_missed")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            count("*").cast("int").alias("run_count"),
            max_by("next_run", "as_of").alias("next_run"),
            *aggregates,
        )
        .drop("_runs_missed")
    )
