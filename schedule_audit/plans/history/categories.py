"""Category drift between runs, which may require updating the rules' lists of allowed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lead, trim, when

from schedule_audit.catalog import query
from schedule_audit.operators.runs import with_run_calendar
from schedule_audit.sources.tables import Tables


def detect_category_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the trimmed values of `columns` that are `new`, `returned` or `gone` in each run.

    `row_count` is the value's row count in that run, or in the previous run if it is `gone`.
    """
    counts = (
        df.unpivot("as_of", list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("as_of", "column_name", trim("category").alias("category"))
        .agg(count("*").alias("row_count"))
    )
    category_window = Window.partitionBy("column_name", "category").orderBy("as_of")
    last_seen = lag("as_of").over(category_window)
    next_seen = lead("as_of").over(category_window)
    arrival_type = when(last_seen.isNull(), "new").otherwise("returned")
    return (
        with_run_calendar(counts, df)
        .withColumn(
            "arrival", when(~last_seen.eqNullSafe(col("previous_run")), arrival_type)
        )
        .withColumn("departure", when(~next_seen.eqNullSafe(col("next_run")), "gone"))
        .selectExpr(
            "stack(2, as_of, arrival, next_run, departure) AS (as_of, drift)",
            "column_name",
            "category",
            "row_count",
        )
        .filter("drift IS NOT NULL")
        .select("as_of", "column_name", "category", "drift", "row_count")
    )


@query
def vehicle_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicle descriptions and types that appeared or disappeared in each run."""
    return detect_category_drift(
        Tables(spark, folder).vehicles(), ["description", "vehicle_type"]
    )
