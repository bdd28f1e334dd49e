"""Exact profiles of the export columns, for detecting rising null rates and data drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, length, lit, posexplode, when

from schedule_audit.catalog import query
from schedule_audit.lines import union_across_lines
from schedule_audit.sources.tables import Tables


def count_column_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count each `value` per `column_name` in one pass, casting to string and including nulls."""
    string_values = expr(f"array({', '.join(f'string(`{name}`)' for name in columns)})")
    return (
        df.select(*keys, posexplode(string_values).alias("position", "value"))
        .groupBy(*keys, "position", "value")
        .count()
        .withColumn("column_name", lit(list(columns))[col("position")])
        .drop("position")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null, distinct and top-value counts and max string length per run and column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    is_not_null = isnotnull("value")
    count = col("count")
    return (
        count_column_values(df, columns, ["as_of"])
        .groupBy("as_of", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.max(when(col("column_name").isin(string_cols), length("value"))).alias(
                "max_length"
            ),
        )
    )


@query
def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw values of every export column in every run."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: profile_columns(tables.archived_rows(line), line.layout.names)
    )
