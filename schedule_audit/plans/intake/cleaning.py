"""Identifier cleaning and date parsing results for both schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from schedule_audit.catalog import query
from schedule_audit.functions.dates import parse_date
from schedule_audit.lines import Line, union_across_lines
from schedule_audit.sources.tables import Tables


def parse_dates_with_status(
    df: DataFrame, column: str, *, strict: bool = False
) -> DataFrame:
    """Return each row's `raw_text`, its parsed date and a `status` of ok, missing or bad."""
    parsed = df.select(
        "row_id",
        col(column).alias("raw_text"),
        parse_date(col(column), strict=strict).alias("parsed_on"),
    )
    return parsed.withColumn(
        "status",
        when(isnull("raw_text"), "missing")
        .when(isnull("parsed_on"), "bad")
        .otherwise("ok"),
    )


@query
def clean_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's identifiers with spreadsheet wrappers and whitespace removed."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: tables.schedule(line).select("row_id", *line.layout.identifiers)
    )


@query
def parse_dates(spark: SparkSession, folder: str, *, strict: bool = False) -> DataFrame:
    """Parse every inspection and acquisition date, flagging unparseable values.

    With `strict`, an unparseable value fails the query instead.
    """
    tables = Tables(spark, folder)

    def parse_line_dates(line: Line) -> DataFrame:
        (date_column,) = line.layout.dates
        return parse_dates_with_status(
            tables.archived_rows(line), date_column, strict=strict
        )

    return union_across_lines(parse_line_dates)
