"""Find buildings due for an appraisal. Higher-value buildings have shorter inspection intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import insurable_value
from schedule_audit.layouts import SITE_KEY, TOTAL_TYPE
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.cleaning import clean_rows
from schedule_audit.operators.reshape import where_computed
from schedule_audit.sources.tables import Tables

# Years between inspections, keyed by minimum insurable value. The default applies below all tiers.
INSPECTION_YEARS_BY_VALUE = {1_000_000: 5, 10_000_000: 3}
DEFAULT_INSPECTION_YEARS = 10


def find_due_inspections(
    raw_df: DataFrame,
    years_by_value: Mapping[int, int] = INSPECTION_YEARS_BY_VALUE,
    default_years: int = DEFAULT_INSPECTION_YEARS,
) -> DataFrame:
    """Return buildings due for inspection as of their run date, with the `reason`.

    The reason is `overdue`, `unreadable` (unparseable date) or `never` (no date). `raw_df` must be
    uncleaned, because cleaning converts unparseable dates to null.
    """
    interval_years = lit(default_years)
    for min_value, years in sorted(years_by_value.items()):
        interval_years = when(col("insurable_value") >= min_value, years).otherwise(
            interval_years
        )
    reason = (
        when(col("is_blank"), "never")
        .when(isnull("inspected_on"), "unreadable")
        .when(col("days_overdue") > 0, "overdue")
    )
    return (
        raw_df.withColumn("is_blank", isnull("inspected_on"))
        .transform(clean_rows, PROPERTY.layout)
        .withColumn("insurable_value", insurable_value().cast(TOTAL_TYPE))
        .select(
            "row_id",
            *SITE_KEY,
            "asset_id",
            "insurable_value",
            "inspected_on",
            "is_blank",
        )
        .withColumn("interval_years", interval_years)
        .withColumn("due_on", add_months("inspected_on", 12 * col("interval_years")))
        .withColumn("days_overdue", datediff("as_of", "due_on"))
        .withColumn("reason", reason)
        .transform(where_computed, isnotnull("reason"))
        .drop("is_blank")
    )


@query
def stale_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """List buildings whose last inspection is too old for their value tier, for appraisal planning."""
    return find_due_inspections(Tables(spark, folder).archived_rows(PROPERTY))
