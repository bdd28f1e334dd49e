"""Recompute the seven control totals from the rows and compare them with the publisher's.

This checks download completeness, so duplicate, invalid and uncovered rows are all included. Sums
use exact decimals and are compared with zero tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import (
    AREA_COLUMNS,
    DOWNLOAD_KEY,
    SUMMARY_TABLE_LAYOUT,
    VALUE_COLUMNS,
)
from schedule_audit.lines import LINES
from schedule_audit.operators.reshape import union_all
from schedule_audit.operators.runs import filter_to_runs_of
from schedule_audit.sources.exports import current_files, export_rows
from schedule_audit.sources.summary_pages import extract_control_totals
from schedule_audit.sources.tables import Tables

METRIC_TYPES = {field.name: field.type for field in SUMMARY_TABLE_LAYOUT.fields} | {
    "vehicle_count": "bigint"
}


def compute_schedule_totals(
    buildings: DataFrame, vehicles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the seven metrics by `keys`. The inputs do not need to be cleaned.

    To match the publisher, counts are of non-null values in each export's first column, not of rows.
    """
    assets = union_all(
        [
            buildings.select(*keys, "member_id", *VALUE_COLUMNS, *AREA_COLUMNS),
            vehicles.select(*keys, "vehicle_id"),
        ]
    )
    return assets.groupBy(*keys).agg(
        count("member_id").alias("total_count"),
        total("building_value").alias("total_bldg_value"),
        total("contents_value").alias("total_content_value"),
        total("land_improvement_value").alias("total_li_value"),
        total(*VALUE_COLUMNS).alias("total_insurable_value"),
        total(*AREA_COLUMNS).alias("total_sq_ft"),
        count("vehicle_id").alias("vehicle_count"),
    )


def compute_variance_by_run(
    buildings: DataFrame, vehicles: DataFrame, summary_pages: DataFrame
) -> DataFrame:
    """Return computed totals minus control totals for each run with both rows and summary pages.

    A metric is null if none of the run's summary pages reports it.
    """
    metric_sums = (
        F.sum(col(name).cast("decimal(38,2)")).alias(name) for name in METRIC_TYPES
    )
    control_df = (
        extract_control_totals(summary_pages)
        .groupBy("as_of")
        .agg(struct(*metric_sums).alias("claimed"))
    )
    computed_df = compute_schedule_totals(buildings, vehicles, ["as_of"])
    return computed_df.join(control_df, "as_of").select(
        "as_of", *_build_variance_columns()
    )


def compute_variance_by_download(
    buildings: DataFrame, vehicles: DataFrame, summary_pages: DataFrame
) -> DataFrame:
    """Return computed totals minus control totals for each download, with an overall `status`.

    A download with a summary page but no rows is included as long as its run has any rows.
    """
    computed_df = materialize(
        compute_schedule_totals(buildings, vehicles, DOWNLOAD_KEY)
    )
    control_df = filter_to_runs_of(
        extract_control_totals(summary_pages), computed_df
    ).select(*DOWNLOAD_KEY, struct(*METRIC_TYPES).alias("claimed"))
    variance_df = computed_df.join(control_df, list(DOWNLOAD_KEY), "full").select(
        *DOWNLOAD_KEY, "claimed", *_build_variance_columns()
    )
    status = (
        when(isnull("claimed"), "no_page")
        .when(greatest(*(col(name) != 0 for name in METRIC_TYPES)), "differs")
        .when(greatest(*map(isnull, METRIC_TYPES)), "incomplete")
        .otherwise("agrees")
    )
    return variance_df.select(*DOWNLOAD_KEY, status.alias("status"), *METRIC_TYPES)


def _build_variance_columns() -> list[Column]:
    """Build a column per metric that subtracts its `claimed` value, yielding null on overflow."""
    return [
        try_subtract(zeroifnull(name), col("claimed")[name]).try_cast(dtype).alias(name)
        for name, dtype in METRIC_TYPES.items()
    ]


@query
def schedule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's counts, three value components, total insurable value and floor area."""
    return compute_schedule_totals(*Tables(spark, folder).both_archives(), ["as_of"])


@query
def control_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's recomputed totals minus the publisher's control totals."""
    tables = Tables(spark, folder)
    return compute_variance_by_run(*tables.both_archives(), tables.summary_pages())


@query
def download_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each run's variance from the publisher's control totals by download."""
    tables = Tables(spark, folder)
    return compute_variance_by_download(*tables.both_archives(), tables.summary_pages())


@query
def landed_download_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare landed exports with their summary pages to identify those that need re-downloading."""
    tables = Tables(spark, folder)
    files = current_files(tables.export_files())
    buildings, vehicles = (export_rows(files, line) for line in LINES)
    return compute_variance_by_download(buildings, vehicles, tables.summary_pages())
