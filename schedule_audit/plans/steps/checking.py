"""Queries that expose the intermediate results of ingestion, validation and aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schedule_audit.catalog import query
from schedule_audit.functions import numbers
from schedule_audit.layouts import ARCHIVE_ORDER, DOWNLOAD_KEY, MEMBER_KEY
from schedule_audit.lines import PROPERTY, Line, union_across_lines
from schedule_audit.operators import duplicates, validation
from schedule_audit.plans.reconciliation.totals import compute_schedule_totals
from schedule_audit.sources.exports import export_rows
from schedule_audit.sources.html_tables import OTHER_COLUMNS
from schedule_audit.sources.summary_pages import extract_totals_rows
from schedule_audit.sources.tables import Tables


@query
def html_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed building exports into typed rows, including superseded exports."""
    return export_rows(Tables(spark, folder).export_files(), PROPERTY).drop(
        "unreadable"
    )


@query
def control_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract building totals from all summary pages, including stale pages and extra rows."""
    pages_df = (
        Tables(spark, folder).summary_pages().select("page_id", *DOWNLOAD_KEY, "html")
    )
    return extract_totals_rows(pages_df).drop("data_rows", "unreadable", *OTHER_COLUMNS)


@query
def parse_count_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each summary page's parsed vehicle count alongside its raw label."""
    vehicle_count = numbers.parse_count_label("count_label").alias("vehicle_count")
    return (
        Tables(spark, folder)
        .summary_pages()
        .select("page_id", *DOWNLOAD_KEY, "count_label", vehicle_count)
    )


@query
def tag_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule violations for both coverage lines, without the record columns."""
    tables = Tables(spark, folder)

    def get_violations(line: Line) -> DataFrame:
        violations_df = validation.tag_violations(tables.schedule(line), line.rules)
        return violations_df.select("row_id", "as_of", "rule_no", "error_type")

    return union_across_lines(get_violations)


@query
def number_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers in file order, partitioned by coverage line, run and id."""
    tables = Tables(spark, folder)

    def select_ids(line: Line) -> DataFrame:
        return tables.schedule(line).select(
            "row_id", "as_of", col(line.id_column).alias("id")
        )

    return duplicates.number_occurrences(
        union_across_lines(select_ids), ["line", "as_of", "id"], ARCHIVE_ORDER
    )


@query
def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate both rosters the same way the mismatch tables do."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: duplicates.distinct_rows(
            tables.roster(line), [*MEMBER_KEY, "contract_no"]
        )
    )


@query
def row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the insurable value and floor area of each building."""
    sum_cols = numbers.insurable_value().alias(
        "insurable_value"
    ), numbers.floor_area().alias("sq_ft")
    return Tables(spark, folder).buildings().select("row_id", "as_of", *sum_cols)


@query
def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count buildings and vehicles per download, using the publisher's counting rules."""
    return _compute_download_totals(spark, folder, "total_count", "vehicle_count")


@query
def value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the building, contents and land improvement values per download."""
    metrics = "total_bldg_value", "total_content_value", "total_li_value"
    return _compute_download_totals(spark, folder, *metrics)


@query
def total_insurable_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the combined building, contents and land improvement value per download."""
    return _compute_download_totals(spark, folder, "total_insurable_value")


@query
def total_square_feet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total floor area, above and below ground, per download."""
    return _compute_download_totals(spark, folder, "total_sq_ft")


def _compute_download_totals(
    spark: SparkSession, folder: str, *metrics: str
) -> DataFrame:
    totals_df = compute_schedule_totals(
        *Tables(spark, folder).both_archives(), DOWNLOAD_KEY
    )
    return totals_df.select(*DOWNLOAD_KEY, *metrics)
