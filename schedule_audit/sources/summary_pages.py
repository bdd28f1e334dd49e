"""Extract the control totals for each download from the publisher's summary pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from schedule_audit.functions.numbers import parse_count_label
from schedule_audit.layouts import DOWNLOAD_KEY, SUMMARY_TABLE_LAYOUT
from schedule_audit.operators.ranking import first_row_per_group
from schedule_audit.sources.html_tables import extract_table_records

# The first table on a page is the search form; the totals are in the second.
_TOTALS_TABLE_NO = 1


def extract_totals_rows(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Apply `extract_table_records` to each page's building totals table."""
    return extract_table_records(
        pages, SUMMARY_TABLE_LAYOUT, _TOTALS_TABLE_NO, keep_empty=keep_empty
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the most recently saved page for each download."""
    return first_row_per_group(pages, DOWNLOAD_KEY, [desc("saved_at"), desc("page_id")])


def extract_control_totals(pages: DataFrame) -> DataFrame:
    """Extract the six building totals and the vehicle count from each download's latest page.

    A page is `readable` if its totals table has exactly one data row. Otherwise the building
    totals are null; the vehicle count comes from a separate label and is unaffected.
    """
    documents = get_latest_pages(pages).select(
        *DOWNLOAD_KEY,
        "page_id",
        parse_count_label("count_label").alias("vehicle_count"),
        "html",
    )
    records = extract_totals_rows(documents, keep_empty=True)
    is_readable = col("data_rows") == 1
    return records.filter("src_row IS NULL OR src_row = 1").select(
        *DOWNLOAD_KEY,
        "page_id",
        is_readable.alias("readable"),
        *(
            when(is_readable, col(name)).alias(name)
            for name in SUMMARY_TABLE_LAYOUT.names
        ),
        "vehicle_count",
    )
