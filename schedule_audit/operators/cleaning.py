"""Cleaning of identifier and date columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from schedule_audit.functions.dates import parse_date
from schedule_audit.functions.text import clean_identifier
from schedule_audit.layouts import Layout


def clean_identifiers(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip spreadsheet wrappers and whitespace from `columns`."""
    return rows.withColumns({name: clean_identifier(name) for name in columns})


def parse_dates(
    rows: DataFrame,
    columns: Iterable[str],
    formats: Sequence[str] = (),
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the string `columns` into dates using `parse_date`."""
    return rows.withColumns(
        {name: parse_date(col(name), formats, strict=strict) for name in columns}
    )


def clean_rows(rows: DataFrame, layout: Layout, *, strict: bool = False) -> DataFrame:
    """Clean the identifier and date columns declared in `layout`, skipping any missing from `rows`."""
    existing_columns = set(rows.columns)
    cleaned_df = clean_identifiers(
        rows, existing_columns.intersection(layout.identifiers)
    )
    return parse_dates(
        cleaned_df, existing_columns.intersection(layout.dates), strict=strict
    )
