"""Parsing for the publisher's date strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    substring_index,
    try_to_date,
    when,
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_12H_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
_TIME_24H_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_US_DATE_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}(?: {_TIME_12H_PATTERN})?\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_TIME_24H_PATTERN})?\z"


def parse_date(
    text: Column, formats: Sequence[str] = (), *, strict: bool = False
) -> Column:
    """Parse a US (`3/7/2010`, month first) or ISO (`2010-03-07`) date, dropping any time of day.

    `formats` are additional Spark datetime patterns to try. Unrecognized strings and invalid dates
    or times return null, or fail the query if `strict` is set.
    """
    year = substring_index(text, "/", -1).substr(1, 4)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    us_or_iso_date = (
        when(text.rlike(_US_DATE_PATTERN), concat(year, lit("-"), month_and_day))
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )
    parsed = coalesce(
        us_or_iso_date, *(try_to_date(text, pattern) for pattern in formats)
    )
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("unreadable date: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))
