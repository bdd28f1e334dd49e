"""Number parsing and exact, null-safe sums."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    try_divide,
    when,
    zeroifnull,
)

from schedule_audit.functions.text import WHITE_SPACE
from schedule_audit.layouts import AREA_COLUMNS, TOTAL_TYPE, VALUE_COLUMNS

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"

# Matches everything except the digits in a label such as "(1,234 records selected)".
_COUNT_LABEL_NOISE_PATTERN = f"records selected|[(),{WHITE_SPACE}]"


def parse_number(text: Column, number_type: str) -> Column:
    """Parse a number as `number_type`, ignoring commas; null on invalid input or overflow.

    Only decimal types accept a fractional part, which is rounded half away from zero.
    """
    cleaned = replace(text, lit(","))
    pattern = (
        _DECIMAL_PATTERN if number_type.startswith("decimal") else _INTEGER_PATTERN
    )
    return when(cleaned.rlike(pattern), cleaned.try_cast(number_type))


def parse_count_label(label: Column | str) -> Column:
    """The number in a label such as `(1,234 records selected)`, or null if there is none."""
    cleaned = regexp_replace(label, _COUNT_LABEL_NOISE_PATTERN, "")
    return when(cleaned.rlike(r"\A\d{1,18}\z"), cleaned.try_cast("bigint"))


def row_sum(*columns: Column | str) -> Column:
    """Sum columns row-wise, treating nulls as zero instead of propagating them as `+` does."""
    return reduce(operator.add, map(zeroifnull, columns))


def insurable_value() -> Column:
    """Return the sum of the building, contents and land improvement values."""
    return row_sum(*VALUE_COLUMNS)


def floor_area() -> Column:
    """Return a building's total square footage above and below ground."""
    return row_sum(*AREA_COLUMNS)


def unit_cost() -> Column:
    """Return `building_value` per square foot; null unless both value and area are positive."""
    value = col("building_value")
    area = floor_area()
    return when(
        (value > 0) & (area > 0), try_divide(value.cast("double"), area.cast("double"))
    )


def total(*amounts: Column | str) -> Column:
    """Return the exact sum of one or more amounts over a group; 0 if it is empty or all null."""
    return row_sum(*map(F.sum, amounts)).cast(TOTAL_TYPE)
