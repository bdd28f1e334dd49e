"""Vehicle identification number (VIN) validation."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, substring, translate, when

VIN_LENGTH = 17

# North American check digit: allowed letters, their numeric values and the positional weights.
_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
_LETTER_VALUES = "12345678123457923456789"
_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
_CHECK_DIGIT_POSITION = 9
_CHECK_DIGITS = "0123456789X"


def vin_status(vin: Column) -> Column:
    """Return the first validation error for an uppercase VIN, or `ok` if it is valid."""
    return (
        when(vin.isNull() | (vin == ""), "missing")
        .when(length(vin) != VIN_LENGTH, "bad_length")
        .when(vin.rlike(f"[^0-9{_LETTERS}]"), "bad_character")
        .when(
            vin.substr(_CHECK_DIGIT_POSITION, 1) != _compute_check_digit(vin),
            "bad_check_digit",
        )
        .otherwise("ok")
    )


def _compute_check_digit(vin: Column) -> Column:
    terms = (
        translate(vin.substr(position, 1), _LETTERS, _LETTER_VALUES).try_cast("int")
        * weight
        for position, weight in enumerate(_WEIGHTS, start=1)
    )
    remainder = reduce(operator.add, terms) % len(_CHECK_DIGITS)
    return substring(lit(_CHECK_DIGITS), remainder + 1, 1)
