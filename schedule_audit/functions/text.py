"""Column expressions for identifiers and other short strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# Unicode whitespace. Includes no-break and thin spaces, but not the zero-width space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_identifier(identifier: Column | str) -> Column:
    """Remove all `=`, `"` and whitespace characters: `="001 902"` becomes `001902`."""
    return translate(identifier, f'="{WHITE_SPACE}', "")


def loose_identifier(identifier: Column | str) -> Column:
    """Normalize a numeric id for typo-tolerant matching; null if the result is empty.

    Replaces the letter O with zero, then strips other non-digits and leading zeros.
    """
    digits = regexp_replace(translate(identifier, "Oo", "00"), r"\D", "")
    return null_if_empty(ltrim(digits, lit("0")))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that the string length is preserved."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_alphanumeric(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, converted to lowercase."""
    lowered = translate(text, string.ascii_uppercase + " ", string.ascii_lowercase)
    return regexp_replace(lowered, r"\P{Alnum}", "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
