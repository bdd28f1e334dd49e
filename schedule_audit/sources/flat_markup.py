"""Parse flat HTML tables with built-in Spark string functions.

A table is flat if it and all preceding markup contain only simple, complete tags and common
entities: no spanned cells, hidden elements, comments, scripts or nested tables. Its rows are then
independent, so the table can be parsed with regular expressions and split at any row boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
)

from schedule_audit.sources.markup import CELL_DELIMITER, ROW_DELIMITER

# Entities commonly emitted by HTML writers. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "nbsp": " ",
    "quot": '"',
    "#34": '"',
    "#39": "'",
    "#x27": "'",
    "lt": "<",
    "gt": ">",
    "amp": "&",
}

# Possessive quantifiers keep matching linear and avoid stack overflows.
_WHITESPACE = r"[ \t\r\n]*+"
_ATTRIBUTE_VALUE = r"""(?:"[^"<>]*+"|'[^'<>]*+'|[^\s"'<>]++)"""
_TAG_TAIL = rf"(?:>|(?![^<>]*?(?:display|rowspan|colspan))(?:\s++[\w:-]++(?:={_ATTRIBUTE_VALUE})?+)*+\s*+/?+>)"
_STRUCTURAL_TAGS = "t[dhr]|table|thead|tbody|tfoot|caption|colgroup|script|style"
_INLINE_TAG = rf"</?+(?!(?:{_STRUCTURAL_TAGS})\b)[a-z]\w*+{_TAG_TAIL}"
_TEXT = rf"[^<&{CELL_DELIMITER}{ROW_DELIMITER}]*+"
_CELL = rf"<t[dh]{_TAG_TAIL}{_TEXT}(?:(?:&(?:{'|'.join(_ENTITIES)});|{_INLINE_TAG}){_TEXT})*+"
_ROW = f"<tr{_TAG_TAIL}{_WHITESPACE}(?:{_CELL}(?:</t[dh]>{_WHITESPACE})?+)++(?:</tr>{_WHITESPACE})?+"
_ROWS = f"(?:{_ROW}|</?+t(?:head|body|foot){_TAG_TAIL}{_WHITESPACE})*+"
_PREAMBLE = (
    f"(?:[^<]++|{_INLINE_TAG}|<!doctype[^<>]*+>|<style{_TAG_TAIL}[^<]*+</style>)*+"
)
_TABLE_START = f"{_PREAMBLE}<table{_TAG_TAIL}{_WHITESPACE}"


def extract_flat_table(html: Column, table_no: int | None) -> Column:
    """Extract a table's row markup, or an empty string if the table is not flat.

    If `table_no` is None, match only when the document has exactly one table.
    """
    preceding_tables = f"{_TABLE_START}{_ROWS}</table>" * (table_no or 0)
    lookahead = "(?!(?s:.*?)<table)" if table_no is None else ""
    return regexp_extract(
        html,
        rf"(?i)\A{preceding_tables}{_TABLE_START}({_ROWS})(?:\z|</table>{lookahead})",
        1,
    )


def parse_flat_rows(table_html: Column) -> Column:
    """Split `extract_flat_table` output into rows of raw cell texts joined by `CELL_DELIMITER`."""
    text = replace(table_html, lit("</td><td>"), lit(CELL_DELIMITER))
    for pattern, replacement in [
        (r"<tr\b[^>]*+>\s*+<[^>]*+>", ROW_DELIMITER),
        (r"<t[dh]\b[^>]*+>", CELL_DELIMITER),
        (rf"<(?:/?+t(?:[dhr]|head|body|foot)\b[^>]*+>{_WHITESPACE}|[^>]*+>)", ""),
    ]:
        text = regexp_replace(text, f"(?i){pattern}", replacement)
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(f"&{entity};"), lit(character))
    return split(substr(text, lit(2)), ROW_DELIMITER)


def has_flat_table_start(html: Column) -> Column:
    """Check for a table start tag preceded only by flat markup. False does not rule out a table."""
    return html.rlike(rf"(?i)\A{_TABLE_START}")
