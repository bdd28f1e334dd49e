"""Extract tables from a DataFrame of HTML documents.

`documents` holds the markup in `html`; its other columns are passed through to every output row.
Flat markup is parsed natively in Spark. Only irregular documents are parsed by a Python UDF.
"""

from __future__ import annotations

import json

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from schedule_audit.cluster import scan_saturates_cluster, limit_arrow_batch_size
from schedule_audit.functions.dates import parse_date
from schedule_audit.functions.numbers import parse_number
from schedule_audit.functions.text import WHITE_SPACE
from schedule_audit.layouts import Field, Layout
from schedule_audit.operators.cleaning import clean_identifiers
from schedule_audit.sources import irregular_markup, markup
from schedule_audit.sources.flat_markup import (
    parse_flat_rows,
    extract_flat_table,
    has_flat_table_start,
)
from schedule_audit.sources.irregular_markup import split_into_chunks, parse_table_parts
from schedule_audit.sources.markup import CELL_DELIMITER, ROW_DELIMITER

# Serialize these modules with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(irregular_markup)

# Cell texts treated as null. "None" is a valid value: a building may have no cooling.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan")

OTHER_COLUMNS = ("other_headers", "other_values")

# Detects whitespace other than a plain space. Skipping ASCII first makes this ten times faster.
_IRREGULAR_WHITESPACE = rf"\A(?:[ -~{CELL_DELIMITER}]++|[^{WHITE_SPACE}])*+(?!\z)"

_ROWS_PER_BLOCK = 256
_NESTED_ARRAY_TYPE = "array<array<string>>"


def extract_table_cells(documents: DataFrame) -> DataFrame:
    """Return a row per grid position of each table: `table_no`, `row_no`, `col_no`, `cell_text`."""
    cells = posexplode(array_append("cells", lit(None))).alias("cell", "cell_text")
    start, end = (
        _get_cell_start_column(col("cell") + offset, "ends") for offset in (0, 1)
    )
    column_indices = when(start < col("end"), sequence(start, col("end") - 1))
    return (
        _rows(_split_into_blocks(documents))
        .withColumn("last", size("cells"))
        .select("*", cells)
        .withColumn("end", when(col("cell") < col("last"), end).otherwise(col("width")))
        .withColumn("col_no", explode(column_indices))
        .selectExpr(
            *_get_passthrough_columns(documents),
            "table_no",
            "row_no",
            "int(col_no)",
            "cell_text",
        )
    )


def extract_table_outline(documents: DataFrame, table_no: int = 0) -> DataFrame:
    """Return one row per document with the given table's `header` cells and `data_rows` count.

    Both are null if the table does not exist. A table without cells has no header and 0 rows.
    """
    tables = _parse_tables(documents, table_no).filter("first_row = 0")
    return _split_row(tables, "header", "titles", "title_ends").select(
        *_get_passthrough_columns(documents),
        _expand_colspans("titles", "title_ends").alias("header"),
        expr("if(height > 0, height - 1, height)").alias("data_rows"),
    )


def detect_tables(documents: DataFrame) -> DataFrame:
    """Return one row per document with `has_table`. Most are scanned only up to the start tag."""
    html_to_parse = when(has_flat_table_start(col("html")), "<table>").otherwise(
        col("html")
    )
    tables = _parse_tables(documents.withColumn("html", html_to_parse), 0).filter(
        "first_row = 0"
    )
    return tables.select(
        *_get_passthrough_columns(documents), isnotnull("table_no").alias("has_table")
    )


def extract_table_records(
    documents: DataFrame, layout: Layout, table_no: int = 0, *, keep_empty: bool = False
) -> DataFrame:
    """Extract a table's data rows as the typed and cleaned columns of `layout`.

    Columns are matched by exact header; the leftmost match is used, and a missing header yields
    nulls. Unmapped columns that have a header go to `other_headers` and `other_values`, in order.
    `src_row` numbers a document's rows from 1 to `data_rows`, and `unreadable` lists the cells
    that failed type conversion. With `keep_empty`, a document without data rows yields one row
    of nulls.
    """

    def find_leftmost_column(headers: Column) -> Column:
        matches = transform(headers, lambda header: array_position("titles", header))
        return _get_cell_start_column(
            array_min(array_remove(matches, 0)).cast("int") - 1, "title_ends"
        )

    def is_unmapped(header: Column, idx: Column) -> Column:
        return header.isNotNull() & (array_position("positions", idx) == 0)

    def get_cells_at(positions_col: str) -> Column:
        return when(col("row_no") > 0, transform(positions_col, _get_cell_at))

    passthrough_cols = _get_passthrough_columns(documents)
    table_headers = _expand_colspans("titles", "title_ends")
    field_headers_json = json.dumps([field.all_headers for field in layout.fields])
    unmapped_positions = transform(
        table_headers, lambda header, idx: when(is_unmapped(header, idx), idx)
    )
    blocks = (
        _split_row(
            _split_into_blocks(documents, table_no), "header", "titles", "title_ends"
        )
        .withColumn(
            "positions",
            transform(
                from_json(lit(field_headers_json), _NESTED_ARRAY_TYPE),
                find_leftmost_column,
            ),
        )
        .withColumn("other_headers", F.filter(table_headers, is_unmapped))
        .withColumn("others", array_compact(unmapped_positions))
    )
    row_filter = "row_no > 0 OR coalesce(height, 0) < 2" if keep_empty else "row_no > 0"
    untyped_df = (
        _rows(blocks)
        .filter(row_filter)
        .select(
            *passthrough_cols,
            expr("bigint(nullif(row_no, 0)) AS src_row"),
            expr("greatest(height - 1, 0) AS data_rows"),
            get_cells_at("positions").alias("texts"),
            "other_headers",
            get_cells_at("others").alias("other_values"),
        )
    )
    typed_cols = {
        field.name: _parse_field(get("texts", idx), field)
        for idx, field in enumerate(layout.fields)
        if field.type != "string"
    }
    field_exprs = (
        name if name in typed_cols else f"get(texts, {idx}) AS {name}"
        for idx, name in enumerate(layout.names)
    )
    return (
        untyped_df.withColumns(typed_cols)
        .withColumn("unreadable", _collect_parse_errors(layout))
        .selectExpr(
            *passthrough_cols,
            "src_row",
            "data_rows",
            *field_exprs,
            "unreadable",
            *OTHER_COLUMNS,
        )
        .transform(clean_identifiers, layout.identifiers)
    )


def _parse_field(text: Column, field: Field) -> Column:
    return parse_date(text) if field.type == "date" else parse_number(text, field.type)


def _collect_parse_errors(layout: Layout) -> Column:
    def build_parse_error(name: str) -> Column:
        text = get("texts", layout.names.index(name))
        return when(isnull(name) & text.isNotNull(), struct(lit(name), text))

    parse_errors = array(*map(build_parse_error, layout.dates + layout.numbers))
    return array_compact(
        parse_errors.cast("array<struct<column_name:string,cell_text:string>>")
    )


def _get_passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "html"]


def _split_row(df: DataFrame, row_col: str, cells_col: str, ends_col: str) -> DataFrame:
    """Split a grid row into normalized cells, plus their end positions if any has a colspan."""
    has_colspan = col(row_col).contains(ROW_DELIMITER)
    text = when(has_colspan, substring_index(row_col, ROW_DELIMITER, 1)).otherwise(
        col(row_col)
    )
    end_positions = when(
        has_colspan,
        from_json(substring_index(row_col, ROW_DELIMITER, -1), "array<bigint>"),
    )
    # The generator forces a single evaluation; otherwise Spark re-splits the row per cell lookup.
    normalized_cells = explode(array(_normalize_cell_texts(cells_col)))
    return df.withColumns({cells_col: text, ends_col: end_positions}).withColumn(
        cells_col, normalized_cells
    )


def _normalize_cell_texts(row_col: str) -> Column:
    """Split a row into cells, collapsing whitespace and converting null tokens to null."""
    text = col(row_col)
    collapsed = regexp_replace(text, f"[{WHITE_SPACE}&&[^{CELL_DELIMITER}]]+", " ")
    normalized = when(
        text.contains("  ") | text.rlike(_IRREGULAR_WHITESPACE), collapsed
    ).otherwise(text)
    return transform(
        split(normalized, CELL_DELIMITER),
        lambda cell: when(~trim(cell).isin(*NULL_TOKENS), trim(cell)),
    )


def _get_cell_start_column(cell_idx: Column, ends_col: str) -> Column:
    return coalesce(get(ends_col, cell_idx - 1), cell_idx)


def _get_cell_at(column: Column) -> Column:
    """Return the row's cell text at a column index, resolving colspans without expanding them."""
    preceding_count = size(F.filter("ends", lambda end: end <= column))
    cell_idx = when(isnull("ends") | column.isNull(), column).otherwise(preceding_count)
    return get("cells", cell_idx.try_cast("int"))


def _expand_colspans(cells_col: str, ends_col: str) -> Column:
    def repeat_cell(text: Column, idx: Column) -> Column:
        colspan = _get_cell_start_column(idx + 1, ends_col) - _get_cell_start_column(
            idx, ends_col
        )
        return array_repeat(text, colspan.cast("int"))

    return flatten(transform(cells_col, repeat_cell))


def _rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into `row_no`, `cells` and `ends`. An empty block yields one row of nulls."""
    exploded_df = blocks.select("*", posexplode_outer("block").alias("in_block", "row"))
    numbered_df = exploded_df.withColumn("row_no", col("first_row") + col("in_block"))
    return _split_row(numbered_df, "row", "cells", "ends")


def _split_into_blocks(documents: DataFrame, table_no: int | None = None) -> DataFrame:
    """Split tables into blocks of rows that each include the header, avoiding a join.

    A scan that saturates the cluster is not shuffled, since an input split holds about as much
    text as the largest possible document. A smaller scan is rebalanced so that a very large
    document is spread across many tasks.
    """
    block_size = _ROWS_PER_BLOCK
    row_blocks = expr(
        f"""if(height > 0, transform(sequence(0, size(rows) - 1, {block_size}), first -> transform(
            sequence(first, least(first + {block_size}, size(rows)) - 1), at -> rows[at])), NULL)"""
    )
    blocks = (
        _parse_tables(documents, table_no)
        .select("*", posexplode_outer(row_blocks).alias("block_no", "block"))
        .withColumn("first_row", col("first_row") + col("block_no") * block_size)
    )
    if scan_saturates_cluster(documents):
        return blocks
    return blocks.hint("rebalance", *_get_passthrough_columns(documents), "first_row")


def _parse_tables(documents: DataFrame, table_no: int | None) -> DataFrame:
    """Parse one table, or all, with `header`, `width` and `height`; nulls if it is missing.

    A table may be returned in several parts, each holding the `rows` starting at `first_row`.
    Exactly one part has `first_row` 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    passthrough_cols = _get_passthrough_columns(documents)
    is_flat = col("flat") != ""
    chunks = posexplode_outer(when(~is_flat, split_into_chunks(col("html"))))
    flat_width = array_max(
        transform("rows", lambda row: size(split(row, CELL_DELIMITER)))
    )
    return (
        documents.withColumn(
            "flat", explode(array(extract_flat_table(col("html"), table_no)))
        )
        .select(*passthrough_cols, "flat", chunks.alias("piece_no", "piece"))
        .select(
            *passthrough_cols,
            "flat",
            inline_outer(parse_table_parts("piece_no", "piece", table_no)),
        )
        .filter("first_row IS NOT NULL")
        .withColumn("table_no", when(is_flat, table_no or 0).otherwise(col("table_no")))
        .withColumn(
            "rows", when(is_flat, parse_flat_rows(col("flat"))).otherwise(col("rows"))
        )
        .withColumn("width", coalesce(col("width").cast("bigint"), flat_width))
        .withColumn("header", coalesce("header", get("rows", 0)))
        .withColumn("height", coalesce("height", array_size("rows")))
    )
