"""Test HTML table parsing on synthetic markup, much of it deliberately malformed."""

import tracemalloc

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, repeat

from schedule_audit.cluster import create_small_df
from schedule_audit.layouts import Field, Layout
from schedule_audit.sources import irregular_markup
from schedule_audit.sources.flat_markup import extract_flat_table
from schedule_audit.sources.html_tables import (
    extract_table_cells,
    extract_table_outline,
    detect_tables,
    extract_table_records,
)
from tests import support
from tests.brute_force import group, html_grids
from tests.records import render_html_table
from tests.support import get_executed_plan, to_sorted_tuples

CASES = {
    "no document": (None, []),
    "no table": ("<p>a < b</p><td>stray</td>", []),
    "no cells": ("<table><tr></tr></table>", []),
    "case and attributes": (
        "<TABLE BORDER=1><Tr class='r'><TH>a</th><TD NOWRAP title=\"1 > 0\">b</TD></TR></TABLE>",
        [[["a", "b"]]],
    ),
    "no end tags": (
        "<table><tr><td>a<td>b<tr><td>c</table>after",
        [[["a", "b"], ["c", None]]],
    ),
    "omitted row start": ("<table><td>a</tr><td>b</table>", [[["a"], ["b"]]]),
    "empty row": ("<table><tr><tr><td>a</table>", [[[None], ["a"]]]),
    "cut off in a cell": ("<table><tr><td>a</td><td>b", [[["a", "b"]]]),
    "cut off in a tag": ("<table><tr><td>a</td><td cla", [[["a"]]]),
    "sections and captions": (
        "<table><caption>x</caption><thead><tr><th>a<tbody><tr><td>b</td> x </tbody></table>",
        [[["a"], ["b"]]],
    ),
    "inner tags add nothing": ("<table><tr><td><b>a</b><br>b<p>c</table>", [[["abc"]]]),
    "a bare angle bracket is text": (
        "<table><tr><td>1 < 2 > 0</table>",
        [[["1 < 2 > 0"]]],
    ),
    "entities are decoded once": (
        "<table><tr><td>&lt;td&gt; &amp;lt; &#34;&#x41;&quot; &eacute;&apos; R&D</td></tr></table>",
        [[['<td> &lt; "A" é\' R&D']]],
    ),
    "white space": (
        "<table><tr><td>\n a&nbsp;\u2003\v b&#x20;</td><td>\u200b</td></tr></table>",
        [[["a b", "\u200b"]]],
    ),
    "null tokens": (
        render_html_table(
            [["", "\u00a0", " N/A ", "#N/A", "nan", "NULL", "None", "Na"]]
        ),
        [[[*[None] * 6, "None", "Na"]]],
    ),
    "comments": (
        "<!-- <table><tr><td>old</table> --><table><tr><td>a<!-- </td><td> -->b</table>",
        [[["ab"]]],
    ),
    "scripts hold no markup": (
        "<script>write('<table><tr><td>x')</script><table><tr><td>a</table>",
        [[["a"]]],
    ),
    "hidden elements": (
        "<div style='display:none'><div></div><table><tr><td>x</table></div><table>"
        '<tr style="color: red; DISPLAY : none"><td>x<tr><td style=display:none>x'
        "<td><i style='display:none'>x<i>x</i>x</i>a<br style='display:none'>b</table>",
        [[["ab"]]],
    ),
    "a parent's end tag ends a hidden element": (
        "<table><tr><td><b><i style='display:none'>x</b>a</table>",
        [[["a"]]],
    ),
    "a list item or paragraph ends a hidden one, through inline tags": (
        "<table><tr><td><li style='display:none'><b>x<li>a<td><p style='display:none'><i>x<p>b"
        "<td><li style='display:none'><ul><li>x</ul><li>c</table>",
        [[["a", "b", "c"]]],
    ),
    "a very wide cell": (
        "<table><tr><td colspan=1500 rowspan=2>a<td>b<tr><td>c<tr><td>d</table>",
        [[[*["a"] * 1500, "b"], [*["a"] * 1500, "c"], ["d", *[None] * 1500]]],
    ),
    "unknown declarations": ("<table><tr><td><![junk]>a</table>", [[["a"]]]),
    "endless tags": ("<table><tr><td>a" + "<a " * 50_000, [[["a"]]]),
    "endless nesting": (
        "<table><tr><td>a" + "<b>" * 50_000 + "</i>" * 50_000,
        [[["a"]]],
    ),
    "white space between the cells of a nested table": (
        "<table><tr><td><table><tr><td>a</td>\n<td>b</td></tr>\n<tr><td>c</td></tr><tr><td>d",
        [[["a b cd"]], [["a", "b"], ["c", None], ["d", None]]],
    ),
    "only a style hides": ("<table><tr><td title='display:none'>a</table>", [[["a"]]]),
    "spans": (
        "<table><tr><td rowspan=2 colspan='2'>a<td>b<tr><td>c<tr><td>d<td rowspan=9>e</table>",
        [[["a", "a", "b"], ["a", "a", "c"], ["d", "e", None]]],
    ),
    "a span beyond a short row": (
        "<table><tr><td>a<td>b<td rowspan=2>c<tr><td>d</td></tr></table>",
        [[["a", "b", "c"], ["d", None, "c"]]],
    ),
    "invalid spans": (
        "<table><tr><td colspan=0>a<td colspan=-2 rowspan=x>b<td colspan>c<tr><td>d</table>",
        [[["a", "b", "c"], ["d", None, None]]],
    ),
    "nested tables": (
        "<table><tr><td>a<table><tr><td>b</td><td>c</td></tr></table>d<td>e</table><table><td>f",
        [[["abcd", "e"]], [["b", "c"]], [["f"]]],
    ),
}


def parse_tables(spark, documents):
    """Parse the documents with Spark and return each one's tables as lists of rows."""
    cells = to_sorted_tuples(
        extract_table_cells(
            create_small_df(spark, enumerate(documents), "id int, html string")
        )
    )

    def to_nested_lists(rows, depth):
        if depth == 4:
            ((*_, text),) = rows
            return text
        groups = group(rows, lambda row: row[depth])
        assert list(groups) == list(range(len(groups)))
        return [
            to_nested_lists(group_rows, depth + 1) for group_rows in groups.values()
        ]

    cells_by_document = group(cells, lambda row: row[0])
    return [
        to_nested_lists(cells_by_document.get(document_id, []), 1)
        for document_id in range(len(documents))
    ]


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(CASES, parse_tables(spark, [html for html, _ in CASES.values()])))


@pytest.mark.parametrize("case", CASES)
def test_markup_parses_to_expected_tables(results, case):
    assert results[case] == CASES[case][1]


def test_long_table_preserves_all_rows_in_order(spark):
    rows = [[str(i), "x" * (i % 300) or None] for i in range(20_000)]
    assert parse_tables(spark, [render_html_table(rows)]) == [[rows]]


def _table_strategy(cell_content):
    span_attrs = st.sampled_from(
        ["", "", "", " colspan=2", " rowspan=2", ' rowspan="3" colspan=2']
    )
    style_attrs = st.sampled_from(["", "", "", " class=x", " style='display: none'"])
    cell = st.builds(
        "<td{}{}>{}{}".format,
        span_attrs,
        style_attrs,
        cell_content,
        st.sampled_from(["</td>", ""]),
    )
    cells = st.lists(cell, max_size=4).map("".join)
    row = st.builds(
        "<tr{}>{}{}".format,
        style_attrs,
        cells,
        st.sampled_from(["</tr>", "</tr>\n", ""]),
    )
    return st.lists(row, max_size=5).map(
        lambda rows: f"<table><tr><th>h{''.join(rows)}</table>"
    )


_CELL_TEXTS = st.sampled_from(
    ["a", " b\n", "", "N/A", "&amp;", "<b>c</b>", "d<br>e", "<!-- <tr> -->"]
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        _table_strategy(_CELL_TEXTS | _CELL_TEXTS | _table_strategy(_CELL_TEXTS)),
        min_size=10,
        max_size=30,
    )
)
def test_generated_tables_match_reference_parser(spark, documents):
    assert parse_tables(spark, documents) == list(map(html_grids, documents))


_FLAT_CELL_TEXTS = st.sampled_from(
    [
        "a",
        " b\n",
        "",
        "N/A",
        "&amp;lt;",
        "&lt;td&gt;&nbsp;",
        "<B id='x y'>c</b> ",
        "é<br/>&quot;",
    ]
)
_FLAT_CELLS = st.builds(
    "{}{}{}".format,
    st.sampled_from(["<td>", "<TD nowrap>", '<td style="color: red" align=left>']),
    _FLAT_CELL_TEXTS,
    st.sampled_from(["</td>", "</TD>\n", ""]),
)
_FLAT_ROWS = st.builds(
    "{}{}{}".format,
    st.sampled_from(["<tr>", "<TR class=odd>\n "]),
    st.lists(_FLAT_CELLS, min_size=1, max_size=4).map("".join),
    st.sampled_from(["</tr>", "</tr>\r\n", ""]),
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(_FLAT_ROWS, min_size=1, max_size=5).map("".join),
        min_size=20,
        max_size=40,
    )
)
def test_spark_and_python_parsers_agree_on_flat_tables(spark, bodies):
    flat_html = [
        f"<html><h1>Title</h1><table border=1>\n<tbody>{body}</table>"
        for body in bodies
    ]
    commented_html = [f"<!-- saved -->{html}" for html in flat_html]
    documents_df = create_small_df(
        spark, zip(flat_html + commented_html), "html string"
    )
    flat_df = documents_df.filter(extract_flat_table(col("html"), None) != "")
    assert to_sorted_tuples(flat_df) == sorted(zip(flat_html))
    assert parse_tables(spark, flat_html + commented_html) == 2 * list(
        map(html_grids, flat_html)
    )


def test_detect_tables_flags_documents_without_tables(spark):
    documents_df = create_small_df(
        spark,
        [(name, html) for name, (html, _) in CASES.items()],
        "name string, html string",
    )
    assert to_sorted_tuples(
        detect_tables(documents_df).filter("NOT has_table"), "name"
    ) == [("no document",), ("no table",)]


def test_extract_table_records_handles_huge_colspan(spark):
    wide_cell = "<td colspan=9000000000000>"
    html = (
        f"<table><tr><td>A{wide_cell}X<td>B<tr>{wide_cell}1<td>2<td>3<tr><td>4</table>"
    )
    layout = Layout((Field("a", "A"), Field("b", "B")))
    records_df = extract_table_records(
        create_small_df(spark, [(html,)], "html string"), layout
    )
    assert to_sorted_tuples(records_df, "src_row", "a", "b") == [
        (1, "1", "3"),
        (2, "4", None),
    ]


def test_input_with_enough_partitions_is_not_shuffled(spark, sample_folder):
    documents_df = spark.read.parquet(f"{sample_folder}/export_files.parquet").select(
        "html"
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert "Exchange" not in get_executed_plan(
            extract_table_cells(documents_df).filter("row_no = 0")
        )


@pytest.mark.parametrize("length", [1, 25])
def test_results_are_independent_of_chunk_boundaries(spark, monkeypatch, length):
    cases = [case for case in CASES.values() if len(case[0] or "") < 1000]
    documents, expected_grids = map(list, zip(*cases))
    documents_df = create_small_df(spark, enumerate(documents), "id int, html string")
    layout = Layout((Field("a", "a"), Field("b", "b")))

    def collect_outputs():
        records_df = extract_table_records(documents_df, layout, keep_empty=True)
        return (
            to_sorted_tuples(extract_table_outline(documents_df)),
            to_sorted_tuples(detect_tables(documents_df)),
            to_sorted_tuples(records_df),
        )

    unchunked_outputs = collect_outputs()
    monkeypatch.setattr(irregular_markup, "PIECE_LENGTH", length)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert parse_tables(spark, documents) == expected_grids
        assert collect_outputs() == unchunked_outputs


def test_python_parser_has_low_peak_memory_on_long_irregular_document(spark):
    row_html = f"<tr><td colspan=2>{'x' * 4000}"
    row_count = 10_000
    html = concat(lit("<table>"), repeat(lit(row_html), "height"), lit("<td>last"))
    document_df = spark.range(row_count, row_count + 1).selectExpr("int(id) AS height")
    (chunks,) = document_df.select(irregular_markup.split_into_chunks(html)).first()
    tracemalloc.start()
    try:
        parts_by_chunk = irregular_markup._parse_parts_by_chunk(chunks, None)
        sizes = [
            (*part[1:3], len(part[-1]))
            for chunk_parts in parts_by_chunk
            for part in chunk_parts
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {size[:2] for size in sizes} == {(3, row_count)}
    assert sum(size[2] for size in sizes) == row_count
    assert peak_bytes < len(row_html) * row_count / 4
