"""Test ingestion queries over landed documents against brute-force results."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from schedule_audit.layouts import ALARM_COLUMNS, load_header_map
from schedule_audit.lines import AUTO, LINES, PROPERTY
from schedule_audit.plans.intake import ingest
from schedule_audit.plans.intake.relandings import relanded_export_changes
from schedule_audit.plans.reconciliation.totals import landed_download_variance
from schedule_audit.plans.steps.checking import control_table_scan, html_table_scan
from tests import brute_force
from tests.brute_force import get_current_landings, html_grids
from tests.records import (
    JUNE,
    NOON,
    make_export_file,
    render_html_table,
    make_summary_page,
    vehicle,
)
from tests.support import assert_same_rows, read_rows, to_sorted_tuples


def get_download_key(row):
    return row["as_of"], row["download_id"]


def test_html_table_cells_match_brute_force(spark, folder):
    expected = [
        (file["file_id"], table_no, row_no, col_no, text)
        for file in read_rows(folder, "export_files")
        for table_no, grid in enumerate(html_grids(file["html"]))
        for row_no, row in enumerate(grid)
        for col_no, text in enumerate(row)
    ]
    assert to_sorted_tuples(ingest.html_table_cells(spark, folder)) == sorted(expected)


def test_html_table_scan_returns_rows_of_all_building_exports(spark, folder):
    expected = brute_force.export_rows(read_rows(folder, "export_files"), PROPERTY)
    assert_same_rows(html_table_scan(spark, folder), expected)


def test_ingested_buildings_match_brute_force(spark, folder):
    files = get_current_landings(read_rows(folder, "export_files"))
    expected = brute_force.export_rows(files, PROPERTY)
    for row in expected:
        row["alarms"] = [row.pop(name) for name in ALARM_COLUMNS]
    assert_same_rows(ingest.ingest_building_exports(spark, folder), expected)


def test_ingested_vehicles_match_brute_force(spark, folder):
    expected = brute_force.export_rows(
        get_current_landings(read_rows(folder, "export_files")), AUTO
    )
    assert_same_rows(ingest.ingest_vehicle_exports(spark, folder), expected)


def test_rejected_cells_match_brute_force(spark, folder):
    files = get_current_landings(read_rows(folder, "export_files"))
    expected = [
        lineage
        | {
            "line": line.name,
            "column_name": field.name,
            "cell_text": cell_texts[field.name],
        }
        for line in LINES
        for lineage, cell_texts in brute_force.iter_export_rows(files, line)
        for field in line.layout.fields
        if cell_texts[field.name] is not None
        and brute_force.parse_cell(cell_texts[field.name], field) is None
    ]
    assert expected
    assert_same_rows(ingest.rejected_cells(spark, folder), expected)


def test_relanded_export_changes_diff_first_and_latest_landings(spark, folder):
    def count_records(file, line):
        rows = brute_force.export_rows([file], line)
        return Counter(tuple(row[name] for name in line.layout.names) for row in rows)

    files = read_rows(folder, "export_files")
    expected = []
    for first_file, latest_file in zip(
        get_current_landings(files, min), get_current_landings(files)
    ):
        for line in LINES:
            if (
                first_file is not latest_file
                and latest_file["file_name"] == line.export_name
            ):
                before, after = count_records(first_file, line), count_records(
                    latest_file, line
                )
                counts = (
                    records.total()
                    for records in (before & after, before - after, after - before)
                )
                identifiers = (
                    line.export_name,
                    first_file["file_id"],
                    latest_file["file_id"],
                )
                expected.append((*get_download_key(latest_file), *identifiers, *counts))
    assert expected
    assert to_sorted_tuples(relanded_export_changes(spark, folder)) == sorted(expected)


def test_landed_exports_are_reconciled_with_summary_page_of_same_download(
    spark, tables_of
):
    tables = tables_of(
        export_files=[
            make_export_file(AUTO, [vehicle()] * size, download_id=size)
            for size in (1, 2, 3)
        ],
        summary_pages=[
            make_summary_page([0] * 6, vehicles=2, download_id=n) for n in (1, 2, 4)
        ],
    )
    actual_df = landed_download_variance(spark, tables.folder)
    assert to_sorted_tuples(actual_df, "download_id", "status", "vehicle_count") == [
        (1, "differs", -1),
        (2, "agrees", 0),
        (3, "no_page", None),
        (4, "differs", -2),
    ]


def test_failed_landing_does_not_fall_back_to_earlier_landing(tables_of, tmp_path):
    first_landing = make_export_file(AUTO, [vehicle(model_year="TBD")])
    failed_landing = {
        **first_landing,
        "html": None,
        "file_id": 0,
        "landed_at": NOON + timedelta(minutes=1),
    }
    for landings, expected_count in [
        ([first_landing], 1),
        ([first_landing, failed_landing], 0),
    ]:
        tables = tables_of(export_files=landings)
        ingested_df = ingest.ingest_exports(
            tables.export_files(), AUTO, str(tmp_path), [JUNE]
        )
        assert ingested_df.count() == expected_count
        rejected_df = tables.spark.read.parquet(f"{tmp_path}/vehicle_rejected_cells")
        assert to_sorted_tuples(
            rejected_df, "column_name", "cell_text"
        ) == expected_count * [("model_year", "TBD")]


def test_control_totals_use_second_table_of_latest_page(spark, tables_of):
    totals_html = render_html_table(
        [["Total Sq.Ft.", "Total Count", "Total Count"], ["1,000.5", "7", "8"]]
    )
    tables = tables_of(
        summary_pages=[
            {
                "html": f"<table><tr><td>Search<td>{totals_html}</table>",
                "count_label": "(3)",
            },
            make_summary_page([1] * 6, saved_at=NOON - timedelta(hours=1)),
            make_summary_page([2] * 6, [3] * 6, vehicles=1234, download_id=2),
        ]
    )
    columns = (
        "page_id",
        "readable",
        "total_count",
        "total_li_value",
        "total_sq_ft",
        "vehicle_count",
    )
    assert to_sorted_tuples(ingest.control_totals(spark, tables.folder), *columns) == [
        (1, True, 7, None, Decimal("1000.50"), 3),
        (3, False, None, None, None, 1234),
    ]
    scanned_rows = to_sorted_tuples(
        control_table_scan(spark, tables.folder), "page_id", "src_row", "total_count"
    )
    assert scanned_rows == [(1, 1, 7), (2, 1, 1), (3, 1, 2), (3, 2, 3)]


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"column": "vin", "type": "id", "headers": "VIN"}, "a list of headers"),
        ({"column": "vin", "type": "float", "headers": ["VIN"]}, "one of the types"),
        (
            {"column": "vin", "type": "date", "headers": ["VIN"]},
            "no column 'vin' of that type",
        ),
        (
            {"column": "colour", "type": "text", "headers": ["Colour"]},
            "no column 'colour'",
        ),
    ],
)
def test_invalid_header_map_raises_value_error(tmp_path, entry, complaint):
    (tmp_path / "map.json").write_text(json.dumps([entry]))
    with pytest.raises(ValueError, match=complaint):
        AUTO.layout.under(load_header_map(tmp_path / "map.json"))
