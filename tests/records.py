"""Factories for valid synthetic rows and documents, with per-field overrides for tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from schedule_audit.layouts import (
    BUILDING_EXPORT_LAYOUT,
    SUMMARY_TABLE_LAYOUT,
    VEHICLE_EXPORT_LAYOUT,
    Layout,
)
from schedule_audit.lines import Line

APRIL = date(2024, 4, 30)
MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 30)
NOON = datetime(2024, 6, 30, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DOWNLOAD_COLUMNS = {"as_of": pa.date32(), "download_id": pa.int64()}
_ROSTER_COLUMNS = {
    "member_id": pa.string(),
    "as_of": pa.date32(),
    "contract_no": pa.string(),
}


def _build_archive_schema(layout: Layout) -> dict[str, pa.DataType]:
    numeric_types = {"int": pa.int32(), "decimal(18,2)": pa.decimal128(18, 2)}
    export_columns = {
        field.name: numeric_types.get(field.type, pa.string())
        for field in layout.fields
    }
    return {
        "row_id": pa.int64(),
        **_DOWNLOAD_COLUMNS,
        "landed_at": _TIMESTAMP_TYPE,
        **export_columns,
    }


TABLE_SCHEMAS = {
    "building_rows": _build_archive_schema(BUILDING_EXPORT_LAYOUT),
    "vehicle_rows": _build_archive_schema(VEHICLE_EXPORT_LAYOUT),
    "export_files": {
        "file_id": pa.int64(),
        **_DOWNLOAD_COLUMNS,
        "file_name": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "html": pa.string(),
    },
    "summary_pages": {
        "page_id": pa.int64(),
        **_DOWNLOAD_COLUMNS,
        "saved_at": _TIMESTAMP_TYPE,
        "html": pa.string(),
        "count_label": pa.string(),
    },
    "property_roster": _ROSTER_COLUMNS,
    "auto_roster": _ROSTER_COLUMNS,
    "territory": dict.fromkeys(["member_id", "county", "wind_territory"], pa.string()),
}


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all seven tables as Parquet. IDs start at 1; other lineage defaults to one June download."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [
            dict.fromkeys(["row_id", "file_id", "page_id"], row_number)
            | {
                "as_of": JUNE,
                "download_id": 1,
                "landed_at": NOON,
                "saved_at": NOON,
                **row,
            }
            for row_number, row in enumerate(tables.pop(name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    assert not tables
    return str(data_dir)


def building(**overrides: object) -> dict:
    """Return a building record whose defaults pass every validation rule."""
    return {
        **dict.fromkeys(
            ["entry_alarm", "manual_fire_alarm", "auto_fire_alarm", "sprinkler"], "Y"
        ),
        "member_id": '="001"',
        "site_id": '="01"',
        "building_id": '="01"',
        "asset_id": "A1",
        "building_name": "Gym",
        "inspected_on": "5/1/2015",
        "scope": "Full",
        "year_built": 1990,
        "protection_class": 3,
        "iso_class": "2",
        "wall_type": "Brick",
        "heating": "Gas",
        "cooling": "Split",
        "roof_material": "Tile",
        "roof_pitch": "Flat",
        "address1": "1 Main St",
        "city": "Waco",
        "state": "TX",
        "zip": "76701",
        "latitude": "N 31 33.000",
        "longitude": "W 097 08.000",
        "building_value": 100,
        **overrides,
    }


def vehicle(**overrides: object) -> dict:
    """Return a vehicle record whose defaults pass every validation rule."""
    return {
        "vehicle_id": "V1",
        "member_id": '="001"',
        "vin": '="11111111111111111"',
        "site_id": '="01"',
        "description": "CC1 - CAR / SUV",
        "vehicle_type": "CC1",
        "model_year": 2020,
        "acquired_on": "3/7/2020",
        **overrides,
    }


def roster(*member_ids: str | None, as_of: date = JUNE) -> list[dict]:
    return [
        {"member_id": member_id, "as_of": as_of, "contract_no": "C1"}
        for member_id in member_ids
    ]


def render_html_table(rows: Iterable[Iterable[object]]) -> str:
    def render_cells(row: Iterable[object]) -> str:
        return "".join(
            f"<td>{'' if cell is None else escape(str(cell))}</td>" for cell in row
        )

    return f"<table>{''.join(f'<tr>{render_cells(row)}</tr>' for row in rows)}</table>"


def make_export_file(line: Line, assets: Iterable[Mapping], **lineage: object) -> dict:
    """Return an `export_files` record for the coverage line, with `assets` as an HTML table."""
    rows = ([asset.get(name) for name in line.layout.names] for asset in assets)
    html = render_html_table([line.layout.headers.values(), *rows])
    return {"file_name": line.export_name, "html": html, **lineage}


def make_summary_page(
    *totals: Sequence[object], vehicles: int = 0, **lineage: object
) -> dict:
    """Return a `summary_pages` record with the given rows, each holding six building totals."""
    html = render_html_table([["Search"]]) + render_html_table(
        [SUMMARY_TABLE_LAYOUT.headers.values(), *totals]
    )
    return {"html": html, "count_label": f"({vehicles:,} records selected)", **lineage}
