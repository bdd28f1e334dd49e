"""Generate small synthetic, deliberately corrupted tables in which nearly every row is an edge case.

Values are sampled from short lists, so duplicate keys are common. The distribution is skewed: the
first value in each list is a hot key that accounts for about a third of the rows.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from html import escape
from random import Random

from schedule_audit.lines import AUTO, PROPERTY, Line
from tests.records import JUNE, MAY, building, make_summary_page, vehicle

RUNS = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
UNBLOCKED_RUNS = RUNS[1:3]
BUILDINGS_ONLY = date(2024, 2, 10)
VEHICLES_ONLY = date(2024, 4, 10)

_MEMBER_IDS = [
    '="001"',
    "001",
    ' 0\t0\u00a02"',
    '="003"',
    "O04",
    "4",
    '=""',
    "0\u200b05",
    "é",
    None,
]
_IN_FORCE_IDS = ["001", "002", "003 ", "004", "04", "0005", "006", "", None]
_AMOUNTS = [
    Decimal(text) for text in ("250000", "0", "-5.25", "999.99", "1000000.01", "80.5")
]
_AMOUNTS += [Decimal("9999999999999999.99"), None]
_DATES = [
    "5/1/2015",
    "01/01/2008",
    "1/2/2008 12:00:00 AM",
    "2024-02-29T23:59:59",
    "2/30/2019",
]
_DATES += [
    "1/1/1900 9:30:00 AM",
    "12/31/1956",
    "2010-03-07 24:00:00",
    "3/7/2010 13:05:00 PM",
]
_DATES += [
    "13/1/2010",
    "6/7/15",
    " 3/7/2010",
    "3/7/2010\n",
    "1/1/0201",
    "٣/٧/٢٠١٠",
    "",
    None,
]
_TEXTS = [
    "plain",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines\r\nthree\r",
    " padded ",
    "",
]
_TEXTS += ["#hail", "Hail 😀", "None", "null", None]
_BUILDING_FIELD_VALUES = {
    "member_id": _MEMBER_IDS,
    "site_id": ['="01"', "02", "0 3", '=""', None],
    "building_id": [None, "", *map(str, range(120))],
    "asset_id": ["7", None, None, "", " 7", *map(str, range(90))],
    "building_name": [
        "North Campus Science Laboratory",
        "north campus science-laboratory!",
        "North Campus Science Laboratory 2",
        "Site LAND Improvements",
        "é",
        "",
        None,
    ],
    "address1": [
        "1200 West Riverside Boulevard",
        "1200 West Riverside Boulevards",
        "1",
        "",
        None,
    ],
    "inspected_on": _DATES,
    "scope": ["Full", "", None],
    "year_built": [1990, 1845, 1846, 2023, 2024, 2025, 0, -(2**31), None],
    "protection_class": [3, 0, 1, 10, 11, None],
    "sprinkler": ["Y", "", None],
    "entry_alarm": ["N", "Y", None],
    "iso_class": ["2", "4", "7", None],
    "cooling": ["None", "Split", None],
    "city": ["Waco", "", None],
    "state": ["TX", "tx", "TX ", None],
    "zip": [
        "78701",
        "78701-1234",
        "787011",
        "7870",
        "68701",
        "x\n78701",
        "78701\n",
        "7٨٧٠١",
        None,
    ],
    "latitude": [
        *(f"N 30 15.{thousandths:03}" for thousandths in (0, 20, 45, 100, 125, 230)),
        *(
            "N 24",
            "N 24\n",
            "N 24\r",
            "N 37 00",
            "N 90 00",
            "N 90 01",
            "S 0 0",
            "N 30 60",
            None,
        ),
    ],
    "longitude": [
        *(f"W 097 44.{thousandths:03}" for thousandths in (0, 25, 110)),
        *(
            "W 97 44",
            "W 180 00",
            "E 179 59.99",
            "W 107",
            "W 093 00",
            "w 097 44",
            "-97.7",
            None,
        ),
    ],
    "building_value": _AMOUNTS,
    "contents_value": _AMOUNTS,
    "land_improvement_value": _AMOUNTS[::-1],
    "sqft_above": _AMOUNTS,
    "sqft_below": _AMOUNTS[::-1],
    "occupancy": ["Gymnasium", "gymnasium", "", None],
    "vacant": ["N", "n", None],
    "flood_zone": ["X", None],
    "remarks": _TEXTS,
    "address_id": _TEXTS,
}
_VEHICLE_FIELD_VALUES = {
    "vehicle_id": [None, "", *map(str, range(90))],
    "member_id": _MEMBER_IDS,
    "vin": [
        *(
            '="UNKNOWN"',
            "1M8GDM9AXKP042788",
            '="1m8gdm9axkp042788"',
            "1M8GDM9A1KP042788",
        ),
        *("1M8GDM9AXKP04278O", "ß" * 17, "😀" * 17, "1" * 18, '=""', None),
    ],
    "description": [
        "CC1 - CAR / SUV",
        " BB2 - BUS SEATING 21+ ",
        "BB2 - BUS SEATING 21",
        "",
        None,
    ],
    "vehicle_type": [
        "CC1",
        "XTT1 BB1",
        "cc1",
        " CC1",
        None,
        *(f"NEW{n}" for n in range(25)),
    ],
    "model_year": [2020, 1936, 1937, 2025, 2026, 2027, -(2**31), None],
    "acquired_on": _DATES,
    "make": ["Acme", "ACME", None],
    "purchase_price": _AMOUNTS,
    "remarks": _TEXTS,
}
_MALFORMED_NUMBERS = [
    "TBD",
    "$1,200",
    "1,2,3",
    "1.005",
    "-1.005",
    "1e3",
    "+1",
    "1.",
    "9" * 17,
    "N/A",
]
_CELL_TEMPLATES = [
    "<td>{}",
    "<TD NOWRAP>\n <b>{}</b>&nbsp;</TD>",
    "<th><span style='display : none'>x<span>y</span>z</span>{}<!-- </td> --></th>",
    '<td><a title="a > b">{}</a></td>',
    '<td colspan="x" rowspan=0>{}</td>',
    "<td colspan=2>{}</td>",
    '<td rowspan="3">{}</td>',
    '<td style="DISPLAY:NONE">hidden</td><td>{}</td>',
    "<td><table><tr><td>{}</td></tr></table></td>",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    buildings = _generate_archive_rows(rng, PROPERTY, RUNS, 110)
    buildings += [
        row | {"asset_id": None}
        for row in _generate_archive_rows(rng, PROPERTY, [BUILDINGS_ONLY], 3)
    ]
    vehicles = _generate_archive_rows(rng, AUTO, [*RUNS, VEHICLES_ONLY], 60)
    for row in buildings:
        # Inject correlations: one column predicts a null city; two others jointly predict a null address1.
        row["appraiser_code"] = None if row["city"] is not None else "careless"
        row["region_code"] = (
            "1" if row["address1"] is None or row["vacant"] == "N" else ""
        )
        row["ownership"] = (
            "Leased" if row["address1"] is None or row["vacant"] != "N" else None
        )
    for rows in buildings, vehicles:
        for row, row_id in zip(rows, rng.sample(range(-(2**61), 2**61), len(rows))):
            row["row_id"] = row_id
    return {
        "building_rows": buildings,
        "vehicle_rows": vehicles,
        "export_files": [_generate_export_file(rng) for _ in range(60)],
        "summary_pages": [_generate_summary_page(rng) for _ in range(50)],
        "property_roster": _roster(rng),
        "auto_roster": _roster(rng),
        "territory": [
            {
                "member_id": _pick_value(rng, _IN_FORCE_IDS),
                "county": rng.choice(["Añil", "AÑIL", None]),
                "wind_territory": rng.choice(["1", "2", None]),
            }
            for _ in range(12)
        ]
        + 2 * [{"member_id": "003", "county": None, "wind_territory": "5"}],
    }


def _pick_value[Value](rng: Random, values: list[Value]) -> Value:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_asset(rng: Random, line: Line) -> dict:
    make_asset, field_values = (
        (building, _BUILDING_FIELD_VALUES)
        if line is PROPERTY
        else (vehicle, _VEHICLE_FIELD_VALUES)
    )
    return make_asset(
        **{name: _pick_value(rng, choices) for name, choices in field_values.items()}
    )


def _generate_lineage(rng: Random, run_date: date) -> dict:
    delay = timedelta(
        hours=rng.choice([0, 1, 24, 900]), microseconds=rng.choice([0, -1])
    )
    timestamp = datetime.combine(run_date, time(), UTC) + delay
    return {
        "as_of": run_date,
        "download_id": rng.randrange(5),
        "landed_at": timestamp,
        "saved_at": timestamp,
    }


def _generate_archive_rows(
    rng: Random, line: Line, run_dates: list[date], rows_per_run: int
) -> list[dict]:
    assets = [_generate_asset(rng, line) for _ in range(rows_per_run)]
    return [
        rng.choice(assets) | _generate_lineage(rng, run_date)
        for run_date in run_dates
        for _ in assets
    ]


def _roster(rng: Random) -> list[dict]:
    return [
        {
            "member_id": member_id,
            "as_of": run_date,
            "contract_no": rng.choice(["C1", "C2", None]),
        }
        for run_date in [*RUNS, MAY, JUNE]
        for member_id in 2
        * (
            ["001"]
            if run_date in (*UNBLOCKED_RUNS, MAY)
            else rng.sample(_IN_FORCE_IDS, 7)
        )
    ]


def _generate_summary_page(rng: Random) -> dict:
    cell_values = ["1,234", "0", "-5.255", "TBD", None]
    totals = [
        [rng.choice(cell_values) for _ in range(6)]
        for _ in range(rng.choice([1, 1, 1, 0, 2]))
    ]
    page = make_summary_page(
        *totals, **_generate_lineage(rng, rng.choice([*RUNS[1:], MAY, JUNE]))
    )
    count_labels = [
        "(1,234 records selected)",
        "(\u00a07 records selected )",
        "none",
        "9" * 19,
        None,
    ]
    return page | {
        "html": rng.choice([page["html"]] * 8 + ["<p>Signed out</p>", None]),
        "count_label": _pick_value(rng, count_labels),
    }


def _generate_export_file(rng: Random) -> dict:
    line = rng.choice([PROPERTY, AUTO])
    headers = list(line.layout.headers.items())
    if rng.random() < 0.4:
        headers[rng.randrange(len(headers))] = rng.choice(
            [("-", "Extra"), ("-", ""), headers[1]]
        )
    if rng.random() < 0.2:
        rng.shuffle(headers)

    def render_cell(asset: dict, name: str) -> str:
        value = asset.get(name)
        text = (
            f"{value:,}"
            if isinstance(value, Decimal)
            else "" if value is None else str(value)
        )
        if name in line.layout.numbers and rng.random() < 0.2:
            text = rng.choice(_MALFORMED_NUMBERS)
        template = rng.choice(_CELL_TEMPLATES) if rng.random() < 0.03 else "<td>{}</td>"
        return template.format(escape(text))

    html = "<table><tr>" + "".join(f"<th>{header}</th>" for _, header in headers)
    for _ in range(rng.choice([0, 3, 12, 12])):
        asset = _generate_asset(rng, line)
        row = "".join(
            render_cell(asset, name)
            for name, _ in headers[: rng.choice([99, 99, 99, 5])]
        )
        html += f"<tr>{row}{rng.choice(['</tr>', '</tr>', ''])}"
    complete_html = html + "</table><table><tr><td>Printed</td></tr></table>"
    file_names = [line.export_name] * 8 + [
        line.export_name.lower(),
        "Buildings (1).xls",
        "_a%b.xls.tmp",
    ]
    return _generate_lineage(rng, rng.choice([MAY, JUNE])) | {
        "file_name": rng.choice(file_names),
        "html": rng.choice(
            [complete_html] * 8 + [html, "<form>Sign in</form>", "", None]
        ),
    }
